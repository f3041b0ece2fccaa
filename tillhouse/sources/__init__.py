"""Data sources and sinks: input tables, CSV files and the warehouse directory."""
