"""Structured Streaming versions of the batch loads, and running aggregates over incoming rows."""
