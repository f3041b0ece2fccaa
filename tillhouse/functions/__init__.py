"""Column expressions for cleaning, type parsing and key generation."""
