"""Column expressions for parsing, comparing and aggregating values."""
