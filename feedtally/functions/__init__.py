"""Column expressions for timestamp arithmetic, raw JSON parsing and payload encodings."""
