"""Column expressions for parsing and comparing individual values."""
