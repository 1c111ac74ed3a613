"""Column expressions that operate on individual values."""
