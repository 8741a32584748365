"""Column expressions and small DataFrame helpers that the rest of the library builds on."""
