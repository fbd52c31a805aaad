"""Column expressions and guards shared by the operators."""
