"""Column expressions: elapsed days, special functions and model formulas."""
