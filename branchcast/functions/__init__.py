"""Column expressions: dates without time zones, rounding, hour arrays and text parsing."""
