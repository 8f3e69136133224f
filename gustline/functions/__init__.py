"""Column expressions for parsing, date and time arithmetic, statistics and power curves."""
