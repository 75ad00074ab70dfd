"""Column expressions: dates, money and classifications."""
