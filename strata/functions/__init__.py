"""Column expressions: money, calendar, code labels."""
