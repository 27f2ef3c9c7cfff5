"""Column expressions: dates, text and HTML."""
