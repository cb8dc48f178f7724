"""Column expressions for numbers, dates, CSV text and labels."""
