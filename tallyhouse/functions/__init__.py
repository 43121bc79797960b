"""Column expressions for monetary amounts, dates and times, CSV parsing, names and literals."""
