"""Column expressions: dates, tokens, company matching and number parsing."""
