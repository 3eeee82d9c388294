"""Column expressions: money, text parsing, CSV fields and the region lookup."""
