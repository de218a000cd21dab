"""Column expressions: growth arithmetic, ids and text parsing."""
