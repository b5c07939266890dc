"""Column expressions: time arithmetic, ratios and score handling."""
