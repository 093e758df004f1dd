"""Column expressions for text, labels, metrics and CSV fields."""
