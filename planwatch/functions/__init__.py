"""Column expressions: status codes, labels, health classes and text."""
