"""Column expression builders that take column names, and display formatting helpers."""
