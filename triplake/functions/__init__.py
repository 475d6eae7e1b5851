"""Column expressions and parsers built from Spark functions."""
