"""Column expressions and row-level transformations that use only Spark's built-in functions."""
