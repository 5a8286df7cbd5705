"""Column expressions for text, paths, times and numbers, using built-in Spark functions."""
