"""Column expressions. All use built-in Spark functions and support batch and streaming DataFrames."""
