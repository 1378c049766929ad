"""Column expressions. All are native Spark expressions, so none needs a Python worker."""
