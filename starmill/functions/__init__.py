"""Column expressions that use only Spark built-in functions, so none starts a Python worker."""
