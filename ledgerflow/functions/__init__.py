"""Column builders: expressions that run inside Spark's generated code, no Python UDFs."""
