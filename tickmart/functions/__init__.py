"""Column helpers built on native Spark expressions, independent of the session time zone."""
