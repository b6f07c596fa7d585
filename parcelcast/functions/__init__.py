"""Row-level expressions, built as Spark SQL strings."""
