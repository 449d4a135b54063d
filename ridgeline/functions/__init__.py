"""Column-level parsers and formatters (all JVM-side Spark expressions)."""
