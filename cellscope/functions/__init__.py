"""Column expressions: built from native Spark functions, safe under ANSI mode."""
