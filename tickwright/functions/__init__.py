"""Column expressions: JSON payload checks, strict text parsers, URL building, dates."""
