"""Column expressions built from Spark built-ins; each returns a ``Column``."""
