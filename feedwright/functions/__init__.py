"""Column expressions used by every feed job; all run inside Spark's generated code (no Python UDFs)."""
