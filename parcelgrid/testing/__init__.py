"""Helpers to compare a Spark plan with its check SQL run by DuckDB."""
