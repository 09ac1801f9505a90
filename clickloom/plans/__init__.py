"""Predefined queries over a data directory. Each takes ``(spark, data)`` and returns a DataFrame.

``data`` contains the standard tables and saved models as ``<name>.parquet``. Queries that write
output use a new scratch directory. Each module has a matching ``*_sql.py`` with independent
DuckDB reference queries, which the tests use to verify its results.
"""
