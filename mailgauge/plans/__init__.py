"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory stores each table in ``schemas.TABLE_SCHEMAS`` as ``<name>.parquet``. Jobs that write
data take an optional output path, which defaults to a new path in the shared directory. The
``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
