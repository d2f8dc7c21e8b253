"""Predefined jobs for a library catalog and a wiki's revision history.

Each job takes a Spark session and a data directory and returns a DataFrame. The directory contains
the Parquet datasets listed in ``cellmill.sources.datasets`` and is treated as read-only. Jobs write
their tables and files under ``spark.checkpoint.dir``.

Each job module has a matching ``_sql`` module that defines its expected results in DuckDB SQL.
"""
