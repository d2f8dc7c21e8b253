"""Cell storage: Parquet-backed tables, bulk files, exports and table maintenance."""
