"""Reading and writing tables: parquet study tables, the fixed CSV extract
layouts, code-dictionary builders, snapshots and CSV recompression."""
