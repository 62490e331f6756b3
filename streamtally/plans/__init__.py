"""Jobs: one function of (spark, tables_dir) per job, with reference SQL in DuckDB
stating the result wherever it is exact."""
