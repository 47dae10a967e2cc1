"""Runnable jobs, each ``job(spark, tables_dir)``, with DuckDB reference SQL beside them."""
