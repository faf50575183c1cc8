"""The jobs: each ``(spark, tables_dir)`` function reads the named Parquet tables of a folder.

``run_*`` functions are entry points that read raw paths and write outputs.
Modules ending in ``_sql`` hold DuckDB reference queries used by the tests.
"""
