"""Batch jobs and reports.

Functions taking ``(spark, sf_dir)`` read their tables from the directory ``sf_dir``. Each ``*_sql``
module holds DuckDB reference queries that the tests compare with the matching Spark module.
"""
