"""Batch jobs. Each takes a SparkSession and the source data directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory in the session's shared
scratch space. Jobs that depend on an upstream job's output look for it in ``out_dir`` first.

Each module has a companion ``<module>_sql`` with equivalent SQL queries, which the tests run on DuckDB
as a cross-check.
"""
