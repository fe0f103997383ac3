"""Predefined jobs over one data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``<name>.parquet`` for the raw sources, a CSV delivery archived line by line
(``csv_lines``) and a copy of the warehouse tables. It is treated as read-only. Jobs write under
their ``output_dir``, which defaults to a scratch directory, and load jobs run against a copy of
the warehouse created there.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries, which the tests use as
the reference.
"""
