"""Predefined queries over an extract directory. Each takes `(spark, source_dir)` and returns a DataFrame.

No existing warehouse is required. A query that wraps a job runs the job and its dependencies in a
temporary warehouse and returns the stored output. Each `*_sql` module defines equivalent DuckDB SQL,
which the tests use to compute expected results.
"""
