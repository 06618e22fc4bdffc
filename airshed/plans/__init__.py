"""Predefined queries over a directory of input tables.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job
use a new store in the session's shared directory and return the job's stored output. Each module
has a companion `_sql` module with equivalent DuckDB queries for the tests.
"""
