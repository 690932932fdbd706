"""Batch jobs.

A job is a function that takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module lists its jobs in ``JOBS``. The matching ``_sql`` module holds the equivalent DuckDB query in a constant
named after the job, and the tests compare the two results.
"""
