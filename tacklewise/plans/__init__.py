"""Batch jobs.

A job is a function that takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that write
output also take ``output_dir``. Each ``*_sql`` module holds DuckDB reference queries for the
matching job module, and the tests compare their results with the jobs' results.
"""
