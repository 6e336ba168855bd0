"""Tackle analytics for American-football player tracking, on Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators``
provides reusable DataFrame transformations, and ``plans`` and ``streaming`` compose them into jobs
that take a session and a source directory.
"""
