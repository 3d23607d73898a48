"""Predefined queries over a crawl. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables declared in :mod:`termweave.sources.tables`. Queries that can be
expressed in SQL have a DuckDB reference implementation in the matching ``_sql`` module, and the
tests compare the two results.
"""
