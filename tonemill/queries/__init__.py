"""Predefined queries over a data folder containing the tables in ``tonemill.sources.tables``.

Each takes ``(spark, data_dir)`` and returns a DataFrame. A query that wraps a job runs it in a
new scratch folder and returns the job's output. Where a query can be expressed in plain SQL, a
sibling ``*_sql`` module provides the DuckDB equivalent.
"""
