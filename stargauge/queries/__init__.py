"""Predefined queries over a data directory.

Every public query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a
batch or streaming job write to a new scratch directory and return the stored output.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant holds the DuckDB
equivalent, which reads the directory's tables as views. The tests compare the two results.
"""
