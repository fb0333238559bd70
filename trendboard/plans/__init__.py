"""Predefined queries over a directory of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job return the table
written to the job's store. A new store is created in the shared scratch directory, unless ``store_path``
specifies one in which to rerun or resume. Where a query can be expressed in SQL, the matching ``*_sql`` module
provides a DuckDB equivalent, and the tests compare the results.
"""
