"""Predefined queries over a directory containing one ``<table>.parquet`` per table in ``inputs``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
scratch directory. The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, and the
tests compare their results.
"""
