"""Predefined queries over a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Any tables or
documents that a query writes go to a scratch directory. To choose the output directory, use the
equivalent jobs in ``taxotrend.plans`` and ``taxotrend.streaming``.

The ``<NAME>_SQL`` constant next to a query is a DuckDB reference implementation that computes the
same result by a different method. The tests compare the two.
"""
