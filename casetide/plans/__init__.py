"""Predefined jobs that apply the operators to the tables in a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job holds the equivalent DuckDB query, and the tests compare the results.
"""
