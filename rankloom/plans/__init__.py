"""Predefined jobs over a data folder. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Jobs that write tables also take an ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``*_sql`` modules hold DuckDB reference queries that verify the jobs' results independently.
"""
