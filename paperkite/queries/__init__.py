"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

A data folder contains each input table as NAME.parquet and is treated as read-only. Queries that
persist a table, run a stream or save a model write to a new folder under ``spark.checkpoint.dir``.
To configure paths and parameters, or to export user-facing files, use :mod:`paperkite.jobs` and
:mod:`paperkite.streaming`, which run the same plans.
"""
