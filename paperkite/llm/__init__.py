"""Operators that turn crawled data into training data for language models.

An operator is a function from DataFrames to a DataFrame, and ``queries`` applies each one to a data
directory. Executor-side code lives in a separate module next to its operator. ``batches``,
``documents``, ``linking`` and ``words`` are shared utilities. Nothing outside this subpackage
imports it.
"""
