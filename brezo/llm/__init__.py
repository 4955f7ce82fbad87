"""Operators that turn raw documents and web pages into training data.

Every module takes and returns DataFrames.  Python, where a module uses it,
runs inside tasks on Arrow batches; Spark partitions, shuffles and stores.
"""
