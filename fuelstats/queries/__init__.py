"""Predefined queries over a directory of rating tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
output also take an ``output_dir``, which defaults to a new directory in the shared workspace.
"""
