"""Predefined queries on a stored dataset.

Each query takes a SparkSession and the dataset directory and returns a DataFrame. Queries that
write accept an optional output path, defaulting to a new path in the shared checkpoint directory.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a DuckDB
reference implementation, written for clarity rather than scale. Tests compare each query to it.
"""
