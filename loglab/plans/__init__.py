"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Each module has a companion `_sql` module with DuckDB reference queries that define the expected test results.
"""
