"""Named queries. Each takes a SparkSession and a dataset directory, runs one job and returns the result.

Each module has a companion ``<module>_sql`` with independent DuckDB reference queries for results expressible in SQL.
"""
