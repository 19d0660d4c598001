"""Read-only queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

``sql/`` contains the plain SQL equivalent of each query, as far as it can be expressed in SQL.
"""
