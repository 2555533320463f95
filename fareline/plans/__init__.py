"""Named queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that materialize data write to a new directory under ``spark.checkpoint.dir``. Queries that
can be expressed in SQL are followed by an equivalent DuckDB statement named ``<QUERY>_SQL``.
"""
