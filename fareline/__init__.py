"""Taxi trip, weather and fare analytics on Apache Spark.

The packages are layered in this order:

- ``functions``: column expressions.
- ``sources``: schemas, readers and writers.
- ``operators`` and ``models``: DataFrame transformations and model fitting.
- ``jobs`` and ``streaming``: batch and streaming jobs that read input paths and write outputs.
- ``plans``: named queries over a directory of tables.
- ``cli``: the command-line interface for the jobs and named queries.
"""

__version__ = "0.1.0"
