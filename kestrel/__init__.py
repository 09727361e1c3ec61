"""kestrel: analytics jobs for tables and graphs, written as Spark DataFrame plans.

Subpackages:

- ``sources``: readers and writers (Parquet, CSV, JSON, text) with declared schemas.
- ``functions``: column expressions shared by many jobs (safe integer parsing,
  reproducible hash randomness, tokenising, great-circle distance, ...).
- ``operators``: reusable DataFrame -> DataFrame building blocks (relational
  helpers, profiling, statistics, text, metrics, graph algorithms).
- ``plans``: the analytics jobs themselves, one module per data domain; every job
  takes ``(spark, data_dir)`` and returns a DataFrame.
- ``streaming``: incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
