"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the Parquet tables listed in the README and is treated as read-only.
Queries that write take an ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
Each query module has a matching ``_sql`` module with equivalent DuckDB SQL, used by the tests.
"""

import datetime as dt

# Default row timestamp, fixed so that results are reproducible. Callers can override it.
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1)
