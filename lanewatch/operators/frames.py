"""Small DataFrame helpers, mostly ``select`` and ``agg`` for expressions given as ``name="SQL"``.

A SQL string takes one JVM call, whereas the equivalent Column expression takes hundreds.
"""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lanewatch.functions.sql import comma_separated, struct
from lanewatch.session import tuned

# Minimum file split size that Spark assigns to a scan task.
MIN_SPLIT_BYTES = 4 << 20

# Rows being sorted or aggregated take about 20x their Parquet size in memory.
FILE_BYTES_PER_TASK = 8 << 20
MAX_TASKS = 100_000

_UNKNOWN_SIZE = 2**63 - 1


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by the named expressions."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add the named expressions as columns, replacing existing columns of the same name."""
    if expressions.keys().isdisjoint(df.columns):
        return project(df, "*", **expressions)
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(
    df: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Compute the named aggregates grouped by ``keys``, or globally if there are no keys."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def create_single_row(spark: SparkSession, /, **expressions: str) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return project(spark.range(1, numPartitions=1), **expressions)


def cast_to_schema(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to its types."""
    return project(
        df, **{f.name: f"CAST({f.name} AS {f.dataType.simpleString()})" for f in fields}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _struct_array_sql(row_exprs: Sequence[dict[str, str]]) -> str:
    return f"array({comma_separated(struct(_alias_expressions(row)) for row in row_exprs)})"


def explode_rows(
    df: DataFrame, columns: Sequence[str], row_exprs: Sequence[dict[str, str]]
) -> DataFrame:
    """Explode each row into one row per ``row_exprs`` entry, with ``columns`` selected first."""
    return df.selectExpr(*columns, f"inline({_struct_array_sql(row_exprs)})")


def build_summary_rows(df: DataFrame, summaries: Sequence[dict[str, str]]) -> DataFrame:
    """Compute one row per set of aggregates in a single pass, even if the input is empty."""
    return aggregate(df, summaries=_struct_array_sql(summaries)).selectExpr(
        "inline(summaries)"
    )


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Runs no job, but is too rough to decide a broadcast."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``, skipping those of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def limit_partition_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales partition counts with the input size of a wide ``df``.

    By default, Spark reads file splits of up to 128 MB, which expand to gigabytes in memory, and
    uses a fixed number of shuffle partitions. Neither partition count is ever lowered here.
    """
    spark = df.sparkSession
    n_tasks = min(_estimate_input_bytes(df) // FILE_BYTES_PER_TASK + 1, MAX_TASKS)
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_shuffle_partitions,
    }
    return tuned(
        spark, {name: n_tasks for name, count in defaults.items() if count < n_tasks}
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ahead of expensive work if ``df`` is too small for its scan to use every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_bytes(df) < n_cores * MIN_SPLIT_BYTES
    return df.repartition(n_cores, key) if is_small else df
