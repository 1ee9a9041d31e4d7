"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewatch.llm.arrays import bounds_from_sizes, distinct, list_sums, run_bounds
from lanewatch.operators.frames import aggregate

# Process texts in slices of about this size so that their arrays fit in the CPU cache.
BYTES_PER_SLICE = 1 << 20
_BYTES_PER_ROW = 64

# A task flushes its partial counts once it has buffered this many.
MAX_COUNTS_HELD = 1_000_000

# Spark's default 64 MB batch is copied several times off-heap, in both the JVM and Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_BATCH = 8 << 20

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, Any]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. It stays set, as evaluation is lazy."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BYTES_PER_BATCH)


def _release_unused_memory() -> None:
    """Release pooled memory so that reused workers do not retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_ranges(texts: pa.Array, max_bytes: int) -> Iterable[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    return pairwise(run_bounds(bounds_from_sizes(sizes)[:-1] // max_bytes))


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``column``."""
    for batch in batches:
        for start, end in _slice_ranges(batch[column], max_bytes):
            yield batch[start:end]


def map_tasks(
    df: DataFrame, schema: str, task: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        _release_unused_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, spark_schema)


def map_texts(
    df: DataFrame, schema: str, kernel: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``, which must have a text column."""
    return map_tasks(df, schema, lambda batches: map(kernel, slice_batches(batches)))


def apply_text_udf(
    kind: str, kernel: Callable[[pa.Array], pa.Array], max_bytes: int = BYTES_PER_SLICE
) -> Column:
    """Apply ``kernel`` to the text column as an Arrow UDF. All other columns stay in the JVM."""

    @F.arrow_udf(kind)
    def compute(texts: pa.Array) -> pa.Array:
        ranges = _slice_ranges(texts, max_bytes)
        return pa.concat_arrays([kernel(texts[start:end]) for start, end in ranges])

    _limit_arrow_batch_size(SparkSession.active())
    # Prevent the optimizer from inlining the UDF into a filter, which would evaluate it twice.
    return compute.asNondeterministic()(F.col("text").cast("string"))


def iter_group_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal ``keys``."""
    parts, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            distinct(np.concatenate([*map(run_bounds, columns)]))
        ):
            key = [column[start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:end])
            current_key = key
    if parts:
        yield pa.concat_batches(parts)


def map_cells(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    kernel: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Apply ``kernel``, which returns NumPy columns, to each group of bounded size.

    ``df`` must be partitioned by ``keys``. Unlike ``applyInArrow``, this transfers many small
    groups per batch, both to and from the Python worker.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        results, n_rows = [], 0
        for group in iter_group_batches(batches, keys):
            results.append(kernel(group))
            n_rows += len(group)
            if n_rows * _BYTES_PER_ROW >= BYTES_PER_SLICE:
                yield _concat_results(results)
                results, n_rows = [], 0
        if results:
            yield _concat_results(results)

    return map_tasks(df.sortWithinPartitions(*keys), schema, process_partition)


def _concat_results(results: list[Columns]) -> Columns:
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }


def _sum_counts_by_key(counts: list[Columns]) -> Columns:
    combined = _concat_results(counts)
    order = np.argsort(combined["key"])
    keys = combined["key"][order]
    bounds = run_bounds(keys)
    return {
        "key": keys[bounds[:-1]],
        "n": list_sums(combined["n"][order], bounds, np.int64),
    }


def count_keys(
    df: DataFrame, key_func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Count occurrences (n) of each 64-bit key in the texts, with map-side partial aggregation."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for batch in slice_batches(batches):
            keys, counts = np.unique(key_func(batch).view(np.int64), return_counts=True)
            buffer.append({"key": keys, "n": counts})
            n_buffered += len(keys)
            if n_buffered >= MAX_COUNTS_HELD:
                yield _sum_counts_by_key(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _sum_counts_by_key(buffer)

    return aggregate(
        map_tasks(df, "key long, n long", count_partition), ["key"], n="sum(n)"
    )
