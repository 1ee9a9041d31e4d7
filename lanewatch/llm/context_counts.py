"""A distributed table of how often each byte follows each context.

A *key* is a 56-bit context hash followed by the eight bits of a byte. Its *votes* are the quantized
log odds of each of those bits, given the context and the preceding bits, as eight signed bytes.

The table is range-partitioned by key, so each context falls in a single partition. The votes of
frequent keys are broadcast and looked up locally. All other keys, including unseen ones, are
shuffled to their partition.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lanewatch.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_from_sizes,
    list_sums,
    to_binary_column,
    from_binary_column,
    run_bounds,
)
from lanewatch.llm.tasks import Batches, Columns, map_tasks, iter_group_batches
from lanewatch.workspace import scratch_table

SMOOTHING = 0.05
LOG_ODDS_UNIT = 1 / 12

# A task flushes its buffer once it holds this many keys.
MAX_BUFFERED_KEYS = 1 << 20

_KEYS_PER_ROW = 256

Arrays = tuple[np.ndarray, ...]
Reader = Callable[[Batches], Iterable[Arrays]]


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> Arrays:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    keys = keys[order]
    bounds = run_bounds(keys)
    return keys[bounds[:-1]], list_sums(counts[order], bounds, np.int64)


def log_odds(
    keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Compute votes for ``query_keys``. ``keys`` must be sorted; unseen contexts get even odds."""
    votes = np.empty((len(query_keys), 8), np.int8)
    prefix_sums = bounds_from_sizes(counts)
    low = prefix_sums[np.searchsorted(keys, query_keys >> 8 << 8)]
    high = prefix_sums[np.searchsorted(keys, query_keys | 0xFF, "right")]
    for bit, shift in enumerate(range(7, -1, -1)):
        key_prefix = query_keys >> shift
        middle = prefix_sums[np.searchsorted(keys, (key_prefix | 1) << shift)]
        is_one = key_prefix & 1 == 1
        logits = np.log((high - middle + SMOOTHING) / (middle - low + SMOOTHING))
        quantized = np.clip(np.rint(logits / LOG_ODDS_UNIT), -127, 127)
        votes[:, bit] = np.where(is_one, quantized, -quantized)
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return votes.view(np.uint64).ravel()


def _slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    slots = keys * GOLDEN_GAMMA
    slots >>= 65 - n_slots.bit_length()
    return slots.view(np.int64)


def build_frequent_key_table(
    keys: np.ndarray, counts: np.ndarray, votes: np.ndarray, table_bits: int
) -> np.ndarray:
    """Build a hash table of (key, votes) entries, keeping the most frequent key on a collision."""
    table = np.zeros((1 << min(table_bits, len(keys).bit_length() + 1), 2), np.uint64)
    slots = _slots(keys, len(table))
    max_counts = np.zeros(len(table), np.int64)
    np.maximum.at(max_counts, slots, counts)
    top_indices = np.flatnonzero(counts == max_counts[slots])
    top_indices = top_indices[np.unique(slots[top_indices], return_index=True)[1]]
    table[slots[top_indices], 0], table[slots[top_indices], 1] = (
        keys[top_indices],
        votes[top_indices],
    )
    return table


def look_up(table: np.ndarray, keys: np.ndarray) -> Arrays:
    """Return the votes in each key's slot and a miss mask. The votes of a miss are invalid."""
    entries = table.take(_slots(keys, len(table)), axis=0, mode="clip")
    return entries[..., 1], entries[..., 0] != keys


def unpack_column(
    batch: pa.RecordBatch | pa.Table, column: str, dtype: str = "<u8"
) -> np.ndarray:
    """Decode a binary column into a flat numeric array, skipping nulls."""
    values = batch[column].drop_null()
    if not len(values):
        return np.zeros(0, dtype)
    values = values.combine_chunks() if isinstance(batch, pa.Table) else values
    return from_binary_column(values, dtype)[0]


def _coalesce_chunks(chunks: Iterable[Arrays], target_size: int) -> Iterator[Arrays]:
    """Merge consecutive chunks into chunks of about ``target_size`` elements."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= target_size:
            merged = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (keys >> 32) * n_partitions >> 32


def _pack_by_group(
    group_column: str, group_ids: np.ndarray, **columns: np.ndarray
) -> Columns:
    """Return one row per group, with the group's values in each column packed as binary."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    bounds = run_bounds(group_ids[order])
    packed = {
        column: to_binary_column(values[order], bounds)
        for column, values in columns.items()
    }
    return {group_column: group_ids[order[bounds[:-1]]].astype(np.int64)} | packed


def _resolve_lookups(batches: Batches) -> Iterator[Arrays]:
    """Yield (blocks, keys, votes). Each partition's counts must precede its lookup requests."""
    partition_id, count_chunks = None, []
    for batch in batches:
        for start, end in pairwise(run_bounds(batch["part"].to_numpy())):
            rows = batch[start:end]
            if rows["part"][0].as_py() != partition_id:
                partition_id = rows["part"][0].as_py()
                count_chunks = []
            n_count_rows = rows["blocks"].null_count
            count_rows = rows.slice(0, n_count_rows)
            request_rows = rows.slice(n_count_rows)
            count_chunks.append(
                (
                    unpack_column(count_rows, "keys"),
                    unpack_column(count_rows, "counts", "<i8"),
                )
            )
            if len(request_rows):
                count_chunks = [tuple(map(np.concatenate, zip(*count_chunks)))]
                keys = unpack_column(request_rows, "keys")
                query_keys, inverse = np.unique(keys, return_inverse=True)
                yield unpack_column(request_rows, "blocks", "<i4"), keys, log_odds(
                    *count_chunks[0], query_keys
                )[inverse]


@dataclass(frozen=True)
class ContextCounts:
    """A partitioned table of counts for all keys, plus a broadcast of the frequent keys' votes."""

    parts: DataFrame
    n_parts: int
    frequent: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, count_keys: Reader, n_partitions: int, table_bits: int
    ) -> "ContextCounts":
        """Build the table by aggregating the keys and counts that ``count_keys`` yields per task."""

        def pre_aggregate(batches: Batches) -> Iterator[Columns]:
            for chunk in _coalesce_chunks(count_keys(batches), 3 * MAX_BUFFERED_KEYS):
                keys, counts = sum_by_key(*chunk)
                yield _pack_by_group(
                    "part", _partition_ids(keys, n_partitions), keys=keys, counts=counts
                )

        def merge_counts(batches: Batches) -> Iterator[Columns]:
            """Yield each partition's counts, plus one row with its most frequent keys and votes."""
            for group in iter_group_batches(batches, ["part"]):
                keys, counts = sum_by_key(
                    unpack_column(group, "keys"), unpack_column(group, "counts", "<i8")
                )
                top_indices = np.sort(
                    np.argsort(-counts)[: (1 << table_bits - 1) // n_partitions]
                )
                bounds = np.r_[
                    0 : len(keys) : _KEYS_PER_ROW,
                    len(keys),
                    len(keys) + len(top_indices),
                ]
                votes = log_odds(keys, counts, keys[top_indices]).tobytes()
                yield {
                    "part": np.full(len(bounds) - 1, group["part"][0].as_py()),
                    "keys": to_binary_column(
                        np.append(keys, keys[top_indices]), bounds
                    ),
                    "counts": to_binary_column(
                        np.append(counts, counts[top_indices]), bounds
                    ),
                    "votes": [None] * (len(bounds) - 2) + [votes],
                }

        schema = "part long, keys binary, counts binary"
        partial_counts = (
            map_tasks(df, schema, pre_aggregate)
            .repartition("part")
            .sortWithinPartitions("part")
        )
        total_counts = scratch_table(
            map_tasks(partial_counts, f"{schema}, votes binary", merge_counts)
        )
        frequent_rows = total_counts.where("length(votes) > 0").toArrow()
        keys = unpack_column(frequent_rows, "keys")
        counts = unpack_column(frequent_rows, "counts", "<i8")
        table = build_frequent_key_table(
            keys, counts, unpack_column(frequent_rows, "votes"), table_bits
        )
        broadcast_table = df.sparkSession.sparkContext.broadcast(table)
        return cls(
            total_counts.where("votes IS NULL").drop("votes"),
            n_partitions,
            broadcast_table,
        )

    def answers(self, df: DataFrame, get_requests: Reader) -> DataFrame:
        """Return (block, keys, votes) rows for the keys and int32 block ids from ``get_requests``."""
        n_partitions = self.n_parts

        def pack_requests(batches: Batches) -> Iterator[Columns]:
            for keys, blocks in _coalesce_chunks(
                get_requests(batches), MAX_BUFFERED_KEYS
            ):
                yield _pack_by_group(
                    "part", _partition_ids(keys, n_partitions), keys=keys, blocks=blocks
                )

        def resolve_requests(batches: Batches) -> Iterator[Columns]:
            for blocks, keys, votes in _coalesce_chunks(
                _resolve_lookups(batches), MAX_BUFFERED_KEYS
            ):
                yield _pack_by_group("block", blocks, keys=keys, votes=votes)

        requests_df = map_tasks(
            df, "part long, keys binary, blocks binary", pack_requests
        )
        combined_df = self.parts.unionByName(
            requests_df, allowMissingColumns=True
        ).repartition("part")
        sorted_df = combined_df.sortWithinPartitions(
            "part", combined_df["blocks"].isNotNull()
        )
        return map_tasks(
            sorted_df, "block long, keys binary, votes binary", resolve_requests
        )
