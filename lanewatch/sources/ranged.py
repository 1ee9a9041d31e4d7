"""A table range-partitioned by key, so that write cost scales with the affected partitions.

A snapshot is a list of partitions that together cover the key space. A new snapshot rewrites only
the partitions containing a changed key and references the others in place. Oversized partitions
are split at key quantiles, which works for both dense and sparse ids.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from lanewatch.operators import joins
from lanewatch.operators.frames import (
    aggregate,
    limit_partition_size,
    cast_to_schema,
    derive,
    project,
)
from lanewatch.operators.keyed import first_and_last_per_key, is_sparse_update
from lanewatch.session import tuned
from lanewatch.sources import files
from lanewatch.sources.versioned import SNAPSHOT, VersionedTable, TableVersion

# Target partition size. A partition is split once it would reach twice this many rows.
ROWS_PER_PART = 4_000_000

# A merge is parallelized across cores, within these bounds on the rows sorted per task.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 200_000

# Without this, Spark sorts each task's rows by partition column, even if they all share one value.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 2}

_MIN_KEY = -(2**63)


class _RangePartition(NamedTuple):
    """The key range from ``first_key`` up to the start of the next partition.

    If ``folder`` is None, the rows are still in the table's ``initial`` DataFrame.
    """

    first_key: int
    n_rows: int
    folder: str | None = None


@dataclass(frozen=True)
class MergeTasks:
    """Partitioning of a merge by the _task column. With zero tasks, partitioning is left to Spark."""

    n_tasks: int = 0

    @property
    def keys(self) -> list[str]:
        """Additional grouping and join keys that avoid reshuffling repartitioned rows."""
        return ["_task"] if self.n_tasks else []

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by _task. A union loses this partitioning, so apply unions first."""
        return df.repartitionById(self.n_tasks, "_task") if self.n_tasks else df


DEFAULT_MERGE_TASKS = MergeTasks()


@dataclass(frozen=True)
class RangePartitionedTable(VersionedTable):
    """A ``VersionedTable`` whose ``merge`` combines only rows with the same integer ``key``.

    Rows in ``initial`` are not copied until their partition is rewritten, so keep passing it.

    With ``change_order``, rows are merged in the task that writes them, which avoids shuffling the
    result. ``merge`` must then depend only on each key's first and last change in that order, and
    accept a third argument: the ``MergeTasks`` used to repartition its inputs.
    """

    key: str = "order_id"
    change_order: Sequence[str] = ()

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into the affected partitions. ``changes`` is evaluated more than once.

        Returns the written table, including any extra columns ``merge`` added to those partitions.
        """
        self.compact()
        version = self._latest()
        changes = cast_to_schema(changes, self.increment_schema or self.schema)
        return self._rewrite(
            version, self._parts(version), changes, self.merge, self.change_order
        )

    def replace(self, df: DataFrame) -> int:
        empty_parts = [_RangePartition(_MIN_KEY, 0)]
        self._rewrite(
            self._latest(),
            empty_parts,
            cast_to_schema(df, self.schema),
            lambda _, new_df: new_df,
        )
        return self.count()

    def compact(self) -> None:
        if (version := self._latest()).pending:
            changes = self._pending_rows(version.pending)
            self._rewrite(
                version, self._parts(version), changes, self.merge, self.change_order
            )

    def count(self) -> int:
        """Return the row count, scanning only the partitions affected by pending increments."""
        version = self._latest()
        if not version.pending:
            return sum(part.n_rows for part in self._parts(version))
        merged_df, _, unaffected_parts = self._merge_pending(version)
        return merged_df.count() + sum(part.n_rows for part in unaffected_parts)

    def _rewrite(
        self,
        version: TableVersion,
        parts: list[_RangePartition],
        changes: DataFrame,
        merge: Callable,
        change_order: Sequence[str] = (),
    ) -> DataFrame:
        change_counts = self._count_by_part(changes, [part.first_key for part in parts])
        affected_parts = [part for part in parts if part.first_key in change_counts]
        unaffected_parts = [
            part for part in parts if part.first_key not in change_counts
        ]
        stored_df = self._rows_of(affected_parts, parts)

        sizes = {
            part: part.n_rows + change_counts[part.first_key] for part in affected_parts
        }
        lower_bounds = set(change_counts)
        if oversized_parts := [
            part for part, size in sizes.items() if size >= 2 * ROWS_PER_PART
        ]:
            keys_df = self._rows_of(oversized_parts, parts).select(self.key)
            keys_df = keys_df.union(
                self._within(changes, oversized_parts, parts).select(self.key)
            )
            split_points = self._cuts(keys_df, sum(map(sizes.get, oversized_parts)))
            lower_bounds |= {
                point
                for point in split_points
                if _find_partition(parts, point) in sizes
            }

        # A sparse update to a single partition does not shuffle the stored rows.
        needs_shuffle = len(lower_bounds) > 1 or not is_sparse_update(
            stored_df, changes
        )
        if is_prepartitioned := bool(change_order and affected_parts and needs_shuffle):
            # For oversized partitions, use the estimated size after splitting.
            max_part_size = max(
                size // max(size // ROWS_PER_PART, 1) for size in sizes.values()
            )
            stored_df, changes, tasks = self._assign_tasks(
                stored_df,
                changes,
                sorted(lower_bounds),
                max_part_size,
                max(change_counts.values()),
            )
            merged_df = merge(stored_df, changes, tasks).drop(*tasks.keys)
        else:
            merged_df = merge(stored_df, changes)

        number = version.number + 1
        with limit_partition_size(merged_df), tuned(
            self.spark, _UNSORTED_WRITE_SETTINGS if is_prepartitioned else {}
        ):
            folder, written_parts = self._write_parts(
                merged_df, sorted(lower_bounds), number, is_prepartitioned
            )
        files.write_json(
            self.spark,
            self._parts_file(folder),
            sorted(unaffected_parts + written_parts),
        )
        self._commit(TableVersion(number, SNAPSHOT, folder))
        written_df = self._read(
            [part.folder for part in written_parts if part.n_rows], merged_df.schema
        )
        return written_df.unionByName(
            self._rows_of(unaffected_parts, parts), allowMissingColumns=True
        )

    def _assign_tasks(
        self,
        stored_df: DataFrame,
        changes: DataFrame,
        lower_bounds: list[int],
        max_part_size: int,
        max_part_changes: int,
    ) -> tuple[DataFrame, DataFrame, MergeTasks]:
        """Add a _task column to both DataFrames so that each task covers a single range partition.

        Each partition has at most about ``max_part_size`` rows in total and ``max_part_changes``
        changes. Changes for tasks skewed by a hot key are reduced to the first and last per key
        before the shuffle.
        """
        cores_per_part = self.spark.sparkContext.defaultParallelism // len(lower_bounds)
        tasks_per_part = max(
            min(cores_per_part, max_part_size // MIN_ROWS_PER_TASK),
            max_part_size // MAX_ROWS_PER_TASK + 1,
        )
        # The initial DataFrame may store the key in a narrower type, which would hash differently.
        bucket_sql = f"pmod(hash(bigint({self.key})), {tasks_per_part})"
        task_sql = f"{self._part_no(lower_bounds)} * {tasks_per_part} + {bucket_sql}"
        stored_df = derive(stored_df, _task=task_sql)
        changes = derive(changes, _task=task_sql)

        skew_threshold = (
            min(max_part_changes, max_part_size) // tasks_per_part + joins.HOT_KEY_ROWS
        )
        if max_part_changes > skew_threshold:
            hot_tasks = joins.HotKeys.of(changes, ["_task"], skew_threshold)
            if hot_tasks.n_rows:
                skewed_df, non_skewed_df = hot_tasks.split(changes)
                reduced_df = first_and_last_per_key(
                    skewed_df, [self.key], self.change_order
                )
                changes = non_skewed_df.unionByName(reduced_df)
        return stored_df, changes, MergeTasks(tasks_per_part * len(lower_bounds))

    def _write_parts(
        self,
        df: DataFrame,
        lower_bounds: list[int],
        number: int,
        is_prepartitioned: bool,
    ) -> tuple[str, list[_RangePartition]]:
        df = derive(df, first_key=self._first_key(lower_bounds or [_MIN_KEY]))
        if len(lower_bounds) <= 1:
            folder, n_rows = self._write(df, SNAPSHOT, number, "first_key")
            sizes = dict.fromkeys(lower_bounds, n_rows)
        else:
            partitioned_df = (
                df if is_prepartitioned else df.hint("rebalance", "first_key")
            )
            folder, _ = self._write(partitioned_df, SNAPSHOT, number, "first_key")
            sizes = self._count_by_part(self._read([folder], self.schema), lower_bounds)
        return folder, [
            _RangePartition(key, sizes.get(key, 0), f"{folder}/first_key={key}")
            for key in lower_bounds
        ]

    def _cuts(self, df: DataFrame, n_rows: int) -> set[int]:
        n_parts = n_rows // ROWS_PER_PART
        probabilities = [n / n_parts for n in range(1, n_parts)]
        quantiles = df.approxQuantile(self.key, probabilities, 0.1 / n_parts)
        return {int(key) for key in quantiles if key < -_MIN_KEY}

    def _parts(self, version: TableVersion) -> list[_RangePartition]:
        if version.snapshot:
            manifest = files.read_json(self.spark, self._parts_file(version.snapshot))
            return [_RangePartition(*part) for part in manifest]
        n_rows = 0 if self.initial is None else self.initial.count()
        if n_rows < 2 * ROWS_PER_PART:
            return [_RangePartition(_MIN_KEY, n_rows)]
        lower_bounds = sorted({_MIN_KEY, *self._cuts(self.initial, n_rows)})
        sizes = self._count_by_part(self.initial, lower_bounds)
        return [_RangePartition(key, sizes.get(key, 0)) for key in lower_bounds]

    def _parts_file(self, snapshot: str) -> str:
        return self._log_file(f"parts.{snapshot}")

    def _part_no(self, lower_bounds: Sequence[int]) -> str:
        """Return SQL that finds a row's partition index by binary search over ``lower_bounds``."""
        if len(lower_bounds) == 1:
            return "0"
        bounds_sql = _key_array_sql(lower_bounds)
        steps = [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
        search_step_sql = f"(at, step) -> IF(get({bounds_sql}, at + step) <= {self.key}, at + step, at)"
        return f"aggregate(array{tuple(steps)}, 0, {search_step_sql})"

    def _first_key(self, lower_bounds: Sequence[int]) -> str:
        """Return SQL for the lower bound of a row's partition."""
        if len(lower_bounds) == 1:
            return f"{lower_bounds[0]}L"
        return f"{_key_array_sql(lower_bounds)}[{self._part_no(lower_bounds)}]"

    def _count_by_part(
        self, df: DataFrame, lower_bounds: Sequence[int]
    ) -> dict[int, int]:
        partition_keys_df = project(df, first_key=self._first_key(lower_bounds))
        return dict(
            aggregate(partition_keys_df, ["first_key"], n_rows="count(*)").collect()
        )

    def _within(
        self,
        df: DataFrame,
        selected_parts: list[_RangePartition],
        parts: list[_RangePartition],
    ) -> DataFrame:
        if len(selected_parts) == len(parts):
            return df
        lower_bound_sql = self._first_key([part.first_key for part in parts])
        selected_bounds = ", ".join(f"{part.first_key}L" for part in selected_parts)
        return df.where(
            f"{self.key} >= {selected_parts[0].first_key}L AND {lower_bound_sql} IN ({selected_bounds})"
        )

    def _rows_of(
        self, selected_parts: list[_RangePartition], parts: list[_RangePartition]
    ) -> DataFrame:
        non_empty_parts = [part for part in selected_parts if part.n_rows]
        df = self._read(
            [part.folder for part in non_empty_parts if part.folder], self.schema
        )
        if not (initial_parts := [part for part in non_empty_parts if not part.folder]):
            return df
        if self.initial is None:
            raise files.MissingInputError(
                f"{self.path} still needs the table that it adopted"
            )
        return df.union(
            self._within(
                project(self.initial, *self.schema.names), initial_parts, parts
            )
        )

    def _merge_pending(
        self, version: TableVersion
    ) -> tuple[DataFrame, list[_RangePartition], list[_RangePartition]]:
        """Merge pending increments into the partitions they affect.

        Returns the merged rows, all partitions, and the unaffected partitions.
        """
        parts = self._parts(version)
        changes = self._pending_rows(version.pending)
        change_counts = self._count_by_part(changes, [part.first_key for part in parts])
        affected_df = self._rows_of(
            [part for part in parts if part.first_key in change_counts], parts
        )
        return (
            self.merge(affected_df, changes),
            parts,
            [p for p in parts if p.first_key not in change_counts],
        )

    def _merged_rows(self, version: TableVersion) -> DataFrame:
        merged_df, parts, unaffected_parts = self._merge_pending(version)
        return project(merged_df, *self.schema.names).union(
            self._rows_of(unaffected_parts, parts)
        )

    def _snapshot_rows(self, version: TableVersion) -> DataFrame:
        if not version.snapshot:
            return super()._snapshot_rows(version)
        parts = self._parts(version)
        return self._rows_of(parts, parts)

    def _folders_read(self, version: TableVersion) -> set[str]:
        parts = self._parts(version) if version.snapshot else []
        pending_folders = super()._folders_read(version._replace(snapshot=None))
        return pending_folders | {part.folder for part in parts if part.folder}


def _key_array_sql(keys: Sequence[int]) -> str:
    return f"from_json('{list(keys)}', 'array<long>')"


def _find_partition(parts: list[_RangePartition], key: int) -> _RangePartition:
    return parts[bisect_right(parts, key, key=lambda part: part.first_key) - 1]
