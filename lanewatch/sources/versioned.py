"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite loses the old
data. Each write therefore goes to a new subdirectory and is committed by a numbered version file
that references it. The latest version is found by binary search, so reads and writes never list
the table's history. Files are never modified or deleted. Only one writer at a time is supported.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewatch.operators.frames import (
    cast_to_schema,
    estimate_bytes,
    create_single_row,
    project,
)
from lanewatch.sources import files
from lanewatch.workspace import observe_metrics

log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
_BUNDLE = "bundle"

# Every read merges the increments since the last snapshot, but compaction rewrites stored rows.
# It is therefore checked periodically and runs only once the increments are large or numerous.
INCREMENTS_PER_CHECK = 16
MAX_PENDING_RATIO = 0.25
MAX_PENDING_INCREMENTS = 512


class TableVersion(NamedTuple):
    """Table state after a commit: the snapshot directory and the increments appended since."""

    number: int = 0
    label: str = ""
    snapshot: str | None = None
    # Pairs of (directory, number of increments it contains).
    pending: Sequence[tuple[str, int]] = ()


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table made of its latest snapshot and the increments written since.

    The cost of an increment scales with its own size, and that of a snapshot with the whole table.
    ``merge`` combines the snapshot with increments; by default they are unioned. ``initial`` serves
    as the snapshot until one is written, so existing data can be used without copying it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    initial: DataFrame | None = None
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    increment_schema: StructType | None = None

    def exists(self) -> bool:
        return self.initial is not None or self._latest().number > 0

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(TableVersion(1, SNAPSHOT))

    def read(self) -> DataFrame:
        """Read the latest version, empty if there is no data. Later writes do not affect the result."""
        version = self._latest()
        df = (
            self._merged_rows(version)
            if version.pending
            else self._snapshot_rows(version)
        )
        return project(df, *self.schema.names)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        number = self.next_write_no()
        folder, n_rows = self._write(cast_to_schema(df, self.schema), SNAPSHOT, number)
        self._commit(TableVersion(number, SNAPSHOT, folder))
        return n_rows

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append an increment. ``label`` is an optional idempotency key: repeating it is a no-op."""
        if label and self.has_label(label):
            return
        version = self._latest()
        version_label = label or "increment"
        number = version.number + 1
        folder, _ = self._write(
            cast_to_schema(df, self.increment_schema or self.schema),
            version_label,
            number,
        )
        if label:
            files.write_json(self.spark, self._attempt_file(label, ahead=1), number)
        version = TableVersion(
            number, version_label, version.snapshot, [*version.pending, (folder, 1)]
        )
        self._commit(version)
        if not self.merge:
            self._bundle(version)
        elif len(version.pending) % INCREMENTS_PER_CHECK == 0:
            snapshot_df = self._snapshot_rows(version)
            pending_df = self._pending_rows(version.pending)
            exceeds_size_limit = estimate_bytes(
                pending_df
            ) >= MAX_PENDING_RATIO * estimate_bytes(snapshot_df)
            if exceeds_size_limit or len(version.pending) >= MAX_PENDING_INCREMENTS:
                self.compact()

    def compact(self) -> None:
        """Compact the pending increments into a new snapshot."""
        if self._latest().pending:
            self.replace(self.read())

    def next_write_no(self) -> int:
        """Return the next version number. Version numbers increase monotonically."""
        return self._latest().number + 1

    def has_label(self, label: str) -> bool:
        """Return whether an increment with this label has ever been committed."""
        number = files.read_json(self.spark, self._attempt_file(label))
        return number is not None and self._version(number).label == label

    def increments(self) -> DataFrame:
        """Read all committed increments, including compacted ones. Scans the full version history."""
        versions = map(self._version, range(1, self.next_write_no()))
        appends = (
            version for version in versions if version.label not in (SNAPSHOT, _BUNDLE)
        )
        return self._pending_rows(version.pending[-1] for version in appends)

    def superseded(self, n_versions_kept: int = 1) -> list[str]:
        """List the directories that no retained version references, for a retention job to delete.

        In-progress writes are never listed. Compacted increments are listed, even though
        ``increments`` still needs them.
        """
        latest = self._latest().number
        retained_versions = map(
            self._version, range(max(latest - n_versions_kept, 0) + 1, latest)
        )
        live_paths = {
            name
            for v in [*retained_versions, self._version(latest)]
            for name in self._folders_read(v)
        }
        live_top_level_dirs = {name.partition("/")[0] for name in live_paths}
        root = files.escape_glob(self.path)
        unreferenced = []
        for folder in files.matching_paths(self.spark, f"{root}/[0-9]*.*.*"):
            name = folder.rpartition("/")[2]
            if name in live_top_level_dirs:
                partition_dirs = files.matching_paths(self.spark, f"{root}/{name}/*=*")
                unreferenced += [
                    p
                    for p in partition_dirs
                    if f"{name}/{p.rpartition('/')[2]}" not in live_paths
                ]
            elif int(name.partition(".")[0]) <= latest:
                unreferenced.append(folder)
        return unreferenced

    def _folders_read(self, version: TableVersion) -> set[str]:
        return {version.snapshot, *(folder for folder, _ in version.pending)} - {None}

    def _snapshot_rows(self, version: TableVersion) -> DataFrame:
        if version.snapshot is None and self.initial is not None:
            return project(self.initial, *self.schema.names)
        return self._read([version.snapshot] if version.snapshot else [], self.schema)

    def _pending_rows(self, pending: Iterable[tuple[str, int]]) -> DataFrame:
        return self._read(
            [folder for folder, _ in pending], self.increment_schema or self.schema
        )

    def _merged_rows(self, version: TableVersion) -> DataFrame:
        snapshot_df = self._snapshot_rows(version)
        pending_df = self._pending_rows(version.pending)
        return (
            self.merge(snapshot_df, pending_df)
            if self.merge
            else snapshot_df.union(pending_df)
        )

    def _bundle(self, version: TableVersion) -> None:
        """Compact consecutive directories with equal increment counts (tiered compaction).

        This keeps n increments in O(log n) directories.
        """
        while True:
            older, candidates = (
                version.pending[:-INCREMENTS_PER_CHECK],
                version.pending[-INCREMENTS_PER_CHECK:],
            )
            if (
                len(candidates) < INCREMENTS_PER_CHECK
                or candidates[0][1] > candidates[-1][1]
            ):
                return
            number = version.number + 1
            folder, _ = self._write(self._pending_rows(candidates), _BUNDLE, number)
            bundle = folder, sum(n_increments for _, n_increments in candidates)
            version = TableVersion(number, _BUNDLE, version.snapshot, [*older, bundle])
            self._commit(version)

    def _log_file(self, name: str | int) -> str:
        return f"{self.path}/_versions/_{name}.json"

    def _attempt_file(self, label: str, ahead: int = 0) -> str:
        """Return the path of the file recording the target version of a label's last write attempt.

        With ``ahead=1``, return the path for the next attempt.
        """

        def get_attempt_path(attempt: int) -> str:
            return self._log_file(f"label.{label}.{attempt}")

        return get_attempt_path(
            files.count_sequential_files(self.spark, get_attempt_path) + ahead
        )

    def _version(self, number: int) -> TableVersion:
        return TableVersion(**files.read_json(self.spark, self._log_file(number)) or {})

    def _latest(self) -> TableVersion:
        return self._version(files.count_sequential_files(self.spark, self._log_file))

    def _commit(self, version: TableVersion) -> None:
        files.write_json(self.spark, self._log_file(version.number), version._asdict())

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            null_exprs = {
                f.name: f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema
            }
            return create_single_row(self.spark, **null_exprs).where("false")
        paths = (files.escape_glob(f"{self.path}/{folder}") for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, df: DataFrame, label: str, number: int, *partition_by: str
    ) -> tuple[str, int]:
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label may hold only letters, digits and hyphens: {label!r}"
            )
        # The random suffix prevents a retry from colliding with a failed attempt's partial output.
        folder = f"{number:08d}.{label}.{uuid.uuid4().hex[:8]}"
        observed_df, get_metrics = observe_metrics(df, n_rows="count(*)")
        observed_df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        n_rows = get_metrics()["n_rows"]
        log.info("Wrote %s rows to %s/%s", f"{n_rows:,}", self.path, folder)
        return folder, n_rows


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
