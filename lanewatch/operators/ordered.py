"""Window functions for groups of any size.

A standard window sorts each group in a single task. Here, oversized groups are split into
consecutive slices by range partitioning. The window runs within each slice, and a second window
over one summary row per slice carries values across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.sql import comma_separated, literal, struct
from lanewatch.operators import joins
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.workspace import checkpoint, checkpoint_with_metrics

ROWS_PER_SLICE = 2_000_000

_UNPARTITIONED = -1


def _assign_range_partitions(
    df: DataFrame, n_rows: int, order: Sequence[str]
) -> DataFrame:
    """Store each row's range partition ID in _slice. The checkpoint pins the sampled bounds."""
    n_partitions = max(
        n_rows // ROWS_PER_SLICE, df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = df.repartitionByRange(n_partitions, *map(F.expr, order))
    return checkpoint(derive(partitioned_df, _slice="spark_partition_id()"))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique per group."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> "OrderedGroups":
        """Group ``df``, range partitioning large groups. Without keys, all rows form one group.

        ``df`` is checkpointed and counted. If it is cheap to recompute, pass an upper bound on its
        row count as ``n_rows`` to skip that step.
        """
        df = derive(df, _slice=str(_UNPARTITIONED))
        if n_rows is None:
            df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
            n_rows = metrics["n_rows"]
        if n_rows <= joins.HOT_KEY_ROWS:
            return cls(df, keys, order, has_cuts=False)
        if not keys:
            return cls(
                _assign_range_partitions(df, n_rows, order), keys, order, has_cuts=True
            )

        hot_keys = joins.HotKeys.of(df, keys, joins.HOT_KEY_ROWS)
        if not hot_keys.n_rows:
            return cls(df, keys, order, has_cuts=False)
        hot_df, non_hot_df = hot_keys.split(df)
        partitioned_df = _assign_range_partitions(
            hot_df, hot_keys.n_rows, [*keys, *order]
        )
        return cls(non_hot_df.union(partitioned_df), keys, order, has_cuts=True)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: str) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, value: str) -> "OrderedGroups":
        """Add the lag of ``value``, which must not be null. A group's first row gets null."""
        return self._with_neighbour(name, value, "lag", edge_row="max_by")

    def with_next(self, name: str, value: str) -> "OrderedGroups":
        """Add the lead of ``value``, which must not be null. A group's last row gets null."""
        return self._with_neighbour(name, value, "lead", edge_row="min_by")

    def with_running_sum(self, name: str, value: str) -> "OrderedGroups":
        """Add the running sum of ``value`` within each group, including the current row."""
        window_expr = f"sum({value}) OVER ({self._row_window} ROWS UNBOUNDED PRECEDING)"
        if not self.has_cuts:
            return self._with(name, window_expr, self._rows)
        with_carry_df = self._with_carry(
            f"sum({value})", f"sum(_edge) OVER ({self._slice_window}) - _edge"
        )
        return self._with(name, f"{window_expr} + coalesce(_carry, 0)", with_carry_df)

    def _with_neighbour(
        self, name: str, value: str, offset_func: str, edge_row: str
    ) -> "OrderedGroups":
        window_expr = f"{offset_func}({value}) OVER ({self._row_window})"
        if not self.has_cuts:
            return self._with(name, window_expr, self._rows)
        boundary_expr = f"{edge_row}({value}, {struct(self.order)})"
        with_carry_df = self._with_carry(
            boundary_expr, f"{offset_func}(_edge) OVER ({self._slice_window})"
        )
        return self._with(name, f"coalesce({window_expr}, _carry)", with_carry_df)

    def _with_carry(self, summary_expr: str, carry_expr: str) -> DataFrame:
        partition_keys = [*self.keys, "_slice"]
        summary_df = aggregate(
            self._rows.where(f"_slice != {_UNPARTITIONED}"),
            partition_keys,
            _edge=summary_expr,
        )
        # Wrap the join keys in a struct to make the join null-safe.
        carry_df = project(summary_df, _part=struct(partition_keys), _carry=carry_expr)
        df = derive(self._rows, _part=struct(partition_keys))
        return joins.lookup_join(df, carry_df, ["_part"]).drop("_part")

    def _with(self, name: str, value: str, df: DataFrame) -> "OrderedGroups":
        return replace(self, _rows=derive(df, **{name: value}).drop("_carry"))

    @property
    def _row_window(self) -> str:
        return f"PARTITION BY {comma_separated([*self.keys, '_slice'])} ORDER BY {comma_separated(self.order)}"

    @property
    def _slice_window(self) -> str:
        partition_clause = (
            f"PARTITION BY {comma_separated(self.keys)} " if self.keys else ""
        )
        return f"{partition_clause}ORDER BY _slice"


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    after: int = 0,
    n_rows: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in ascending ``order``, starting at ``after + 1``."""
    numbered_df = (
        OrderedGroups.of(df, [], order, n_rows).with_running_sum(name, "1").rows
    )
    return (
        derive(numbered_df, **{name: f"{name} + {literal(after)}"})
        if after
        else numbered_df
    )
