"""Exact percentiles without sorting the rows or collecting a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Here, each pass
builds a fixed-size histogram to find the bucket that contains a target rank. The next pass refines
only that bucket, until it holds one distinct value. Discrete data needs one pass, and a trillion
distinct values about three. Only bucket counts are shuffled.

Each rank search is a row with the columns n (values in the group), rank (zero-based target), before
(values below the bucket), and low and high (the bucket's min and max). Null and NaN are ignored.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from lanewatch.functions.sql import comma_separated, literal
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.joins import lookup_join
from lanewatch.workspace import checkpoint_with_metrics

BUCKETS = 1 << 15

# Accuracy for reports that use ``percentile_approx``. The rank error is at most n / accuracy.
SKETCH_ACCURACY = 4000

# Monotonic in the value and independent of the data's range. Resolution is highest near 0, where
# rates, delays and scores lie. Infinities get their own buckets, so later passes never see them.
_INITIAL_BUCKET_SQL = f"""bigint(signum(value) * {BUCKETS}
    * IF(abs(value) = double('inf'), 2, 1 - 1 / (1 + abs(value))))"""
_REFINED_BUCKET_SQL = f"bigint((value - low) / (high - low) * {BUCKETS})"


class OrderStatistics(NamedTuple):
    """A column's value count and its values at the requested ranks."""

    n: int
    at_rank: dict[int, float]

    def percentile(self, quantile: float) -> float | None:
        """Interpolate linearly at position ``quantile * (n - 1)``, or return None if n is 0."""
        if not self.n:
            return None
        rank, remainder = divmod(_as_fraction(quantile) * (self.n - 1), 1)
        lower = self.at_rank[rank]
        upper = self.at_rank[rank + 1] if remainder else lower
        return (
            lower
            if lower == upper
            else lower * float(1 - remainder) + upper * float(remainder)
        )


def _as_fraction(quantile: float) -> Fraction:
    """Convert to a fraction (0.05 to 1/20) to avoid floating-point error at integer positions."""
    if not 0 <= quantile <= 1:
        raise ValueError(
            f"A percentile's share must lie between 0 and 1, not {quantile}"
        )
    return Fraction(quantile).limit_denominator(100_000)


def _percentile_position_sql(quantile: float) -> tuple[str, str, str]:
    """Build SQL in terms of n for a percentile's lower rank, upper rank and upper rank's weight."""
    numerator, denominator = _as_fraction(quantile).as_integer_ratio()
    scaled_position = f"((n - 1) * {numerator})"
    return (
        f"{scaled_position} DIV {denominator}",
        f"({scaled_position} + {denominator - 1}) DIV {denominator}",
        f"({scaled_position} % {denominator} / {denominator})",
    )


def percentile_ranks(quantiles: Sequence[float]) -> list[str]:
    """Return SQL for the ranks needed to interpolate ``quantiles``."""
    return [
        rank
        for quantile in quantiles
        for rank in _percentile_position_sql(quantile)[:2]
    ]


def _initial_bucket_sql(decimals: int | None) -> str:
    """Build first-pass bucket SQL. Each rate in [-1, 1] with ``decimals`` places gets its own bucket."""
    if decimals is None:
        return _INITIAL_BUCKET_SQL
    rounded = f"rint(least(greatest(value, -1), 1) * 1e{decimals})"
    # The offset is even at round values and odd between them. Being monotonic, it only splits buckets.
    offset = f"bigint(2 * {rounded} + signum(value - {rounded} / 1e{decimals}))"
    return f"{_INITIAL_BUCKET_SQL} + {offset}"


def _count_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    buckets_df = aggregate(
        project(values_df, *keys, "value", bucket=bucket_expr),
        [*keys, "bucket"],
        size="count(*)",
        low="min(value)",
        high="max(value)",
    )
    return derive(
        buckets_df,
        start=f"sum(size) OVER (PARTITION BY {comma_separated(keys)} ORDER BY bucket) - size",
        total=f"sum(size) OVER (PARTITION BY {comma_separated(keys)})",
    )


def _init_rank_searches(
    values_df: DataFrame,
    keys: Sequence[str],
    ranks: Sequence[str],
    decimals: int | None = None,
) -> DataFrame:
    buckets_df = _count_buckets(
        values_df.where("value IS NOT NULL AND NOT isnan(value)"),
        keys,
        _initial_bucket_sql(decimals),
    )
    target_ranks = f"array_distinct(array({comma_separated(ranks)}))"
    ranks_in_bucket = f"filter({target_ranks}, r -> r >= before AND r < before + size)"
    renamed_df = buckets_df.withColumnsRenamed({"total": "n", "start": "before"})
    return project(
        renamed_df,
        *keys,
        "n",
        "before",
        "low",
        "high",
        rank=f"explode({ranks_in_bucket})",
    )


def _refine_rank_searches(paired_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run one refinement pass. ``paired_df`` pairs each value with its group's unresolved searches."""
    in_range_df = paired_df.where("value BETWEEN low AND high")
    buckets_df = _count_buckets(
        in_range_df, [*keys, "n", "before", "rank"], _REFINED_BUCKET_SQL
    )
    target_buckets_df = buckets_df.where("rank - before - start BETWEEN 0 AND size - 1")
    return project(
        target_buckets_df, *keys, "n", "before + start AS before", "low", "high", "rank"
    )


def _pair_with_searches(
    df: DataFrame, columns: Sequence[str], searches: list[Row]
) -> DataFrame:
    range_filters, pairs = set(), []
    for search in searches:
        value = f"double({columns[search.series]})"
        range_filters.add(
            f"{value} BETWEEN {literal(search.low)} AND {literal(search.high)}"
        )
        state_exprs = (
            f"{literal(field_value)} AS {name}"
            for name, field_value in search.asDict().items()
        )
        pairs.append(f"struct({value} AS value, {comma_separated(state_exprs)})")
    return df.where(" OR ".join(sorted(range_filters))).selectExpr(
        f"inline(array({comma_separated(pairs)}))"
    )


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    decimals: int | None = None,
) -> dict[str, OrderStatistics]:
    """Compute each column's values at ``ranks``, given as SQL in terms of its value count n.

    Rates cluster on round numbers, and a single 0.050000001 next to 0.05 would force another pass.
    Setting ``decimals`` to their usual precision avoids that without affecting the result.
    """
    value_exprs = comma_separated(f"double({column})" for column in columns)
    unpivoted_df = df.selectExpr(f"posexplode(array({value_exprs})) AS (series, value)")
    searches = _init_rank_searches(unpivoted_df, ["series"], ranks, decimals).collect()
    while unresolved := [search for search in searches if search.low < search.high]:
        refined_df = _refine_rank_searches(
            _pair_with_searches(df, columns, unresolved), ["series"]
        )
        searches = [
            search for search in searches if search.low == search.high
        ] + refined_df.collect()

    counts = {search.series: search.n for search in searches}
    return {
        column: OrderStatistics(
            counts.get(series, 0),
            {s.rank: s.low for s in searches if s.series == series},
        )
        for series, column in enumerate(columns)
    }


def compute_percentiles(
    df: DataFrame, columns: Sequence[str], quantile: float, decimals: int | None = None
) -> dict[str, float | None]:
    """Compute each column's exact, linearly interpolated percentile, or None if it has no values."""
    stats_by_column = compute_order_statistics(
        df, columns, percentile_ranks([quantile]), decimals
    )
    return {
        column: statistics.percentile(quantile)
        for column, statistics in stats_by_column.items()
    }


def _interpolation_sql(quantile: float) -> str:
    lower_rank, upper_rank, weight = _percentile_position_sql(quantile)
    lower, upper = (
        f"max(IF(rank = {rank}, low, NULL))" for rank in (lower_rank, upper_rank)
    )
    return (
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def compute_percentiles_by_key(
    df: DataFrame, keys: Sequence[str], column: str, **quantiles: float
) -> DataFrame:
    """Compute the value count n and the named exact percentiles for each non-null key with values."""
    values_df = project(df.dropna(subset=list(keys)), *keys, value=f"double({column})")
    searches_df = _init_rank_searches(
        values_df, keys, percentile_ranks(list(quantiles.values()))
    )
    while True:
        searches_df, metrics = checkpoint_with_metrics(
            searches_df, n_open="count_if(low < high)"
        )
        if not metrics["n_open"]:
            break
        paired_df = lookup_join(
            values_df, searches_df.where("low < high"), keys, "inner"
        )
        searches_df = searches_df.where("low = high").unionByName(
            _refine_rank_searches(paired_df, keys)
        )
    percentile_exprs = {
        name: _interpolation_sql(quantile) for name, quantile in quantiles.items()
    }
    return aggregate(searches_df, [*keys, "n"], **percentile_exprs)
