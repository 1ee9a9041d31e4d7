"""Estimate each supplier's baseline mean and standard deviation by sigma clipping.

Each iteration removes values too far from the mean of the remaining values, until convergence.
Values are pre-aggregated into counts, since equal values are kept or removed together. A group
with a moderate number of distinct values runs all iterations in one task; a larger group runs
each iteration as a Spark job.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from lanewatch.forest.features import feature_value
from lanewatch.functions.sql import literal
from lanewatch.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    project,
    union_all,
)
from lanewatch.operators.joins import HotKeys, lookup_join
from lanewatch.schemas import FEATURES, build_schema
from lanewatch.workspace import checkpoint, checkpoint_with_metrics

MAX_VALUES_PER_TASK = 1_000_000

# Keeps values exactly on the clipping threshold, regardless of floating-point rounding.
TOLERANCE = 1e-9

_GROUP_KEYS = ("supplier_id", "feature_name")
_RANGE_SCHEMA = build_schema(
    supplier_id=LongType(),
    feature_name=StringType(),
    n_kept=LongType(),
    n_removed=LongType(),
    n_rounds=IntegerType(),
    mean_value=DoubleType(),
    sd_value=DoubleType(),
)


def compute_normal_ranges(orders: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute the mean and standard deviation per supplier and feature, excluding outliers."""
    if n_sigma < 1:
        raise ValueError(
            "With less than one standard deviation, a round could remove every value"
        )
    values = explode_rows(
        orders.where("supplier_id IS NOT NULL"),
        ["supplier_id"],
        [
            {"feature_name": literal(name), "value": feature_value(name)}
            for name in FEATURES
        ],
    )
    counts, metrics = checkpoint_with_metrics(
        aggregate(values, [*_GROUP_KEYS, "value"], n="count(*)"), n_rows="count(*)"
    )
    if metrics["n_rows"] > MAX_VALUES_PER_TASK:
        hot_keys = HotKeys.of(counts, _GROUP_KEYS, MAX_VALUES_PER_TASK)
        if hot_keys.n_rows:
            large_groups, small_groups = hot_keys.split(counts)
            large_ranges = _sigma_clip_distributed(checkpoint(large_groups), n_sigma)
            return large_ranges.union(_sigma_clip_with_arrow(small_groups, n_sigma))
    return _sigma_clip_with_arrow(counts, n_sigma)


def _sigma_clip_with_arrow(counts: DataFrame, n_sigma: float) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        weights = group["n"].to_numpy()
        n_values = weights.sum()
        for n_rounds in count():
            mean = np.average(values, weights=weights) if len(values) > 1 else values[0]
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_inlier = np.abs(values - mean) <= n_sigma * stddev + TOLERANCE
            if is_inlier.all():
                break
            values = values[is_inlier]
            weights = weights[is_inlier]
        return pa.table(
            {
                **{name: group[name][:1] for name in _GROUP_KEYS},
                "n_kept": [weights.sum()],
                "n_removed": [n_values - weights.sum()],
                "n_rounds": pa.array([n_rounds], pa.int32()),
                "mean_value": [mean],
                "sd_value": [stddev],
            }
        )

    return counts.groupBy(*_GROUP_KEYS).applyInArrow(clip_group, _RANGE_SCHEMA)


def _sigma_clip_distributed(counts: DataFrame, n_sigma: float) -> DataFrame:
    """Sigma-clip with Spark jobs. Inliers form an interval, so iterations pass on only its bounds."""
    bounds = aggregate(
        counts, _GROUP_KEYS, n_values="sum(n)", low="min(value)", high="max(value)"
    )
    results = []
    for n_rounds in count():
        inliers = lookup_join(counts, bounds, _GROUP_KEYS, "inner").where(
            "value BETWEEN low AND high"
        )
        means = aggregate(
            inliers,
            _GROUP_KEYS,
            mean_value="IF(count(*) = 1, min(value), sum(value * n) / sum(n))",
        )
        moments = aggregate(
            lookup_join(inliers, means, _GROUP_KEYS),
            [*_GROUP_KEYS, "n_values", "mean_value"],
            n_kept="sum(n)",
            sd_value="sqrt(sum(pow(value - mean_value, 2) * n) / sum(n))",
            least_kept="min(value)",
            most_kept="max(value)",
        )
        max_deviation = f"({literal(float(n_sigma))} * sd_value + {literal(TOLERANCE)})"
        next_bounds = {
            "low": f"greatest(least_kept, mean_value - {max_deviation})",
            "high": f"least(most_kept, mean_value + {max_deviation})",
        }
        has_outliers = "(least_kept < low OR most_kept > high)"
        moments, metrics = checkpoint_with_metrics(
            derive(moments, **next_bounds), n_open=f"count_if({has_outliers})"
        )

        converged = derive(
            moments.where(f"NOT {has_outliers}"),
            n_removed="n_values - n_kept",
            n_rounds=str(n_rounds),
        )
        results.append(project(converged, *_RANGE_SCHEMA.names))
        if not metrics["n_open"]:
            break
        bounds = project(moments.where(has_outliers), *bounds.columns)
    return union_all(results)
