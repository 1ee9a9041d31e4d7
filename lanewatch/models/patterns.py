"""Cluster flagged orders into anomaly patterns with k-means on their standardized features.

MLlib's k-means is seeded per partition, so its clusters change with the file layout. Here,
k-means++ samples centroids by hash instead. Several runs are initialized, refined and compared on
all rows. They share one aggregation per step, so only their centroids are collected to the driver.
"""

import json
from itertools import groupby

from pyspark.sql import DataFrame, Row

from lanewatch.forest.features import build_feature_matrix, standardize
from lanewatch.functions.sql import comma_separated
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.schemas import FEATURES

N_STARTS = 10

# A run has converged once at most this fraction of rows is closer to another cluster's mean.
MAX_MISPLACED_SHARE = 0.005

_ROUNDING_TOLERANCE = 1e-20
_COORDINATES = [f"z_{name}" for name in FEATURES]
_POINT = f"array({comma_separated(_COORDINATES)})"

Centroids = list[list[float]]


def cluster_patterns(
    results: DataFrame, n_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each result's cluster, numbered from 1 by descending size, and distance to its mean.

    Produces ``n_clusters`` non-empty clusters, or one per distinct point if there are fewer.
    """
    points = standardize(build_feature_matrix(results, "result_id"))
    initial_centroids = _init_centroids(
        points, {run_id: [] for run_id in range(N_STARTS)}, n_clusters, seed
    )
    if not initial_centroids[0]:
        return project(
            points, "result_id", cluster_no="int(NULL)", centre_distance="double(NULL)"
        )
    # Round the costs so that equivalent runs tie and the first one is selected.
    centroids, clusters = min(
        _run_kmeans(points, initial_centroids, seed),
        key=lambda run: float(f"{sum(c.cost for c in run[1]):.6g}"),
    )

    by_size = sorted(clusters, key=lambda cluster: (-cluster.n_rows, cluster.first_id))
    cluster_numbers = comma_separated(
        str(by_size.index(cluster) + 1) for cluster in clusters
    )
    with_distances = _add_centroid_distances(
        points, {0: centroids}, {0: [cluster.mean for cluster in clusters]}
    )
    return project(
        with_distances,
        "result_id",
        cluster_no=f"array({cluster_numbers})[{_argmin_sql('distances')}]",
        centre_distance=f"sqrt(other_distances[{_argmin_sql('distances')}])",
    )


def _argmin_sql(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def _add_centroid_distances(
    points: DataFrame,
    centroids: dict[int, Centroids],
    other_centroids: dict[int, Centroids],
) -> DataFrame:
    """Return one row per point and run, with squared distances to the run's two centroid sets."""
    runs = [
        {"start": n, "centres": centroids[n], "others": other_centroids.get(n)}
        for n in centroids
    ]
    schema = "array<struct<start: int, centres: array<array<double>>, others: array<array<double>>>>"
    squared_distance = " + ".join(
        f"pow({name} - it[{i}], 2)" for i, name in enumerate(_COORDINATES)
    )
    return derive(
        points.selectExpr("*", f"inline(from_json('{json.dumps(runs)}', '{schema}'))"),
        distances=f"transform(centres, it -> {squared_distance})",
        other_distances=f"transform(others, it -> {squared_distance})",
    )


def _init_centroids(
    points: DataFrame, centroids: dict[int, Centroids], n_clusters: int, seed: int
) -> dict[int, Centroids]:
    """Add centroids with k-means++ until each run has ``n_clusters`` or every point is a centroid.

    Weighted sampling selects the row with the smallest exponential key, whose rate is the squared
    distance to the nearest centroid.
    """
    centroids = dict(centroids)
    while incomplete := {
        run_id: chosen
        for run_id, chosen in centroids.items()
        if len(chosen) < n_clusters
    }:
        hash_bits = (
            f"shiftrightunsigned(xxhash64({seed}, start, size(centres), result_id), 11)"
        )
        sampling_key = f"-ln(({hash_bits} + 1) / pow(2, 53)) / odds"
        weighted = derive(
            _add_centroid_distances(points, incomplete, {}),
            odds="coalesce(array_min(distances), 1)",
        )
        sampled = aggregate(
            weighted.where("odds > 0"),
            ["start"],
            point=f"min_by({_POINT}, {sampling_key})",
        ).collect()
        if not sampled:
            break
        centroids |= {row.start: [*centroids[row.start], row.point] for row in sampled}
    return centroids


def _run_lloyd_step(
    points: DataFrame,
    prev_centroids: dict[int, Centroids],
    centroids: dict[int, Centroids],
) -> dict[int, list[Row]]:
    """Return each run's non-empty clusters, counting rows reassigned since ``prev_centroids``."""
    # Clamp the mean so that rounding error cannot shift it when all points are identical.
    means = (
        f"least(greatest(avg({name}), min({name})), max({name}))"
        for name in _COORDINATES
    )
    old_distance = f"distances[{_argmin_sql('other_distances')}]"
    clusters = aggregate(
        derive(
            _add_centroid_distances(points, centroids, prev_centroids),
            cluster=_argmin_sql("distances"),
        ),
        ["start", "cluster"],
        n_rows="count(*)",
        n_won=f"count_if(distances[cluster] < {old_distance} - {_ROUNDING_TOLERANCE})",
        first_id="min(result_id)",
        mean=f"array({comma_separated(means)})",
        cost=f"count(*) * ({' + '.join(f'var_pop({name})' for name in _COORDINATES)})",
    )
    by_run = groupby(sorted(clusters.collect()), key=lambda cluster: cluster.start)
    return {run_id: list(run_clusters) for run_id, run_clusters in by_run}


def _run_kmeans(
    points: DataFrame, initial_centroids: dict[int, Centroids], seed: int
) -> list[tuple[Centroids, list[Row]]]:
    """Iterate each run until it converges with no empty cluster; return centroids and clusters."""
    n_clusters = len(initial_centroids[0])
    converged = {}
    centroids, clusters = initial_centroids, _run_lloyd_step(
        points, initial_centroids, initial_centroids
    )
    n_rows = sum(cluster.n_rows for cluster in clusters[0])
    while centroids:
        means = {
            run_id: [cluster.mean for cluster in clusters[run_id]]
            for run_id in centroids
        }
        means = _init_centroids(points, means, n_clusters, seed)
        next_clusters = _run_lloyd_step(points, centroids, means)
        for run_id in centroids:
            is_stable = (
                sum(c.n_won for c in next_clusters[run_id])
                <= MAX_MISPLACED_SHARE * n_rows
            )
            if is_stable and len(clusters[run_id]) == n_clusters:
                converged[run_id] = centroids[run_id], clusters[run_id]
        centroids = {
            run_id: run_means
            for run_id, run_means in means.items()
            if run_id not in converged
        }
        clusters = next_clusters
    return [converged[run_id] for run_id in initial_centroids]
