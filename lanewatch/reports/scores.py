"""Anomaly score reports and model diagnostics for stored orders, using a trained forest."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from lanewatch.forest.features import build_feature_matrix
from lanewatch.forest.scoring import (
    flag_anomalies,
    mean_path,
    raw_score,
    score_from_path_length,
    score_rows,
    with_risk_levels,
)
from lanewatch.forest.trees import Forest
from lanewatch.functions.numbers import percentage
from lanewatch.functions.risk import (
    CONTAMINATION,
    NORMAL,
    RISK_LEVELS,
    RISK_THRESHOLDS,
    risk_level,
)
from lanewatch.functions.sql import comma_separated, literal
from lanewatch.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    project,
    build_summary_rows,
)
from lanewatch.operators.percentiles import (
    SKETCH_ACCURACY,
    compute_order_statistics,
    percentile_ranks,
    compute_percentiles,
)
from lanewatch.reports.anomalies import get_latest_results
from lanewatch.schemas import FEATURES
from lanewatch.workspace import scratch_table


def compute_order_scores(orders: DataFrame, forest: Forest) -> DataFrame:
    """Return each order's mean path length and raw score."""
    path_lengths = orders.select("order_id", mean_path(forest).alias("mean_path"))
    return derive(path_lengths, raw_score=score_from_path_length(forest, "mean_path"))


def compute_order_tiers(
    orders: DataFrame, forest: Forest, contamination: float = CONTAMINATION
) -> DataFrame:
    """Score and tier each order, flagging the lowest-scoring ``contamination`` fraction."""
    tiered = flag_anomalies(score_rows(orders, forest, "order_id"), contamination)
    return project(tiered, "order_id", "anomaly_score", "is_anomaly", "risk_level")


def estimate_order_tiers(
    orders: DataFrame, forest: Forest, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag and tier orders using exact raw scores and a single-pass approximate threshold."""
    scored = score_rows(orders, forest, "order_id")
    estimate = aggregate(
        scored,
        offset=f"percentile_approx(raw_score, {contamination}, {SKETCH_ACCURACY})",
    )
    with_offset = derive(
        scored, score_offset=f"double({literal(estimate.first().offset)})"
    )
    return with_risk_levels(with_offset, "score_offset").drop("anomaly_score")


def count_orders_by_tier(tiers: DataFrame) -> DataFrame:
    """Return order counts per tier, including empty tiers, and the overall flagged percentage.

    ``tiers`` is the output of ``compute_order_tiers``.
    """
    n_flagged = f"count_if(risk_level != '{NORMAL}')"
    return build_summary_rows(
        tiers,
        [
            {
                "risk_level": literal(level),
                "n_orders": f"count_if(risk_level = {literal(level)})",
                "n_flagged": n_flagged,
                "flagged_pct": percentage(n_flagged, "count(*)"),
            }
            for level in RISK_LEVELS
        ],
    )


def compare_with_stored_results(tiers: DataFrame, results: DataFrame) -> DataFrame:
    """Compare ``compute_order_tiers`` output with stored results for orders flagged in either."""
    new_levels = project(tiers, "order_id", new_level="risk_level")
    old_levels = project(
        get_latest_results(results), "order_id", "result_id", old_level="risk_level"
    )
    return project(
        new_levels.join(old_levels, "order_id", "full").where(
            f"result_id IS NOT NULL OR new_level != '{NORMAL}'"
        ),
        "order_id",
        "old_level",
        "new_level",
        change_kind=f"""CASE
            WHEN new_level IS NULL THEN 'gone'
            WHEN result_id IS NULL THEN 'new'
            WHEN new_level = '{NORMAL}' THEN 'cleared'
            WHEN new_level = old_level THEN 'same'
            ELSE 'moved'
        END""",
    )


def sweep_contamination(
    orders: DataFrame, forest: Forest, percentages: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Return the score threshold and flagged counts per tier for each contamination percentage."""
    scored = score_rows(orders, forest)
    ranks = percentile_ranks([pct / 100 for pct in percentages])
    score_stats = compute_order_statistics(scored, ["raw_score"], ranks)["raw_score"]

    def build_metric_exprs(pct: int) -> dict[str, str]:
        offset = f"double({literal(score_stats.percentile(pct / 100))})"
        level = risk_level(f"raw_score - {offset}")
        return {
            "contamination_pct": str(pct),
            "score_offset": offset,
            "n_flagged": f"count_if(raw_score < {offset})",
            **{
                f"n_{tier.lower()}": f"count_if({level} = '{tier}')"
                for tier in RISK_THRESHOLDS
            },
        }

    return build_summary_rows(scored, [build_metric_exprs(pct) for pct in percentages])


def compare_forest_sizes(
    orders: DataFrame,
    forest: Forest,
    sizes: Sequence[int] = (25, 50, 100, 150),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """For each size N, compare scores and flags from the first N trees with the full forest's."""
    # Slice the forest at each size and sum the partial results, so each tree is evaluated once.
    stops = sorted({min(size, forest.n_trees) for size in sizes} | {forest.n_trees})
    subforests = {
        stop: forest.part(start, stop) for start, stop in pairwise([0, *stops])
    }
    path_lengths = orders.select(
        *(mean_path(part).alias(f"path_{stop}") for stop, part in subforests.items())
    )

    def build_score_sql(n_trees: int) -> str:
        total_path_length = " + ".join(
            f"path_{stop} * {part.n_trees}"
            for stop, part in subforests.items()
            if stop <= n_trees
        )
        return score_from_path_length(forest, f"({total_path_length}) / {n_trees}")

    scored = scratch_table(
        project(
            path_lengths, **{f"score_{stop}": build_score_sql(stop) for stop in stops}
        )
    )
    offsets = compute_percentiles(scored, scored.columns, contamination)
    is_flagged = {
        column: f"{column} < {literal(offset)}" for column, offset in offsets.items()
    }

    def build_metric_exprs(size: int) -> dict[str, str]:
        subset_score = f"score_{min(size, forest.n_trees)}"
        full_score = f"score_{forest.n_trees}"
        return {
            "n_trees": str(size),
            "n_flagged": f"count_if({is_flagged[subset_score]})",
            "n_shared": f"count_if({is_flagged[subset_score]} AND {is_flagged[full_score]})",
            "mean_abs_diff": f"avg(abs({subset_score} - {full_score}))",
            "max_abs_diff": f"max(abs({subset_score} - {full_score}))",
        }

    return build_summary_rows(scored, [build_metric_exprs(size) for size in sizes])


def explain_flags(
    orders: DataFrame, forest: Forest, contamination: float = CONTAMINATION
) -> DataFrame:
    """For each flagged order, return the score gain from replacing each feature with its median."""
    feature_matrix = build_feature_matrix(orders, "order_id")
    median_exprs = {
        name: f"double({literal(median)})"
        for name, median in compute_percentiles(feature_matrix, FEATURES, 0.5).items()
    }
    scored = score_rows(feature_matrix, forest, *feature_matrix.columns)
    flagged = flag_anomalies(scored, contamination).where("anomaly_score < 0")

    counterfactual_scores = {
        f"score_{replaced_feature}": raw_score(
            forest,
            [
                median_exprs[name] if name == replaced_feature else name
                for name in FEATURES
            ],
        )
        for replaced_feature in FEATURES
    }
    gains = f"array({comma_separated(f'{score} - raw_score' for score in counterfactual_scores)})"
    compared = derive(
        flagged.withColumns(counterfactual_scores),
        main_cause=f"array_position({gains}, array_max({gains}))",
    )
    return explode_rows(
        compared,
        ["order_id"],
        [
            {
                "feature_name": literal(name),
                "feature_value": name,
                "typical_value": median_exprs[name],
                "score_gain": f"score_{name} - raw_score",
                "is_main_cause": f"main_cause = {position}",
            }
            for position, name in enumerate(FEATURES, start=1)
        ],
    )


def compute_feature_drift(orders: DataFrame, n_bins: int = 10) -> DataFrame:
    """Measure monthly drift for each feature.

    Drift is the total variation distance from the overall distribution, over quantile bins.
    """
    feature_matrix = build_feature_matrix(
        orders.where("order_date IS NOT NULL"),
        "trunc(order_date, 'MONTH') AS month_start",
    )
    edge_ranks = [f"({k} * n - 1) DIV {n_bins}" for k in range(1, n_bins)]
    edges = compute_order_statistics(feature_matrix, FEATURES, edge_ranks)

    def build_bin_sql(name: str) -> str:
        edges_below = (
            f"int({name} > {literal(edge)})" for edge in edges[name].at_rank.values()
        )
        return " + ".join(["0", *edges_below])

    binned = explode_rows(
        feature_matrix,
        ["month_start"],
        [
            {"feature_name": literal(name), "value": name, "bin": build_bin_sql(name)}
            for name in FEATURES
        ],
    )
    bin_counts = {f"n_{index}": f"count_if(bin = {index})" for index in range(n_bins)}
    monthly_stats = aggregate(
        binned,
        ["month_start", "feature_name"],
        n_orders="count(*)",
        mean_value="avg(value)",
        **bin_counts,
    )
    window = "OVER (PARTITION BY feature_name)"
    abs_diffs = (
        f"abs({n} / n_orders - sum({n}) {window} / sum(n_orders) {window})"
        for n in bin_counts
    )
    return derive(monthly_stats, drift=f"({' + '.join(abs_diffs)}) / 2").drop(
        *bin_counts
    )
