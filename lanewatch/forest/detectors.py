"""Isolation forest detectors by market, order line, supplier-month, quarter and seed."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from lanewatch.forest.features import build_feature_matrix
from lanewatch.forest.fitting import (
    DEFAULT_SETTINGS,
    ForestSettings,
    fit_forest,
    fit_forests,
)
from lanewatch.forest.scoring import (
    can_broadcast,
    flag_anomalies,
    load_forest,
    load_forests,
    raw_score,
    score_by_group,
    score_rows,
    with_risk_levels,
)
from lanewatch.functions.numbers import mean_of_hundredths, percentage
from lanewatch.functions.risk import CONTAMINATION
from lanewatch.functions.sql import comma_separated, literal
from lanewatch.operators.cleaning import clean_lines, fill_unknown_text
from lanewatch.operators.frames import aggregate, derive, project, repartition_if_small
from lanewatch.operators.joins import lookup_join
from lanewatch.operators.percentiles import (
    compute_percentiles,
    compute_percentiles_by_key,
)
from lanewatch.schemas import SUPPLIER_METRICS
from lanewatch.workspace import checkpoint, scratch_table


def detect_per_market(
    orders: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score orders and assign risk levels using a separate forest and threshold per market."""
    features_df = build_feature_matrix(
        fill_unknown_text(orders, ["market"]), "order_id", "market"
    )
    scored_df = score_by_group(
        features_df, fit_forests(features_df, "market", settings=settings), "market"
    )
    scored_df = scratch_table(project(scored_df, "order_id", "market", "raw_score"))
    offsets = compute_percentiles_by_key(
        scored_df, ["market"], "raw_score", score_offset=contamination
    )
    flagged_df = with_risk_levels(
        lookup_join(scored_df, offsets, ["market"]), "score_offset"
    )
    return project(flagged_df, *scored_df.columns, "anomaly_score", "risk_level")


def detect_lines(
    lines: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score and flag cleaned order lines; is_first_line marks those the order table would keep."""
    features_df = scratch_table(
        build_feature_matrix(clean_lines(lines), "line_id", "order_id")
    )
    forest = load_forest(fit_forest(features_df, "line_id", settings=settings))
    flagged_df = flag_anomalies(
        score_rows(features_df, forest, "line_id", "order_id"), contamination
    )
    # Join on line_id, which is unique on both sides, to avoid skew from very large orders.
    first_lines = project(
        aggregate(features_df, ["order_id"], line_id="min(line_id)"),
        "line_id",
        _is_first="true",
    )
    return project(
        flagged_df.join(first_lines, "line_id", "left"),
        "line_id",
        "order_id",
        "_is_first IS NOT NULL AS is_first_line",
        "raw_score",
        "is_anomaly",
    )


def build_monthly_scorecards(orders: DataFrame) -> DataFrame:
    """Aggregate scorecard metrics by supplier and calendar month, treating nulls as 0."""
    valid_orders = orders.where("supplier_id IS NOT NULL AND order_date IS NOT NULL")
    return aggregate(
        derive(valid_orders, month_start="trunc(order_date, 'MONTH')"),
        ["supplier_id", "month_start"],
        total_orders="count(*)",
        avg_delay_days=mean_of_hundredths("coalesce(sum(delay_days), 0)", "count(*)"),
        late_rate=percentage("count_if(delay_days > 0)", "count(*)"),
        avg_quantity="avg(coalesce(quantity, 0))",
    )


def detect_supplier_month_anomalies(
    orders: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score the monthly scorecards and flag anomalous supplier-months."""
    scorecards = checkpoint(build_monthly_scorecards(orders))
    forest = load_forest(
        fit_forest(
            scorecards, "xxhash64(supplier_id, month_start)", SUPPLIER_METRICS, settings
        )
    )
    scored_df = score_rows(
        scorecards, forest, *scorecards.columns, features=SUPPLIER_METRICS
    )
    return project(
        flag_anomalies(scored_df, contamination), *scored_df.columns, "is_anomaly"
    )


def _with_order_quarter(orders: DataFrame) -> DataFrame:
    dated_orders = orders.where("order_date IS NOT NULL")
    quarter_start_expr = "unix_date(trunc(order_date, 'QUARTER'))"
    return build_feature_matrix(
        dated_orders, "order_id", f"{quarter_start_expr} AS own_quarter"
    )


def _quarters_with_history(orders: DataFrame, min_prior_orders: int) -> list[int]:
    # Safe to collect: at most four rows per calendar year.
    counts = sorted(
        aggregate(_with_order_quarter(orders), ["own_quarter"], n="count(*)").collect()
    )
    prior_counts = accumulate((row.n for row in counts), initial=0)
    return [
        row.own_quarter for row, n in zip(counts, prior_counts) if n >= min_prior_orders
    ]


def _expand_to_backtest_quarters(orders: DataFrame, quarters: list[int]) -> DataFrame:
    """Replicate each order for every quarter in ``quarters`` that trains or tests on it."""
    quarter_expr = (
        f"explode(CAST(array({comma_separated(map(str, quarters))}) AS ARRAY<INT>))"
    )
    return derive(_with_order_quarter(orders), quarter=quarter_expr).where(
        "own_quarter <= quarter"
    )


def backtest_by_quarter(
    orders: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Flag each quarter's orders using a forest and threshold fitted only on earlier orders.

    Quarters with fewer than ``settings.sample_size`` prior orders are skipped. Each threshold is
    computed over all prior orders, so an order is rescored for every quarter after its own.
    """
    quarters = _quarters_with_history(orders, settings.sample_size)
    train_df = _expand_to_backtest_quarters(orders, quarters).where(
        "own_quarter < quarter"
    )
    forests = fit_forests(train_df, "quarter", settings=settings)

    expanded_df = _expand_to_backtest_quarters(
        repartition_if_small(orders, "order_id"), quarters
    )
    scored_df = score_by_group(expanded_df, forests, "quarter")
    # Training scores are only used to compute the threshold, so skip writing their order ids.
    test_id_expr = "IF(own_quarter = quarter, order_id, NULL)"
    scored_df = scratch_table(
        project(scored_df, "quarter", "raw_score", order_id=test_id_expr)
    )
    train_scores = scored_df.where("order_id IS NULL")
    test_scores = scored_df.where("order_id IS NOT NULL")

    offsets = compute_percentiles_by_key(
        train_scores, ["quarter"], "raw_score", score_offset=contamination
    )
    flagged_df = with_risk_levels(
        lookup_join(test_scores, offsets, ["quarter"]), "score_offset"
    )
    return project(
        flagged_df,
        "order_id",
        "date_from_unix_date(quarter) AS quarter_start",
        "n AS n_train",
        "raw_score",
        "score_offset",
        "is_anomaly",
    )


def evaluate_seed_stability(
    orders: DataFrame,
    seeds: Sequence[int] = (42, 43, 44, 45, 46),
    settings: ForestSettings = DEFAULT_SETTINGS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Fit one forest per seed; return each order's raw scores and how many forests flag it."""
    per_seed_df = derive(
        orders, seed=f"explode(array({comma_separated(map(literal, seeds))}))"
    )
    nodes = fit_forests(per_seed_df, "seed", settings=settings, seed="seed")
    seed_by_column = {f"score_{i}": seed for i, seed in enumerate(seeds)}
    if can_broadcast(len(seeds) * settings.n_trees, settings.sample_size):
        forests = load_forests(nodes, "seed")
        columns = {
            name: raw_score(forests[seed]) for name, seed in seed_by_column.items()
        }
        scored_df = repartition_if_small(orders, "order_id").withColumns(columns)
    else:
        scored_df = aggregate(
            score_by_group(
                build_feature_matrix(per_seed_df, "order_id", "seed"), nodes, "seed"
            ),
            ["order_id"],
            **{
                name: f"max(IF(seed = {seed}, raw_score, NULL))"
                for name, seed in seed_by_column.items()
            },
        )
    scored_df = scratch_table(project(scored_df, "order_id", *seed_by_column))
    offsets = compute_percentiles(scored_df, list(seed_by_column), contamination)
    return project(
        scored_df,
        "order_id",
        raw_scores=f"array({comma_separated(seed_by_column)})",
        times_flagged=" + ".join(
            f"int({name} < {literal(offset)})" for name, offset in offsets.items()
        ),
    )
