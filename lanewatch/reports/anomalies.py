"""Dashboard reports that combine the stored anomaly results with their orders and suppliers."""

from pyspark.sql import DataFrame

from lanewatch.functions.numbers import percentage
from lanewatch.functions.risk import NORMAL, RISK_THRESHOLDS
from lanewatch.functions.sql import literal, nulls_last
from lanewatch.operators.cleaning import fill_unknown_text
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.joins import lookup_join, salted_join
from lanewatch.operators.keyed import last_per_key
from lanewatch.operators.ordered import number_rows
from lanewatch.operators.percentiles import compute_order_statistics, percentile_ranks
from lanewatch.schemas import FEATURES, LANE_COLUMNS
from lanewatch.workspace import checkpoint_with_metrics

_SCORE_COLUMNS = ("result_id", "order_id", "anomaly_score")


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the score and risk tier from each order's latest result (highest result_id)."""
    order_results = project(
        results.where("order_id IS NOT NULL"), *_SCORE_COLUMNS, "risk_level"
    )
    return last_per_key(order_results, ["order_id"], ["result_id"])


def add_anomaly_flag(orders: DataFrame, results: DataFrame) -> DataFrame:
    """Add an is_flagged column that is true if the order has at least one anomaly result."""
    flagged_ids = project(results, "order_id", is_flagged="true").distinct()
    return derive(
        orders.join(flagged_ids, "order_id", "left"),
        is_flagged="is_flagged IS NOT NULL",
    )


def enrich_orders_with_tiers(
    results: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Enrich each order with its supplier's late rate and its risk tier (NORMAL if no result)."""
    with_late_rate = lookup_join(
        orders, project(suppliers, "supplier_id", "late_rate"), ["supplier_id"]
    )
    return project(
        with_late_rate.join(get_latest_results(results), "order_id", "left"),
        "order_id",
        "supplier_id",
        "delay_days",
        "quantity",
        "late_rate",
        "anomaly_score",
        risk_level=f"IF(result_id IS NULL, '{NORMAL}', risk_level)",
    )


def supplier_risk_summary(
    results: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Count each supplier's orders by risk tier. Unmatched orders group under a null supplier."""
    count_exprs = {"n_orders": "count(*)", "n_flagged": "count(result_id)"}
    count_exprs |= {
        f"n_{tier.lower()}": f"count_if(risk_level = '{tier}')"
        for tier in RISK_THRESHOLDS
    }
    tiered_orders = orders.join(get_latest_results(results), "order_id", "left")
    supplier_counts = aggregate(tiered_orders, ["supplier_id"], **count_exprs)

    joined = project(
        suppliers, "supplier_id", *LANE_COLUMNS, known_id="supplier_id"
    ).join(supplier_counts, "supplier_id", "full")
    summary = aggregate(
        derive(joined, supplier_id="known_id"),
        ["supplier_id", *LANE_COLUMNS],
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
    return derive(
        summary,
        n_normal="n_orders - n_flagged",
        flagged_pct=percentage("n_flagged", "n_orders"),
    )


def anomaly_detail(
    results: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return every result with its order and supplier, most anomalous first."""
    result_columns = ["order_id", "anomaly_score", "risk_level", *FEATURES]
    order_columns = ["order_date", "product_name", "delivery_status", "supplier_id"]
    supplier_columns = [*LANE_COLUMNS, "late_rate"]
    ranked = number_rows(
        project(results, "result_id", *result_columns),
        [*nulls_last("anomaly_score", "order_id"), "result_id"],
        "rank_no",
    )
    with_order = salted_join(
        ranked, project(orders, "order_id", *order_columns), ["order_id"]
    )
    detail = lookup_join(
        with_order,
        project(suppliers, "supplier_id", *supplier_columns),
        ["supplier_id"],
    )
    columns = [
        "result_id",
        "rank_no",
        *result_columns,
        *order_columns,
        *supplier_columns,
    ]
    return project(detail, *columns).orderBy("rank_no")


def normalize_scores(results: DataFrame) -> DataFrame:
    """Min-max scale scores to [0, 1], where 1 is the most anomalous; 0 if all scores are equal."""
    scores = project(results, score="double(anomaly_score)")
    min_score, max_score = aggregate(
        scores, low="min(score)", high="max(score)"
    ).first()
    score_range = max_score - min_score if max_score != min_score else 1.0
    return project(
        results,
        *_SCORE_COLUMNS,
        unit_score=f"({literal(max_score)} - double(anomaly_score)) / {literal(score_range)}",
    )


def assign_percentile_tiers(
    results: DataFrame, high_quantile: float = 0.05, medium_quantile: float = 0.2
) -> DataFrame:
    """Label scores HIGH up to ``high_quantile``, MEDIUM up to ``medium_quantile``, else LOW."""
    ranks = percentile_ranks([high_quantile, medium_quantile])
    score_stats = compute_order_statistics(results, ["anomaly_score"], ranks)[
        "anomaly_score"
    ]
    tier_expr = f"""CASE
        WHEN anomaly_score <= {literal(score_stats.percentile(high_quantile))} THEN 'HIGH'
        WHEN anomaly_score <= {literal(score_stats.percentile(medium_quantile))} THEN 'MEDIUM'
        WHEN anomaly_score IS NOT NULL THEN 'LOW'
    END"""
    return project(results, *_SCORE_COLUMNS, percentile_level=tier_expr)


def worst_per_supplier(
    results: DataFrame, orders: DataFrame, n_worst: int = 5
) -> DataFrame:
    """Return each supplier's ``n_worst`` most anomalous orders.

    Spark applies the rank limit before the shuffle, so a large supplier does not cause skew.
    """
    scored = get_latest_results(results).where("anomaly_score IS NOT NULL")
    ranked = project(
        scored.join(
            project(orders.where("supplier_id IS NOT NULL"), "order_id", "supplier_id"),
            "order_id",
        ),
        "supplier_id",
        "row_number() OVER (PARTITION BY supplier_id ORDER BY anomaly_score, order_id) AS rank_no",
        "order_id",
        "anomaly_score",
        "risk_level",
    )
    return ranked.where(f"rank_no <= {n_worst}")


def product_lift(results: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the lift of each product's anomaly rate over the overall and category rates."""
    keys = ["category_name", "product_name"]
    anomaly_rate_expr = "sum(n_flagged) / sum(n_orders)"
    with_flag = fill_unknown_text(add_anomaly_flag(orders, results), keys)
    product_counts, overall_metrics = checkpoint_with_metrics(
        aggregate(
            with_flag, keys, n_orders="count(*)", n_flagged="count_if(is_flagged)"
        ),
        share=anomaly_rate_expr,
    )
    category_rates = aggregate(
        product_counts, ["category_name"], category_share=anomaly_rate_expr
    )
    return project(
        lookup_join(product_counts, category_rates, ["category_name"]),
        *product_counts.columns,
        lift=f"try_divide(n_flagged / n_orders, {literal(overall_metrics['share'])})",
        category_lift="try_divide(n_flagged / n_orders, category_share)",
    )
