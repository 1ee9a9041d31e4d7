"""Queries that fit models, or score the stored orders with the forest in saved_forest."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lanewatch.forest import detectors
from lanewatch.forest.features import standardize
from lanewatch.forest.fitting import fit_forest
from lanewatch.forest.scoring import load_forest
from lanewatch.forest.trees import Forest
from lanewatch.jobs.detect import detect, detect_with_forest
from lanewatch.jobs.stages import run_stages
from lanewatch.models.late_delivery import predict_holdout_orders
from lanewatch.models.normal_ranges import compute_normal_ranges
from lanewatch.models.patterns import cluster_patterns
from lanewatch.operators.frames import project
from lanewatch.plans import DEFAULT_RUN_TIME
from lanewatch.reports import scores
from lanewatch.reports.anomalies import enrich_orders_with_tiers
from lanewatch.schemas import FEATURES
from lanewatch.sources.tables import open_store, read_table, read_tables
from lanewatch.sources.versioned import save_table
from lanewatch.workspace import new_scratch_path


def _load_orders_and_forest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Forest]:
    orders, nodes = read_tables(spark, data_dir, "stored_orders", "saved_forest")
    return orders, load_forest(nodes)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run preprocess, load and detect on an empty store, and return orders with risk tiers."""
    lines = read_table(spark, data_dir, "order_lines")
    store = run_stages(
        spark, lines, output_dir or new_scratch_path(spark, "run"), run_time
    )
    return enrich_orders_with_tiers(
        store.anomaly_results.read(), store.orders.read(), store.suppliers.read()
    )


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the detection job: fit a forest on the stored orders and return the new results."""
    store = open_store(spark, data_dir, output_dir, "orders", "anomaly_results")
    detect(store, run_time)
    return store.anomaly_results.read()


def replace_anomaly_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite the stored results with the orders flagged by the saved forest, and return them."""
    store = open_store(spark, data_dir, output_dir, "orders", "anomaly_results")
    detect_with_forest(
        store, load_forest(read_table(spark, data_dir, "saved_forest")), run_time
    )
    return store.anomaly_results.read()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each order's four model features, filling nulls with 0 before scaling."""
    scaled = standardize(read_table(spark, data_dir, "stored_orders"))
    return project(scaled, "order_id", *(f"z_{name}" for name in FEATURES))


def fit_isolation_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a forest on the stored orders' unscaled features, and write it as a table of nodes."""
    nodes = fit_forest(read_table(spark, data_dir, "stored_orders")).withColumnRenamed(
        "sample_keys", "order_ids"
    )
    return save_table(nodes, f"{output_dir or new_scratch_path(spark, 'model')}/forest")


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored order's mean path length and raw score without refitting."""
    return scores.compute_order_scores(*_load_orders_and_forest(spark, data_dir))


def flag_and_tier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk tier to each stored order and flag the lowest-scoring 5%."""
    return scores.compute_order_tiers(*_load_orders_and_forest(spark, data_dir))


def approx_flag_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign anomaly flags and risk tiers using a threshold estimated in a single pass."""
    return scores.estimate_order_tiers(*_load_orders_and_forest(spark, data_dir))


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in each of the four risk tiers, with the total number and percentage flagged."""
    return scores.count_orders_by_tier(flag_and_tier_orders(spark, data_dir))


def anomaly_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new scoring run with the stored results to show flag and risk tier changes."""
    return scores.compare_with_stored_results(
        flag_and_tier_orders(spark, data_dir),
        read_table(spark, data_dir, "stored_anomalies"),
    )


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score threshold and flagged order counts for several contamination rates."""
    return scores.sweep_contamination(*_load_orders_and_forest(spark, data_dir))


def forest_size_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare smaller forests with the full forest to measure convergence by tree count."""
    return scores.compare_forest_sizes(*_load_orders_and_forest(spark, data_dir))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flagged order's score gain from setting one feature at a time to its median."""
    return scores.explain_flags(*_load_orders_and_forest(spark, data_dir))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each feature's monthly and overall distributions."""
    return scores.compute_feature_drift(read_table(spark, data_dir, "stored_orders"))


def detect_anomalies_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored order relative to the orders in the same market."""
    return detectors.detect_per_market(read_table(spark, data_dir, "stored_orders"))


def detect_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in all cleaned lines, including those dropped by per-order deduplication."""
    return detectors.detect_lines(read_table(spark, data_dir, "order_lines"))


def detect_unusual_supplier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect risky suppliers by running the forest on monthly scorecards."""
    return detectors.detect_supplier_month_anomalies(
        read_table(spark, data_dir, "stored_orders")
    )


def backtest_detection_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest detection by scoring each quarter with a forest fitted only on earlier orders."""
    return detectors.backtest_by_quarter(read_table(spark, data_dir, "stored_orders"))


def forest_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure stability by counting how many of five differently seeded forests flag each order."""
    return detectors.evaluate_seed_stability(
        read_table(spark, data_dir, "stored_orders")
    )


def supplier_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's mean and spread per feature after iterative outlier removal."""
    return compute_normal_ranges(read_table(spark, data_dir, "stored_orders"))


def cluster_anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored anomalies into five patterns, e.g. long delays, bulk orders or large losses."""
    return cluster_patterns(read_table(spark, data_dir, "stored_anomalies"))


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-shipment probability for the last 180 days of orders, training on the rest."""
    return predict_holdout_orders(read_table(spark, data_dir, "stored_orders"))
