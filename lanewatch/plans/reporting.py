"""Read-only reports on the stored orders, suppliers and anomaly results."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.reports import anomalies, delivery
from lanewatch.sources.tables import read_table, read_tables


def anomaly_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored anomaly result with its order and supplier, most anomalous first."""
    tables = read_tables(
        spark, data_dir, "stored_anomalies", "stored_orders", "stored_suppliers"
    )
    return anomalies.anomaly_detail(*tables)


def supplier_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's orders by risk tier."""
    tables = read_tables(
        spark, data_dir, "stored_anomalies", "stored_orders", "stored_suppliers"
    )
    return anomalies.supplier_risk_summary(*tables)


def supplier_late_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all suppliers by late rate and include their stored order counts."""
    return delivery.supplier_late_ranking(
        *read_tables(spark, data_dir, "stored_suppliers", "stored_orders")
    )


def score_unit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the stored scores to [0, 1], where 1 is the most anomalous."""
    return anomalies.normalize_scores(read_table(spark, data_dir, "stored_anomalies"))


def percentile_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign risk tiers by score percentile: the worst 5% HIGH, up to 20% MEDIUM, the rest LOW."""
    return anomalies.assign_percentile_tiers(
        read_table(spark, data_dir, "stored_anomalies")
    )


def worst_anomalies_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's five most anomalous flagged orders for review."""
    return anomalies.worst_per_supplier(
        *read_tables(spark, data_dir, "stored_anomalies", "stored_orders")
    )


def product_anomaly_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each product's anomaly rate over the overall and category rates."""
    return anomalies.product_lift(
        *read_tables(spark, data_dir, "stored_anomalies", "stored_orders")
    )


def monthly_delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly late rate and mean delay by market, with prior-month and prior-year rates."""
    return delivery.monthly_trend(read_table(spark, data_dir, "stored_orders"))


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay and anomaly metrics by market, region and shipping mode, with a grand total."""
    return delivery.rollup(
        *read_tables(spark, data_dir, "stored_orders", "stored_anomalies")
    )


def late_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source system's late flag and delivery status with the measured delay."""
    return delivery.compute_late_flag_agreement(
        read_table(spark, data_dir, "stored_orders")
    )


def supplier_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's rolling 30-day late rate and mean delay to help spot disruptions."""
    return delivery.compute_rolling_late_rate(
        read_table(spark, data_dir, "stored_orders")
    )


def supplier_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay percentiles per supplier to show the tail that scorecard means hide."""
    return delivery.compute_delay_percentiles(
        read_table(spark, data_dir, "stored_orders")
    )


def overdue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's daily backlog of overdue orders awaiting shipment."""
    return delivery.overdue_backlog(read_table(spark, data_dir, "stored_orders"))


def supplier_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of weeks in which a supplier's late rate was well above its baseline."""
    return delivery.disruptions(read_table(spark, data_dir, "stored_orders"))
