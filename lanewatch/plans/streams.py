"""Streaming queries over the tables in the data directory.

Each query processes all available files, stops, and returns its output table. Calling it again
with the same ``output_dir`` resumes with the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.forest.scoring import load_forest
from lanewatch.operators.conforming import build_supplier_lookup
from lanewatch.sources.tables import read_table, read_tables, stream_table
from lanewatch.streaming.alerts import RefittingScorer, start_alert_stream
from lanewatch.streaming.lines import (
    start_daily_late_rate_stream,
    start_first_lines_stream,
    start_scorecard_stream,
)
from lanewatch.streaming.orders import start_order_upsert_stream
from lanewatch.workspace import new_scratch_path


def stream_first_line_per_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the first line of each order, handling late, out-of-order and duplicate lines."""
    lines = stream_table(spark, data_dir, "order_lines")
    return start_first_lines_stream(
        lines, output_dir or new_scratch_path(spark, "stream")
    ).catch_up()


def stream_supplier_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the lane scorecard incrementally, without reprocessing history."""
    lines = stream_table(spark, data_dir, "order_lines")
    return start_scorecard_stream(
        lines, output_dir or new_scratch_path(spark, "stream")
    ).catch_up()


def stream_daily_late_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the late rate per market and ship date, updating it for late-arriving lines."""
    lines = stream_table(spark, data_dir, "order_lines")
    return start_daily_late_rate_stream(
        lines, output_dir or new_scratch_path(spark, "stream")
    ).catch_up()


def stream_upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of staged rows into the orders table."""
    job = start_order_upsert_stream(
        stream_table(spark, data_dir, "staged_orders"),
        read_table(spark, data_dir, "stored_orders"),
        build_supplier_lookup(
            *read_tables(spark, data_dir, "stored_suppliers", "staged_suppliers")
        ),
        output_dir or new_scratch_path(spark, "stream"),
    )
    return job.catch_up()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert with a risk tier for each line scoring below the stored orders' threshold."""
    forest = load_forest(read_table(spark, data_dir, "saved_forest"))
    lines = stream_table(spark, data_dir, "order_lines")
    stored_orders = read_table(spark, data_dir, "stored_orders")
    job = start_alert_stream(
        lines, forest, stored_orders, output_dir or new_scratch_path(spark, "stream")
    )
    return job.catch_up()


def stream_refit_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid line with a forest refitted on the orders that preceded it."""
    stored_orders = read_table(spark, data_dir, "stored_orders")
    scorer = RefittingScorer(
        stored_orders, output_dir or new_scratch_path(spark, "stream")
    )
    return scorer.follow(stream_table(spark, data_dir, "order_lines")).catch_up()
