"""Queries over raw input: the export files in order_files and the ingested order_lines."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.preprocess import preprocess_lines, report_exports
from lanewatch.operators import cleaning
from lanewatch.operators.frames import project
from lanewatch.operators.lanes import attach_suppliers
from lanewatch.reports import extract
from lanewatch.schemas import STAGED_ORDER_SCHEMA
from lanewatch.sources import staged
from lanewatch.sources.exports import Exports, check_headers
from lanewatch.sources.tables import read_table, read_tables
from lanewatch.sources.versioned import save_table
from lanewatch.workspace import new_scratch_path


def ingest_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse exports into typed lines, warn on missing headers and quarantine overlong records."""
    exports = Exports.from_contents(read_table(spark, data_dir, "order_files"))
    report_exports(exports, output_dir or new_scratch_path(spark, "ingest"))
    return exports.lines()


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's missing headers and whether it can be processed."""
    return check_headers(read_table(spark, data_dir, "order_files"))


def preprocess_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preprocessing job on the raw lines, and return the staged orders that it wrote."""
    output_dir = output_dir or new_scratch_path(spark, "staged")
    preprocess_lines(read_table(spark, data_dir, "order_lines"), output_dir)
    return staged.read_staged_verbatim(
        spark, output_dir, staged.ORDERS, STAGED_ORDER_SCHEMA
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute line count, mean delay, late rate and mean quantity per lane, and stage as CSV."""
    scorecard = cleaning.build_scorecard(read_table(spark, data_dir, "order_lines"))
    staged.write_staged(
        scorecard, output_dir or new_scratch_path(spark, "staged"), staged.SUPPLIERS
    )
    return scorecard


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines with missing values imputed, dates parsed, and delay and period derived."""
    return cleaning.clean_lines(read_table(spark, data_dir, "order_lines"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of line counts by cleaning outcome."""
    return extract.build_cleaning_audit(read_table(spark, data_dir, "order_lines"))


def quarantine_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine dropped lines; return each drop reason and whether the whole order was dropped."""
    dropped = cleaning.get_dropped_lines(read_table(spark, data_dir, "order_lines"))
    quarantine = save_table(
        dropped, f"{output_dir or new_scratch_path(spark, 'cleaning')}/quarantine"
    )
    return project(
        quarantine, "line_id", "order_id", "reason", "bad_columns", "is_order_lost"
    )


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact imputation medians for quantities and ratios, with imputed value counts."""
    return extract.compute_imputation_medians(
        read_table(spark, data_dir, "order_lines")
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in a single pass."""
    return extract.approx_imputation_medians(read_table(spark, data_dir, "order_lines"))


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extract's KPIs: order count, supplier count, late percentage and mean delay."""
    return extract.compute_delivery_kpis(read_table(spark, data_dir, "order_lines"))


def attach_stored_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join lines to stored suppliers on lane; a null supplier indicates a new lane."""
    return attach_suppliers(
        *read_tables(spark, data_dir, "order_lines", "stored_suppliers")
    )


def profile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, distinct values, range and string lengths."""
    return extract.profile_columns(read_table(spark, data_dir, "order_lines"))


def first_line_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the quantity, lanes and delays lost by keeping only each order's first line."""
    return extract.compute_first_line_loss(read_table(spark, data_dir, "order_lines"))


def scorecard_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lane's late rate at line grain and order grain to explain discrepancies."""
    return extract.compare_late_rate_by_grain(
        read_table(spark, data_dir, "order_lines")
    )


def customer_delay_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's late orders, days of delay and longest streak of late orders."""
    return extract.compute_customer_delay_exposure(
        read_table(spark, data_dir, "order_lines")
    )


def lane_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lanes that become separate suppliers but differ only in case or whitespace."""
    return extract.find_lane_spelling_variants(
        read_table(spark, data_dir, "order_lines")
    )


def approx_lane_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per lane, which scorecard line counts overstate."""
    return extract.estimate_lane_order_counts(
        read_table(spark, data_dir, "order_lines")
    )


def resent_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines, which are overcounted in the scorecard."""
    return extract.find_duplicate_lines(read_table(spark, data_dir, "order_lines"))


def resent_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that are byte-for-byte duplicates of an earlier file."""
    return extract.find_duplicate_files(read_table(spark, data_dir, "order_files"))
