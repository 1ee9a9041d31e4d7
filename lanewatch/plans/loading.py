"""Queries that load the store, and pre- and post-load data quality checks."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs import load, upkeep
from lanewatch.jobs.publish import publish_orders
from lanewatch.operators import conforming, history, integrity, lanes
from lanewatch.operators.frames import project, union_all
from lanewatch.plans import DEFAULT_RUN_TIME
from lanewatch.schemas import DELIVERY_STATE_COLUMNS, FEATURES
from lanewatch.sources import staged
from lanewatch.sources.database import ORDERS, Database
from lanewatch.sources.store import Store
from lanewatch.sources.tables import open_store, read_table, read_tables
from lanewatch.sources.versioned import save_table
from lanewatch.workspace import new_scratch_path, scratch_table

JDBC_URL_CONFIG_KEY = "spark.lanewatch.jdbc.url"

_KEYED_TABLES = (
    "staged_orders",
    "staged_suppliers",
    "stored_orders",
    "stored_suppliers",
    "stored_anomalies",
)


def _read_staged_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "staged_suppliers", "staged_orders")


def _read_validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    suppliers = conforming.build_supplier_lookup(
        *read_tables(spark, data_dir, "stored_suppliers", "staged_suppliers")
    )
    return conforming.validate_orders(
        read_table(spark, data_dir, "staged_orders"), suppliers
    )


def load_staged_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the load job on the staged batches, and return the final order table."""
    store = open_store(spark, data_dir, output_dir, "suppliers", "orders")
    load.load(store, *_read_staged_batches(spark, data_dir), run_time)
    return store.orders.read()


def load_staged_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load pending batches into ``output_dir``, and return the orders with their load metadata."""
    store = open_store(spark, data_dir, output_dir, "suppliers", "orders")
    load.load_in_batches(store, *_read_staged_batches(spark, data_dir), run_time)
    return load.orders_with_load_record(store)


def load_staged_suppliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert only the staged scorecards, and return the final supplier table."""
    store = open_store(spark, data_dir, output_dir, "suppliers")
    load.load_suppliers(
        store, read_table(spark, data_dir, "staged_suppliers"), run_time
    )
    return store.suppliers.read()


def first_load_table_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load an empty store twice and return row counts after each run to check idempotency."""
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    batches = _read_staged_batches(spark, data_dir)
    counts = []
    for run_no in (1, 2):
        load.load(store, *batches, run_time)
        counts.append(project(store.row_counts(), f"{run_no} AS run_no", "*"))
    return union_all(counts)


def merge_new_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally merge the raw lines into the store, and return each order's load action."""
    store = open_store(spark, data_dir, output_dir, "suppliers", "orders")
    merged = upkeep.merge_extract(
        store, read_table(spark, data_dir, "order_lines"), run_time
    )
    return project(
        merged,
        "order_id",
        "supplier_id",
        "order_date",
        "quantity",
        *DELIVERY_STATE_COLUMNS,
        "load_action",
    )


def load_orders_into_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Upsert the stored tables into a SQL database twice, and read back the model features.

    Connects to ``jdbc_url`` or the session's spark.lanewatch.jdbc.url; fails if neither is set.
    """
    database = Database(spark, jdbc_url or spark.conf.get(JDBC_URL_CONFIG_KEY, None))
    store = open_store(spark, data_dir, output_dir, "suppliers", "orders")
    for _ in range(2):
        publish_orders(store, database)
    return scratch_table(database.read(ORDERS, ["order_id", *FEATURES]))


def conform_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows, cast them to the target schema, and flag invalid rows."""
    return conforming.conform_orders(
        read_table(spark, data_dir, "staged_orders").distinct()
    )


def rejected_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that a load would reject, with the rejection reason."""
    reasons = project(
        _read_validated_orders(spark, data_dir),
        "row_id",
        "batch_id",
        "order_id",
        "reason",
    )
    return scratch_table(reasons).where("reason IS NOT NULL").distinct()


def staged_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that a load would default to zero, round, truncate or reject."""
    return conforming.summarize_conversion_losses(
        read_table(spark, data_dir, "staged_orders")
    )


def staged_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored orders as staged CSV files, and read them back as the load job would."""
    output_dir = output_dir or new_scratch_path(spark, "staged")
    orders = staged.to_staged_layout(read_table(spark, data_dir, "stored_orders"))
    staged.write_staged(orders, output_dir, staged.ORDERS)
    return staged.read_staged(spark, output_dir, staged.ORDERS, orders.schema)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate keys in the stored tables and within each staged batch."""
    return integrity.find_primary_key_violations(
        *read_tables(spark, data_dir, *_KEYED_TABLES)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that reference a missing supplier and results that reference a missing order."""
    return integrity.find_foreign_key_violations(
        *read_tables(spark, data_dir, *_KEYED_TABLES)
    )


def check_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose delay, flag, period or lane does not match its source columns."""
    return integrity.find_derived_column_violations(
        *read_tables(spark, data_dir, "stored_orders", "stored_suppliers")
    )


def supplier_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renumbered lanes whose metrics and orders a load would assign to the wrong supplier."""
    return lanes.id_drift(
        *read_tables(
            spark, data_dir, "staged_suppliers", "stored_suppliers", "staged_orders"
        )
    )


def assign_stable_supplier_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert new lanes, and map each batch's lane numbers to stable supplier IDs."""
    store = open_store(spark, data_dir, output_dir, "suppliers")
    return upkeep.add_new_lanes(store, *_read_staged_batches(spark, data_dir), run_time)


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and count rejected, inserted, changed and unchanged rows per batch."""
    return history.count_changes_by_batch(
        read_table(spark, data_dir, "stored_orders"),
        _read_validated_orders(spark, data_dir),
    )


def order_delivery_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's versioned delivery history, including states that the load overwrites."""
    versions = history.build_delivery_history(
        read_table(spark, data_dir, "stored_orders"),
        _read_validated_orders(spark, data_dir),
    )
    return save_table(
        versions, f"{output_dir or new_scratch_path(spark, 'store')}/delivery_history"
    )


def refresh_supplier_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stale supplier metrics from all stored orders; return the supplier table."""
    store = open_store(spark, data_dir, output_dir, "suppliers", "orders")
    upkeep.refresh_supplier_metrics(store)
    return store.suppliers.read()
