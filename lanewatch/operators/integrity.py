"""Database-style integrity constraints, implemented as queries that return the violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewatch.functions.sql import comma_separated, literal
from lanewatch.operators.frames import aggregate, project, union_all
from lanewatch.operators.joins import Lookup, lookup_join, salted_join
from lanewatch.schemas import LANE_COLUMNS

# delay_days is stored with two decimals, so its rounding error can be up to 0.005.
DELAY_TOLERANCE = 0.006

# Comparisons with null evaluate to null and do not count as violations.
DERIVED_COLUMN_RULES = {
    "delay": f"abs(delay_days - (ship_days_real - ship_days_sched)) > {DELAY_TOLERANCE}",
    "flag": "is_delayed != int(delay_days > 0)",
    "period": "order_year != year(order_date) OR order_month != month(order_date)",
    "lane": " OR ".join(f"{name} != supplier_{name}" for name in LANE_COLUMNS),
}


def find_null_or_duplicate_keys(
    df: DataFrame,
    key: str,
    scope_columns: Sequence[str] = (),
    dedup_columns: Sequence[str] = (),
) -> DataFrame:
    """Find null or duplicate ``key`` values per ``scope_columns`` group, with their row counts.

    n_distinct_rows is the count after deduplicating on ``dedup_columns`` (default: all columns).
    """
    group_columns = list(
        dict.fromkeys([*scope_columns, key, *(dedup_columns or df.columns)])
    )
    deduped_df = aggregate(df, group_columns, n_copies="count(*)")
    counts_df = aggregate(
        deduped_df,
        [*scope_columns, key],
        n_rows="sum(n_copies)",
        n_distinct_rows="count(*)",
    )
    return counts_df.where(f"n_rows > 1 OR {key} IS NULL")


def _filter_candidate_violations(df: DataFrame, key: str) -> DataFrame:
    """Prefilter to null or duplicate keys to avoid shuffling a wide table with no violations."""
    duplicate_keys = Lookup.of(
        aggregate(df, [key], n_rows="count(*)").where("n_rows > 1")
    )
    null_key_df = df.where(f"{key} IS NULL")
    if not duplicate_keys.n_rows:
        return null_key_df
    return null_key_df.unionByName(duplicate_keys.join_to(df, [key], "left_semi"))


def find_primary_key_violations(
    staged_orders: DataFrame,
    staged_suppliers: DataFrame,
    stored_orders: DataFrame,
    stored_suppliers: DataFrame,
    stored_anomalies: DataFrame,
) -> DataFrame:
    """Find null or duplicate keys in the stored tables and within each staged batch."""

    def format_violations(
        violations_df: DataFrame, table: str, key: str, batch_id: str
    ) -> DataFrame:
        key_exprs = {
            "key_name": literal(f"{table}.{key}"),
            "batch_id": batch_id,
            "key_value": key,
        }
        return project(
            violations_df,
            **key_exprs,
            n_rows="n_rows",
            n_distinct_rows="n_distinct_rows",
        )

    def check_table(df: DataFrame, table: str, key: str) -> DataFrame:
        return format_violations(
            find_null_or_duplicate_keys(df, key), table, key, "bigint(NULL)"
        )

    def check_batches(df: DataFrame, table: str, key: str) -> DataFrame:
        return format_violations(
            find_null_or_duplicate_keys(df, key, ["batch_id"], ["row_id"]),
            table,
            key,
            "batch_id",
        )

    return union_all(
        [
            check_table(stored_suppliers, "stored_suppliers", "supplier_id"),
            check_table(
                _filter_candidate_violations(stored_orders, "order_id"),
                "stored_orders",
                "order_id",
            ),
            check_table(stored_anomalies, "stored_anomalies", "result_id"),
            check_table(stored_anomalies, "stored_anomalies", "order_id"),
            check_batches(staged_orders, "staged_orders", "order_id"),
            check_batches(staged_suppliers, "staged_suppliers", "supplier_id"),
        ]
    )


def find_foreign_key_violations(
    staged_orders: DataFrame,
    staged_suppliers: DataFrame,
    stored_orders: DataFrame,
    stored_suppliers: DataFrame,
    stored_anomalies: DataFrame,
) -> DataFrame:
    """Find orphaned rows. Null foreign keys are allowed, except in staged orders."""
    stored_supplier_ids = project(stored_suppliers, "supplier_id")
    all_supplier_ids = stored_supplier_ids.union(
        project(staged_suppliers, "supplier_id")
    ).distinct()
    orphaned_orders = lookup_join(
        stored_orders.where("supplier_id IS NOT NULL"),
        stored_supplier_ids,
        ["supplier_id"],
        "left_anti",
    )
    orphaned_anomalies = salted_join(
        stored_anomalies.where("order_id IS NOT NULL"),
        project(stored_orders, "order_id"),
        ["order_id"],
        "left_anti",
    )
    orphaned_staged_orders = lookup_join(
        staged_orders, all_supplier_ids, ["supplier_id"], "left_anti"
    )

    def format_violations(
        orphans_df: DataFrame, table: str, child_id: str, missing_key: str
    ) -> DataFrame:
        return project(
            orphans_df,
            child_table=literal(table),
            child_id=child_id,
            missing_key=missing_key,
        )

    return union_all(
        [
            format_violations(
                orphaned_orders, "stored_orders", "order_id", "supplier_id"
            ),
            format_violations(
                orphaned_anomalies, "stored_anomalies", "result_id", "order_id"
            ),
            format_violations(
                orphaned_staged_orders,
                "staged_orders",
                "row_id",
                "coalesce(supplier_id, 0)",
            ).distinct(),
        ]
    )


def find_derived_column_violations(
    orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Check derived columns against their sources, returning one row per order and failed rule."""
    lanes_df = project(
        suppliers, "supplier_id", **{f"supplier_{name}": name for name in LANE_COLUMNS}
    )
    violation_exprs = (
        f"IF({rule}, {literal(name)}, NULL)"
        for name, rule in DERIVED_COLUMN_RULES.items()
    )
    checked_df = project(
        lookup_join(orders, lanes_df, ["supplier_id"]).where(
            " OR ".join(DERIVED_COLUMN_RULES.values())
        ),
        "order_id",
        rule_name=f"explode(array({comma_separated(violation_exprs)}))",
    )
    return checked_df.where("rule_name IS NOT NULL")
