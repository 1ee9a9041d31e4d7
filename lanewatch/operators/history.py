"""Row-level change history of a load: each order's sequence of delivery states."""

from pyspark.sql import DataFrame

from lanewatch.functions.sql import struct
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.ordered import OrderedGroups
from lanewatch.schemas import DELIVERY_STATE_COLUMNS, LOAD_ORDER
from lanewatch.workspace import checkpoint

_STATE_STRUCT = struct(DELIVERY_STATE_COLUMNS)


def _deduplicate_staged_rows(validated_df: DataFrame) -> DataFrame:
    """Deduplicate staged rows, returning each one's state, accepted flag and occurrence count."""
    states_df = project(
        validated_df,
        "order_id",
        *LOAD_ORDER,
        state=_STATE_STRUCT,
        is_accepted="reason IS NULL"
    )
    return checkpoint(aggregate(states_df, states_df.columns, n_deliveries="count(*)"))


def _get_staged_order_ids(staged_df: DataFrame) -> DataFrame:
    return project(staged_df, "order_id").distinct()


def _get_stored_states(stored_orders: DataFrame) -> DataFrame:
    """Return stored states with null load order columns, so they sort before staged states."""
    null_load_order = dict.fromkeys(LOAD_ORDER, "bigint(NULL)")
    return project(stored_orders, "order_id", **null_load_order, state=_STATE_STRUCT)


def _build_transitions(stored_orders: DataFrame, staged_df: DataFrame) -> OrderedGroups:
    """Pair each state with the previous one, for orders that have staged rows."""
    stored_df = _get_stored_states(stored_orders).join(
        _get_staged_order_ids(staged_df), "order_id", "left_semi"
    )
    states_df = stored_df.union(
        project(staged_df.where("is_accepted"), *stored_df.columns)
    )
    return OrderedGroups.of(states_df, ["order_id"], LOAD_ORDER).with_previous(
        "previous", "state"
    )


def build_delivery_history(
    stored_orders: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of delivery states, with version numbers and batch ranges."""
    staged_df = _deduplicate_staged_rows(validated_df)
    versions = (
        _build_transitions(stored_orders, staged_df)
        .where("NOT previous <=> state")
        .with_running_sum("version_no", "1")
        .with_next("to_batch_id", "batch_id")
    )
    unaffected_df = _get_stored_states(stored_orders).join(
        _get_staged_order_ids(staged_df), "order_id", "left_anti"
    )
    return project(
        versions.rows.unionByName(
            derive(unaffected_df, version_no="1"), allowMissingColumns=True
        ),
        "order_id",
        "int(version_no) AS version_no",
        "state.*",
        "batch_id AS from_batch_id",
        "to_batch_id",
    )


def count_changes_by_batch(
    stored_orders: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Count duplicate, rejected, inserted, changed and unchanged rows per batch."""
    staged_df = _deduplicate_staged_rows(validated_df)
    input_counts_df = aggregate(
        staged_df,
        ["batch_id"],
        n_rows="sum(n_deliveries)",
        n_copies="sum(n_deliveries - 1)",
        n_rejected="count_if(NOT is_accepted)",
    )
    change_aggs = {
        "n_inserted": "count_if(previous IS NULL)",
        "n_changed": "count_if(previous != state)",
        "n_unchanged": "count_if(previous = state)",
    }
    change_counts_df = aggregate(
        _build_transitions(stored_orders, staged_df).rows, ["batch_id"], **change_aggs
    )
    return input_counts_df.join(change_counts_df, "batch_id", "left").fillna(
        0, list(change_aggs)
    )
