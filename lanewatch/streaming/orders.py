"""Streaming upsert of staged orders that may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame

from lanewatch.functions.sql import struct
from lanewatch.operators.conforming import (
    ORDER_COLUMNS,
    get_accepted_rows,
    get_rejected_rows,
    validate_orders,
)
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.joins import Lookup
from lanewatch.operators.keyed import split_by_affected_keys
from lanewatch.schemas import (
    DELIVERY_STATE_COLUMNS,
    LOAD_ORDER,
    LOAD_POSITION_SCHEMA,
    ORDER_SCHEMA,
    build_schema,
)
from lanewatch.sources.ranged import (
    DEFAULT_MERGE_TASKS,
    RangePartitionedTable,
    MergeTasks,
)
from lanewatch.sources.store import open_rejected_orders_table
from lanewatch.streaming.job import StreamJob, micro_batch_idempotency_key
from lanewatch.workspace import scratch_scope, scratch_table

# Each order stores the load positions of its first and last staged rows, so a late-arriving row
# can be applied as if it had arrived in order.
_POSITION_COLUMNS = ("inserted_by", "updated_by")
_ORDER_STATE_SCHEMA = build_schema(
    [ORDER_SCHEMA[name] for name in ORDER_COLUMNS],
    **dict.fromkeys(_POSITION_COLUMNS, LOAD_POSITION_SCHEMA),
)

# Sorts before the load position of every staged row.
_STORED_ORDER_POSITION = struct(f"bigint(NULL) AS {name}" for name in LOAD_ORDER)


def _merge_versions(
    orders: DataFrame, more: DataFrame, tasks: MergeTasks = DEFAULT_MERGE_TASKS
) -> DataFrame:
    """Merge order versions by load position only, so duplicates and arrival order have no effect."""
    insert_only_struct = struct(
        name
        for name in ORDER_COLUMNS
        if name not in ("order_id", *DELIVERY_STATE_COLUMNS)
    )
    affected, unaffected = split_by_affected_keys(orders, more, "order_id")
    merged = aggregate(
        tasks.deal(affected.unionByName(more)),
        [*tasks.keys, "order_id"],
        first_row=f"min_by({insert_only_struct}, inserted_by)",
        last_row=f"max_by({struct(DELIVERY_STATE_COLUMNS)}, updated_by)",
        inserted_by="min(inserted_by)",
        updated_by="max(updated_by)",
    )
    columns = [*tasks.keys, "order_id", "first_row.*", "last_row.*", *_POSITION_COLUMNS]
    return project(merged, *columns).unionByName(tasks.deal(unaffected))


def start_order_upsert_stream(
    staged_orders: DataFrame,
    stored_orders: DataFrame,
    suppliers: Lookup,
    output_dir: str,
) -> StreamJob:
    """Upsert staged orders, with the same result as applying all rows so far in load order."""
    spark = staged_orders.sparkSession
    initial_state = derive(
        stored_orders, **dict.fromkeys(_POSITION_COLUMNS, _STORED_ORDER_POSITION)
    )
    orders = RangePartitionedTable(
        spark,
        f"{output_dir}/orders",
        _ORDER_STATE_SCHEMA,
        initial_state,
        _merge_versions,
        change_order=_POSITION_COLUMNS,
    )
    quarantine = open_rejected_orders_table(spark, output_dir)

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        idempotency_key = micro_batch_idempotency_key(micro_batch_id)
        validated = scratch_table(validate_orders(batch_df, suppliers))
        quarantine.append(get_rejected_rows(validated), idempotency_key)
        orders.append(
            derive(
                get_accepted_rows(validated),
                **dict.fromkeys(_POSITION_COLUMNS, struct(LOAD_ORDER)),
            ),
            idempotency_key,
        )

    writer = staged_orders.writeStream.foreachBatch(upsert_batch)
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: orders.read().drop(*_POSITION_COLUMNS),
        finish=orders.compact,
    )
