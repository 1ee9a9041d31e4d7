"""Streaming tables built from order lines.

Lines may arrive months late and must still be counted, so these streams use no watermark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from lanewatch.functions.dates import parse_export_time
from lanewatch.functions.numbers import nan_to_null, percentage
from lanewatch.functions.sql import literal
from lanewatch.operators.cleaning import DELAY_EXPRESSIONS, LINE_ORDER, get_usable_lines
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.keyed import (
    first_per_key,
    last_per_key,
    split_by_affected_keys,
)
from lanewatch.schemas import LANE_COLUMNS, build_schema
from lanewatch.sources.ranged import RangePartitionedTable
from lanewatch.sources.versioned import VersionedTable
from lanewatch.streaming.job import StreamJob

# Lines received more than this many days after shipping count as late-arriving (n_stragglers).
MAX_LATENESS_DAYS = 7


def start_first_lines_stream(lines: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the first usable line of each order, even when lines arrive out of order.

    The output table is the only state, so orders do not accumulate in executor memory. Reads
    merge only the orders affected by recent lines.
    """

    def deduplicate_orders(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["order_id"], LINE_ORDER)

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        affected, unaffected = split_by_affected_keys(existing, updates, "order_id")
        return deduplicate_orders(affected.unionByName(updates)).unionByName(unaffected)

    parsed_lines = derive(
        get_usable_lines(lines),
        order_date=parse_export_time("order_date", known_valid=True),
    )
    candidates = project(
        parsed_lines,
        "order_id",
        *LINE_ORDER,
        "order_date",
        *LANE_COLUMNS,
        *DELAY_EXPRESSIONS,
    )
    orders = RangePartitionedTable(
        lines.sparkSession, f"{output_dir}/orders", candidates.schema, merge=merge
    )
    writer = candidates.writeStream.foreachBatch(
        lambda batch_df, _: orders.append(deduplicate_orders(batch_df))
    )
    return StreamJob(lines.sparkSession, writer, output_dir, orders.read)


def start_scorecard_stream(lines: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each lane's scorecard. Missing quantities are skipped: a stream has no median to impute."""
    lane_metrics = aggregate(
        get_usable_lines(lines),
        LANE_COLUMNS,
        total_orders="count(*)",
        avg_delay_days="avg(delay_days)",
        late_rate=percentage("sum(is_delayed)", "count(*)"),
        avg_quantity=f"avg({nan_to_null('quantity')})",
    )
    return _start_aggregate_stream(lane_metrics, LANE_COLUMNS, output_dir, "scorecard")


def start_daily_late_rate_stream(lines: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the late rate per market and shipping day, updating past days as lines arrive."""
    keys = ["market", "ship_day"]
    daily_metrics = aggregate(
        derive(
            get_usable_lines(lines),
            ship_day=f"date({parse_export_time('ship_date', known_valid=True)})",
        ),
        keys,
        n_lines="count(*)",
        n_delayed="sum(is_delayed)",
        late_pct=percentage("sum(is_delayed)", "count(*)"),
        n_stragglers=f"count_if(datediff(date(received_at), ship_day) > {MAX_LATENESS_DAYS})",
    )
    return _start_aggregate_stream(daily_metrics, keys, output_dir, "days")


def _start_aggregate_stream(
    aggregates: DataFrame, keys: Sequence[str], output_dir: str, table_name: str
) -> StreamJob:
    """Write only the groups updated in each micro-batch. Spark holds the aggregation state."""
    table = VersionedTable(
        aggregates.sparkSession,
        f"{output_dir}/{table_name}",
        build_schema(aggregates.schema, increment_no=LongType()),
        merge=lambda existing, updates: last_per_key(
            existing.union(updates), keys, ["increment_no"]
        ),
    )

    def write_changes(batch_df: DataFrame, micro_batch_id: int) -> None:
        table.append(derive(batch_df, increment_no=literal(micro_batch_id)))

    writer = aggregates.writeStream.outputMode("update").foreachBatch(write_changes)
    return StreamJob(
        aggregates.sparkSession,
        writer,
        output_dir,
        lambda: table.read().drop("increment_no"),
    )
