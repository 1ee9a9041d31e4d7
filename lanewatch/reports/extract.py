"""What is in an extract of order lines, and what preprocessing does to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from lanewatch.functions.dates import parse_export_time
from lanewatch.functions.numbers import nan_to_null, percentage
from lanewatch.functions.sql import comma_separated, literal, struct
from lanewatch.operators.cleaning import (
    BAD_DATE,
    DROP_REASON,
    INCOMPLETE,
    IS_COMPLETE,
    MEDIAN_IMPUTED_COLUMNS,
    compute_medians,
    first_lines,
    get_usable_lines,
    fill_unknown_text,
)
from lanewatch.operators.frames import (
    aggregate,
    limit_partition_size,
    derive,
    create_single_row,
    project,
    build_summary_rows,
)
from lanewatch.operators.joins import lookup_join, salted_join
from lanewatch.operators.ordered import OrderedGroups
from lanewatch.operators.percentiles import SKETCH_ACCURACY
from lanewatch.schemas import LANE_COLUMNS, ORDER_LINE_SCHEMA
from lanewatch.workspace import checkpoint, scratch_table

# Aggregates over one row per order.
KPI_AGGREGATES = {
    "n_orders": "count(delay_days)",
    "late_pct": f"bround({percentage('count_if(delay_days > 0)', 'count(delay_days)')}, 1)",
    "avg_delay_days": "bround(avg(delay_days), 2)",
}

# Relative standard error of the distinct counts that are estimated.
DISTINCT_COUNT_ERROR = 0.018


def build_cleaning_audit(lines: DataFrame) -> DataFrame:
    """One row that accounts for every line: incomplete, badly dated, a further line, or kept."""
    judged = project(lines, "order_id", reason=DROP_REASON)
    groups = aggregate(
        derive(judged, kept="IF(reason IS NULL, order_id, NULL)"),
        ["reason", "kept"],
        n="count(*)",
    )
    counts = {
        "rows_read": "sum(n)",
        "dropped_incomplete": f"sum(n) FILTER (WHERE reason = '{INCOMPLETE}')",
        "dropped_bad_date": f"sum(n) FILTER (WHERE reason = '{BAD_DATE}')",
        "dropped_further_lines": "sum(n - 1) FILTER (WHERE reason IS NULL)",
        "orders_kept": "count(kept)",
    }
    return aggregate(
        groups, **{name: f"coalesce({count}, 0)" for name, count in counts.items()}
    )


def _select_imputation_columns(lines: DataFrame) -> DataFrame:
    return project(
        lines.where(IS_COMPLETE),
        **{name: nan_to_null(name) for name in MEDIAN_IMPUTED_COLUMNS},
    )


def compute_imputation_medians(lines: DataFrame) -> DataFrame:
    """The exact median of each filled column, and how many values it rests on and fills."""
    return build_summary_rows(
        _select_imputation_columns(lines),
        [
            {
                "column_name": literal(name),
                "median_value": f"double({literal(median)})",
                "n_present": f"count({name})",
                "n_filled": f"count_if({name} IS NULL)",
            }
            for name, median in compute_medians(lines).items()
        ],
    )


def approx_imputation_medians(lines: DataFrame) -> DataFrame:
    """The medians from a sketch, in a single pass."""
    return build_summary_rows(
        _select_imputation_columns(lines),
        [
            {
                "column_name": literal(name),
                "n_present": f"count({name})",
                "approx_median": f"percentile_approx({name}, 0.5, {SKETCH_ACCURACY})",
            }
            for name in MEDIAN_IMPUTED_COLUMNS
        ],
    )


def compute_delivery_kpis(lines: DataFrame) -> DataFrame:
    """One row: orders, suppliers, the percentage of late orders and their mean delay."""
    by_order_or_lane = get_usable_lines(lines).groupingSets(
        [["order_id"], list(LANE_COLUMNS)], "order_id", *LANE_COLUMNS
    )
    groups = by_order_or_lane.agg(F.expr("min_by(delay_days, line_id) AS first_delay"))
    groups = derive(groups, delay_days="IF(order_id IS NULL, NULL, first_delay)")
    figures = aggregate(
        groups, **KPI_AGGREGATES, n_suppliers="count_if(order_id IS NULL)"
    )
    return project(figures, "n_orders", "n_suppliers", "late_pct", "avg_delay_days")


def _profile_struct_sql(field: StructField) -> str:
    """A column's name and its value in one of three typed slots, so that nothing is converted."""
    slots = {"text": "string(NULL)", "number": "double(NULL)", "whole": "bigint(NULL)"}
    match field.dataType:
        case StringType():
            slots["text"] = field.name
        case DoubleType():
            slots["number"] = nan_to_null(field.name)
        case _:
            slots["whole"] = f"bigint({field.name})"
    return comma_separated([literal(field.name), *slots.values()])


def profile_columns(lines: DataFrame) -> DataFrame:
    """For each column: its gaps, its exact number of distinct values, its range or longest text."""
    cell = ("column_name", "text", "number", "whole")
    cells = lines.selectExpr(
        f"stack({len(ORDER_LINE_SCHEMA)}, {comma_separated(map(_profile_struct_sql, ORDER_LINE_SCHEMA))}) AS ({comma_separated(cell)})"
    )
    values = aggregate(cells, cell, n="count(*)")
    # A gap that occurs 0 times gives each column its row in an extract without lines.
    names = f"explode(array({comma_separated(map(literal, ORDER_LINE_SCHEMA.names))}))"
    no_gaps = create_single_row(lines.sparkSession, column_name=names, n="0L")
    is_missing = "text IS NULL AND number IS NULL AND whole IS NULL"
    return aggregate(
        values.unionByName(no_gaps, allowMissingColumns=True),
        ["column_name"],
        n_missing=f"sum(n) FILTER (WHERE {is_missing})",
        n_distinct=f"count_if(NOT ({is_missing}))",
        min_value="min(number)",
        max_value="max(number)",
        max_length="max(length(text))",
    )


def compute_first_line_loss(lines: DataFrame) -> DataFrame:
    """For each order of several lines, how its first line differs from all of them."""
    quantity = nan_to_null("quantity")
    per_lane = aggregate(
        get_usable_lines(lines),
        ["order_id", *LANE_COLUMNS],
        n_lines="count(*)",
        first_line_id="min(line_id)",
        first_quantity=f"min_by({quantity}, line_id)",
        total_quantity=f"sum({quantity})",
        first_delay="min_by(delay_days, line_id)",
        max_delay="max(delay_days)",
    )
    orders = aggregate(
        per_lane,
        ["order_id"],
        n_lines="sum(n_lines)",
        n_lanes="count(*)",
        first_quantity="min_by(first_quantity, first_line_id)",
        total_quantity="sum(total_quantity)",
        first_delay="min_by(first_delay, first_line_id)",
        max_delay="max(max_delay)",
    )
    return derive(
        orders.where("n_lines > 1"), hides_delay="max_delay > 0 AND first_delay <= 0"
    )


def compare_late_rate_by_grain(lines: DataFrame) -> DataFrame:
    """Each lane's late rate over its lines, as the scorecard has it, and over its orders."""
    usable = get_usable_lines(lines)
    late_pct = percentage("sum(is_delayed)", "count(*)")
    by_line = aggregate(
        usable, LANE_COLUMNS, n_lines="count(*)", line_late_pct=late_pct
    )
    by_order = aggregate(
        first_lines(usable, *LANE_COLUMNS, "is_delayed"),
        LANE_COLUMNS,
        n_orders="count(*)",
        order_late_pct=late_pct,
    )
    return derive(
        by_line.join(by_order, list(LANE_COLUMNS), "left"),
        n_orders="coalesce(n_orders, 0)",
    )


def compute_customer_delay_exposure(lines: DataFrame) -> DataFrame:
    """For each customer: orders, late orders, days lost, and the longest run of late orders."""
    first = first_lines(
        get_usable_lines(lines), "customer_id", "order_date", "delay_days"
    )
    orders = project(
        first.where("customer_id IS NOT NULL"),
        "customer_id",
        "order_id",
        "delay_days",
        ordered_at=parse_export_time("order_date", known_valid=True),
    )
    # Consecutive late orders have the same number of punctual orders before them.
    in_time_order = OrderedGroups.of(
        orders, ["customer_id"], ["ordered_at", "order_id"]
    )
    runs = aggregate(
        in_time_order.with_running_sum("run_no", "int(delay_days <= 0)").rows,
        ["customer_id", "run_no"],
        n_orders="count(*)",
        n_late="count_if(delay_days > 0)",
        days_lost="sum(greatest(delay_days, 0))",
    )
    return aggregate(
        runs,
        ["customer_id"],
        n_orders="sum(n_orders)",
        n_late="sum(n_late)",
        days_lost="sum(days_lost)",
        longest_late_run="max(n_late)",
    )


def find_lane_spelling_variants(lines: DataFrame) -> DataFrame:
    """Lanes that differ only in letter case or outer spaces, each with the usual spelling."""
    spellings = aggregate(fill_unknown_text(lines), LANE_COLUMNS, n_lines="count(*)")
    spellings = checkpoint(
        derive(
            spellings, family=struct(f"lower(trim({name}))" for name in LANE_COLUMNS)
        )
    )
    families = aggregate(
        spellings,
        ["family"],
        n_spellings="count(*)",
        family_lines="sum(n_lines)",
        usual=f"min_by({struct(LANE_COLUMNS)}, {struct(['-n_lines', *LANE_COLUMNS])})",
    )
    return project(
        lookup_join(spellings, families.where("n_spellings > 1"), ["family"], "inner"),
        *LANE_COLUMNS,
        "n_lines",
        "family_lines",
        usual_market="usual.market",
        usual_region="usual.order_region",
        usual_mode="usual.shipping_mode",
    )


def estimate_lane_order_counts(lines: DataFrame) -> DataFrame:
    """Each lane's lines, and HyperLogLog estimates of its distinct orders and customers."""
    return aggregate(
        get_usable_lines(lines),
        LANE_COLUMNS,
        n_lines="count(*)",
        approx_orders=f"approx_count_distinct(order_id, {DISTINCT_COUNT_ERROR})",
        approx_customers=f"approx_count_distinct(customer_id, {DISTINCT_COUNT_ERROR})",
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Each line whose 18 values came again under another line_id. The scorecard counts them all."""
    groups = aggregate(
        lines,
        ORDER_LINE_SCHEMA.names,
        first_line_id="min(line_id)",
        n_repeats="count(*) - 1",
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
    )
    columns = [
        "first_line_id",
        "order_id",
        *LANE_COLUMNS,
        "n_repeats",
        "first_received_at",
        "last_received_at",
    ]
    with limit_partition_size(lines):
        return scratch_table(project(groups.where("n_repeats > 0"), *columns))


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Each export with the same bytes as an earlier one, whose lines would count twice."""
    measured = derive(
        files, n_bytes="length(content)", digest="unhex(sha2(content, 256))"
    )
    digests = checkpoint(measured.where("n_bytes > 0").drop("content"))
    firsts = aggregate(digests, ["digest"], first_file_id="min(file_id)")
    repeats = salted_join(digests, firsts, ["digest"], "inner").where(
        "file_id > first_file_id"
    )
    return project(repeats, "file_id", "file_name", "n_bytes", "first_file_id")
