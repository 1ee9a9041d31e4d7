"""Transform exported order lines into clean lines, a supplier scorecard and one row per order.

The order of the cleaning steps is fixed because it affects the medians: drop incomplete lines,
impute missing values, and only then drop lines with an invalid date.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from lanewatch.functions.dates import (
    EXPORT_TIME_FORMAT,
    normalize_export_time,
    format_staged_date,
    is_export_time,
    parse_export_time,
)
from lanewatch.functions.numbers import nan_to_null, round_metric
from lanewatch.functions.sql import comma_separated, literal, concat_matching_names
from lanewatch.functions.text import fill_unknown
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.joins import Lookup, lookup_join, salted_join
from lanewatch.operators.keyed import first_per_key
from lanewatch.operators.ordered import number_rows
from lanewatch.operators.percentiles import (
    compute_percentiles,
    compute_percentiles_by_key,
)
from lanewatch.schemas import (
    LANE_COLUMNS,
    OPTIONAL_COLUMNS,
    ORDER_SCHEMA,
    ORDER_LINE_SCHEMA,
    STAGED_ORDER_SCHEMA,
    STAGED_SUPPLIER_SCHEMA,
    require_columns,
)
from lanewatch.workspace import checkpoint

log = logging.getLogger(__name__)

DATE_COLUMNS = ("order_date", "ship_date")
REQUIRED_VALUE_COLUMNS = (
    "order_id",
    *DATE_COLUMNS,
    "ship_days_real",
    "ship_days_sched",
)
MEDIAN_IMPUTED_COLUMNS = ("quantity", "discount_rate", "profit_ratio")
RATE_DECIMALS = ORDER_SCHEMA["discount_rate"].dataType.scale
TEXT_COLUMNS = tuple(
    field.name
    for field in ORDER_LINE_SCHEMA
    if field.dataType == StringType() and field.name not in DATE_COLUMNS
)

# Landed lines carry their position in the export as line_id.
LINE_ORDER = ("line_id",)


def is_present(column: str) -> str:
    """Return a SQL predicate checking that an order line column is neither null nor NaN."""
    is_double = ORDER_LINE_SCHEMA[column].dataType == DoubleType()
    not_null = f"{column} IS NOT NULL"
    return f"({not_null} AND NOT isnan({column}))" if is_double else not_null


IS_COMPLETE = f"({' AND '.join(map(is_present, REQUIRED_VALUE_COLUMNS))})"
HAS_VALID_DATES = f"({' AND '.join(map(is_export_time, DATE_COLUMNS))})"
IS_USABLE = f"({IS_COMPLETE} AND {HAS_VALID_DATES})"

INCOMPLETE, BAD_DATE = "incomplete", "bad_date"
DROP_REASON = f"""CASE
    WHEN NOT {IS_COMPLETE} THEN '{INCOMPLETE}'
    WHEN NOT {HAS_VALID_DATES} THEN '{BAD_DATE}'
END"""

# The delay is derived from the two day counts, not from the dates. Negative means early.
DELAY_EXPRESSIONS = {
    "delay_days": "ship_days_real - ship_days_sched",
    "is_delayed": "int(ship_days_real > ship_days_sched)",
}

# Aggregated over lines, so an order with three items counts three times.
SCORECARD_METRICS = {
    "total_orders": "count(*)",
    "avg_delay_days": round_metric("avg(delay_days)"),
    "late_rate": round_metric("avg(is_delayed) * 100"),
    "avg_quantity": round_metric("avg(quantity)"),
}


def check_columns(
    lines: DataFrame, line_order: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Raise on missing required columns; warn about missing customer columns and add them as null."""
    required = [
        name for name in ORDER_LINE_SCHEMA.names if name not in OPTIONAL_COLUMNS
    ]
    require_columns(lines, [*line_order, *required], "order lines")
    missing = [name for name in OPTIONAL_COLUMNS if name not in lines.columns]
    if not missing:
        return lines
    log.warning("order lines: going on without %s", ", ".join(missing))
    types = {name: ORDER_LINE_SCHEMA[name].dataType.simpleString() for name in missing}
    return derive(
        lines, **{name: f"CAST(NULL AS {dtype})" for name, dtype in types.items()}
    )


def normalize_date_format(lines: DataFrame, date_format: str) -> DataFrame:
    """Convert dates from ``date_format`` to the export format. Any other format is invalid."""
    if date_format == EXPORT_TIME_FORMAT:
        return lines
    return derive(
        lines,
        **{name: normalize_export_time(name, date_format) for name in DATE_COLUMNS},
    )


def fill_unknown_text(
    df: DataFrame, columns: Sequence[str] = LANE_COLUMNS
) -> DataFrame:
    """Replace null text in ``columns`` with 'Unknown'."""
    return derive(df, **{name: fill_unknown(name) for name in columns})


def add_lane_and_delay(lines: DataFrame) -> DataFrame:
    """Fill null lane columns with 'Unknown', and add delay_days and is_delayed."""
    return derive(
        lines,
        **{name: fill_unknown(name) for name in LANE_COLUMNS},
        **DELAY_EXPRESSIONS,
    )


def get_usable_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with their lane and delay, without imputing other columns."""
    return add_lane_and_delay(lines.where(IS_USABLE))


def compute_medians(
    lines: DataFrame, columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS
) -> dict[str, float | None]:
    """Compute each column's exact median over complete lines, even those with invalid dates."""
    return compute_percentiles(lines.where(IS_COMPLETE), columns, 0.5, RATE_DECIMALS)


def impute_missing(lines: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Impute missing numbers with the column median, and missing text with 'Unknown'."""
    return _apply_fill_values(
        lines, {name: literal(median) for name, median in medians.items()}
    )


def impute_missing_by_extract(lines: DataFrame, extract_col: str) -> DataFrame:
    """Like ``impute_missing``, but each extract uses the medians of its own complete lines."""
    unpivot_sql = f"posexplode(array({comma_separated(MEDIAN_IMPUTED_COLUMNS)})) AS (series, value)"
    unpivoted = lines.where(IS_COMPLETE).selectExpr(extract_col, unpivot_sql)
    medians = aggregate(
        compute_percentiles_by_key(
            unpivoted, [extract_col, "series"], "value", median=0.5
        ),
        [extract_col],
        **{
            f"median_{name}": f"max(median) FILTER (WHERE series = {series})"
            for series, name in enumerate(MEDIAN_IMPUTED_COLUMNS)
        },
    )
    fill_values = {name: f"median_{name}" for name in MEDIAN_IMPUTED_COLUMNS}
    return _apply_fill_values(
        lookup_join(lines, medians, [extract_col]), fill_values
    ).drop(*fill_values.values())


def _apply_fill_values(lines: DataFrame, fill_values: dict[str, str]) -> DataFrame:
    numeric_exprs = {
        name: f"coalesce({nan_to_null(name)}, {sql})"
        for name, sql in fill_values.items()
    }
    return derive(
        lines, **numeric_exprs, **{name: fill_unknown(name) for name in TEXT_COLUMNS}
    )


def parse_dates(usable_lines: DataFrame) -> DataFrame:
    """Parse the dates of usable lines into timestamps, and add the order's year and month."""
    parsed = derive(
        usable_lines,
        **{name: parse_export_time(name, known_valid=True) for name in DATE_COLUMNS},
    )
    return derive(
        parsed, order_year="year(order_date)", order_month="month(order_date)"
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Keep usable lines, impute missing values, parse dates, and derive delay, year and month."""
    lines = project(check_columns(lines), *LINE_ORDER, *ORDER_LINE_SCHEMA.names)
    return parse_dates(impute_missing(get_usable_lines(lines), compute_medians(lines)))


def assign_supplier_ids(
    lane_metrics: DataFrame, n_lanes: int | None = None
) -> DataFrame:
    """Assign each lane a supplier_id, numbered from 1 in the code-point order of the lanes."""
    suppliers = number_rows(lane_metrics, LANE_COLUMNS, "supplier_id", n_rows=n_lanes)
    return project(suppliers, *STAGED_SUPPLIER_SCHEMA.names)


def build_scorecard(lines: DataFrame) -> DataFrame:
    """Aggregate usable lines to one supplier per lane: line count, delay, late rate and quantity."""
    lines = check_columns(lines, line_order=())
    imputed = impute_missing(
        get_usable_lines(lines), compute_medians(lines, ["quantity"])
    )
    return assign_supplier_ids(aggregate(imputed, LANE_COLUMNS, **SCORECARD_METRICS))


def first_lines(
    lines: DataFrame,
    *columns: str,
    line_order: Sequence[str] = LINE_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` of each order's first line. It represents the order; nothing is summed."""
    keys = [*within, "order_id"]
    return first_per_key(project(lines, *keys, *line_order, *columns), keys, line_order)


def build_orders_without_supplier_ids(
    imputed_lines: DataFrame,
    line_order: Sequence[str] = LINE_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build one row per order and ``within`` group, with all staged columns except supplier_id."""
    columns = [
        name
        for name in ORDER_LINE_SCHEMA.names
        if name not in ("order_id", *OPTIONAL_COLUMNS)
    ]
    orders = parse_dates(
        first_lines(imputed_lines, *columns, line_order=line_order, within=within)
    )
    date_exprs = {f"{name}_str": format_staged_date(name) for name in DATE_COLUMNS}
    return derive(orders, **date_exprs, **DELAY_EXPRESSIONS)


def build_orders(
    imputed_lines: DataFrame, suppliers: Lookup, line_order: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Build one row per order in the staged schema, with the supplier of its first line's lane."""
    orders = suppliers.join_to(
        build_orders_without_supplier_ids(imputed_lines, line_order), LANE_COLUMNS
    )
    return project(orders, *STAGED_ORDER_SCHEMA.names)


def get_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cleaning drops, unchanged, plus reason, bad_columns and is_order_lost."""
    missing = concat_matching_names(
        {name: f"NOT {is_present(name)}" for name in REQUIRED_VALUE_COLUMNS}
    )
    invalid = concat_matching_names(
        {name: f"NOT {is_export_time(name)}" for name in DATE_COLUMNS}
    )
    dropped = derive(
        lines.where(f"NOT {IS_USABLE}"),
        reason=DROP_REASON,
        bad_columns=f"IF({IS_COMPLETE}, {invalid}, {missing})",
    )
    usable_order_ids = project(
        lines.where(IS_USABLE), "order_id", _survives="true"
    ).distinct()
    joined = salted_join(checkpoint(dropped), usable_order_ids, ["order_id"])
    is_order_lost = "IF(order_id IS NULL, NULL, _survives IS NULL)"
    return project(joined, *dropped.columns, is_order_lost=is_order_lost)
