"""Convert staged rows to the target schemas and flag rows that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from lanewatch.functions import numbers
from lanewatch.functions.dates import parse_staged_date
from lanewatch.functions.sql import comma_separated, literal, struct
from lanewatch.functions.text import null_if_marker, truncate_or_null
from lanewatch.operators.frames import (
    aggregate,
    derive,
    explode_rows,
    project,
    union_all,
)
from lanewatch.operators.joins import Lookup
from lanewatch.schemas import (
    DIGIT_LIMITS,
    LANE_COLUMNS,
    LOAD_ORDER,
    ORDER_SCHEMA,
    REJECTED_ORDER_SCHEMA,
    STAGED_SUPPLIER_SCHEMA,
    SUPPLIER_SCHEMA,
    SUPPLIER_METRICS,
    TEXT_LIMITS,
    require_columns,
)
from lanewatch.workspace import scratch_table

# Columns of the orders table that are populated from staging.
ORDER_COLUMNS = tuple(name for name in ORDER_SCHEMA.names if name != "created_at")

_CONVERTED_FIELDS = [
    ORDER_SCHEMA[name]
    for name in ORDER_COLUMNS
    if name not in ("order_id", "supplier_id")
]
_DATE_COLUMNS = [
    field.name for field in _CONVERTED_FIELDS if field.dataType == DateType()
]
_NUMERIC_COLUMNS = [
    field.name
    for field in _CONVERTED_FIELDS
    if field.dataType not in (DateType(), StringType())
]

_HAS_BAD_DATE = " OR ".join(f"{name} IS NULL" for name in _DATE_COLUMNS)
_HAS_BAD_NUMBER = " OR ".join(f"{name} IS NULL" for name in _NUMERIC_COLUMNS)


def _resolve_source_column(staged_df: DataFrame, name: str) -> str:
    """Return the staging column name. Dates use a _str suffix unless only the plain name exists."""
    has_only_plain_name = (
        name in staged_df.columns and f"{name}_str" not in staged_df.columns
    )
    return f"{name}_str" if name in _DATE_COLUMNS and not has_only_plain_name else name


def _conversion_sql(source: StructField, target: StructField) -> str:
    string_expr = f"string({source.name})"
    target_type = target.dataType.simpleString()
    max_digits = DIGIT_LIMITS.get(target.name, numbers.BIGINT_DIGITS)
    match source.dataType, target.dataType:
        case _, DateType():
            return parse_staged_date(
                f"left({string_expr}, 10)"
                if source.name == target.name
                else string_expr
            )
        case _, StringType():
            return truncate_or_null(string_expr, TEXT_LIMITS[target.name])
        case NumericType(), IntegralType():
            return numbers.coerce_numeric_to_integer(
                source.name, target_type, max_digits
            )
        case NumericType(), _:
            return numbers.coerce_numeric_to_fractional(source.name, target_type)
        case _, IntegralType():
            return numbers.coerce_integer(string_expr, target_type, max_digits)
        case _, DecimalType():
            return numbers.coerce_decimal(string_expr, target_type)
    return numbers.coerce_double(string_expr)


def _convert_orders(staged_df: DataFrame, **extra_exprs: str) -> DataFrame:
    source_columns = {
        field.name: _resolve_source_column(staged_df, field.name)
        for field in _CONVERTED_FIELDS
    }
    require_columns(
        staged_df,
        [*LOAD_ORDER, "order_id", "supplier_id", *source_columns.values()],
        "staged orders",
    )
    conversions = {
        name: _conversion_sql(staged_df.schema[source], ORDER_SCHEMA[name])
        for name, source in source_columns.items()
    }
    return project(
        staged_df,
        "row_id",
        "batch_id",
        "order_id",
        supplier_id="coalesce(supplier_id, 0L)",
        **conversions,
        **extra_exprs,
    )


def conform_orders(staged_df: DataFrame) -> DataFrame:
    """Convert staged orders to the target types. is_valid is false if a date or number fails."""
    return derive(
        _convert_orders(staged_df),
        is_valid=f"NOT ({_HAS_BAD_DATE} OR {_HAS_BAD_NUMBER})",
    )


def _loss_type_sql(field: StructField, raw_column: str) -> str:
    """Build SQL that classifies the data loss from converting ``raw_column``; null if lossless."""
    if field.dataType == StringType():
        return f"IF({field.name} != {raw_column}, 'cut', NULL)"
    if field.dataType == DateType():
        return f"IF({field.name} IS NULL, 'unstorable', NULL)"
    return f"""CASE
        WHEN {field.name} IS NULL THEN 'unstorable'
        WHEN {field.name} = {numbers.parse_double(raw_column)} THEN NULL
        WHEN {null_if_marker(raw_column)} IS NULL THEN 'gap_as_zero'
        WHEN {numbers.parse_double(raw_column)} IS NULL THEN 'junk_as_zero'
        ELSE 'rounded'
    END"""


def summarize_conversion_losses(staged_df: DataFrame) -> DataFrame:
    """Count the affected staged rows per column and loss type, with an example value.

    A load rejects values that cannot be stored, but all other lossy conversions are silent.
    """
    raw_exprs = {
        f"staged_{f.name}": f"string({_resolve_source_column(staged_df, f.name)})"
        for f in _CONVERTED_FIELDS
    }
    loss_exprs = [
        {
            "column_name": literal(field.name),
            "loss": _loss_type_sql(field, raw_column),
            "text": raw_column,
        }
        for field, raw_column in zip(_CONVERTED_FIELDS, raw_exprs)
    ]
    losses_df = explode_rows(
        _convert_orders(staged_df, **raw_exprs), ["row_id"], loss_exprs
    ).where("loss IS NOT NULL")
    agg_exprs = {"n_rows": "count(DISTINCT row_id)", "example": "min(text)"}
    return scratch_table(aggregate(losses_df, ["column_name", "loss"], **agg_exprs))


def build_supplier_lookup(*supplier_dfs: DataFrame) -> Lookup:
    """Build a lookup of valid supplier IDs from the union of the given tables."""
    ids_df = union_all(project(df, "supplier_id") for df in supplier_dfs)
    return Lookup.of(
        project(ids_df.distinct(), _staged_supplier="supplier_id", _is_known="true")
    )


def validate_orders(
    staged_df: DataFrame, supplier_lookup: Lookup, has_stable_row_ids: bool = True
) -> DataFrame:
    """Convert and validate staged orders, setting reason and staged_row on invalid rows.

    Rows read from files have no stable batch_id or row_id: the next run may assign different ones.
    Such rejected rows are identified by content only, so a rerun does not quarantine them again.

    Materialize the result before calling ``get_accepted_rows`` and ``get_rejected_rows``.
    Otherwise, filtering on reason re-evaluates every conversion.
    """
    payload_expr = (
        "*" if has_stable_row_ids else f"* EXCEPT ({comma_separated(LOAD_ORDER)})"
    )
    converted_df = _convert_orders(
        staged_df, _staged_supplier="supplier_id", _staged=struct([payload_expr])
    )
    reason = f"""CASE
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN {_HAS_BAD_DATE} THEN 'bad_date'
        WHEN {_HAS_BAD_NUMBER} THEN 'number_out_of_range'
        WHEN _staged_supplier IS NULL THEN 'missing_supplier'
        WHEN _is_known IS NULL THEN 'unknown_supplier'
    END"""
    validated_df = derive(
        supplier_lookup.join_to(converted_df, ["_staged_supplier"]), reason=reason
    )
    staged_row = "IF(reason IS NULL, NULL, to_json(_staged))"
    if not has_stable_row_ids:
        validated_df = derive(
            validated_df,
            **{key: f"IF(reason IS NULL, {key}, NULL)" for key in LOAD_ORDER},
        )
    return project(
        validated_df, *LOAD_ORDER, *ORDER_COLUMNS, "reason", staged_row=staged_row
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_orders``."""
    return validated_df.where("reason IS NULL").drop("reason", "staged_row")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_orders`` and should be quarantined."""
    return project(
        validated_df.where("reason IS NOT NULL"), *REJECTED_ORDER_SCHEMA.names
    )


def build_metric_casts() -> dict[str, str]:
    """Build SQL casts from supplier metrics to their target types. Overflow yields null."""
    target_types = {
        name: SUPPLIER_SCHEMA[name].dataType.simpleString() for name in SUPPLIER_METRICS
    }
    return {
        name: f"try_cast({name} AS {data_type})"
        for name, data_type in target_types.items()
    }


def conform_suppliers(staged_df: DataFrame) -> DataFrame:
    """Convert staged scorecard rows to the target types and string lengths."""
    require_columns(
        staged_df, [*LOAD_ORDER, *STAGED_SUPPLIER_SCHEMA.names], "staged suppliers"
    )
    lane_exprs = {
        name: truncate_or_null(name, TEXT_LIMITS[name]) for name in LANE_COLUMNS
    }
    return project(
        staged_df, *LOAD_ORDER, "supplier_id", **lane_exprs, **build_metric_casts()
    )
