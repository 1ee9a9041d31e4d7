"""Read cleaned supplier and order files: plain UTF-8 CSV from any producer, mapped by header name.

No success marker is required. Each file may have its own column order and an optional byte-order
mark. Records are applied in file name order, then in their order within the file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewatch.functions.numbers import parse_integer
from lanewatch.functions.sql import comma_separated, literal, concat_matching_names
from lanewatch.functions.text import null_if_marker
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.operators.joins import lookup_join
from lanewatch.operators.ordered import number_rows
from lanewatch.schemas import (
    STAGED_ORDER_SCHEMA,
    STAGED_SUPPLIER_SCHEMA,
    MissingColumnsError,
)
from lanewatch.sources.csv_files import RECORD_ORDER, UTF_8, CsvFiles, header_names_sql
from lanewatch.sources.files import MissingInputError

# Date columns may omit the _str suffix, in which case only the first ten characters are used.
_DATE_COLUMN_ALIASES = {"order_date_str": "order_date", "ship_date_str": "ship_date"}


class MalformedRecordError(ValueError):
    """Raised when a record in a cleaned file cannot be parsed into a row."""


class _SupplierFiles(CsvFiles):
    ENCODING = UTF_8
    COLUMNS = {name: name for name in STAGED_SUPPLIER_SCHEMA.names}
    CONVERSIONS = {name: null_if_marker(name) for name in COLUMNS} | {
        name: parse_integer(name) for name in ("supplier_id", "total_orders")
    }


class _OrderFiles(CsvFiles):
    ENCODING = UTF_8
    COLUMNS = {
        name: name
        for name in [*STAGED_ORDER_SCHEMA.names, *_DATE_COLUMN_ALIASES.values()]
    }
    CONVERSIONS = {name: null_if_marker(name) for name in COLUMNS} | {
        name: parse_integer(name) for name in ("order_id", "supplier_id")
    }


def _require_headers(
    headers: DataFrame, required_columns: Sequence[str], path: str
) -> None:
    def is_missing_sql(name: str) -> str:
        accepted_names = comma_separated(
            map(literal, {name, _DATE_COLUMN_ALIASES.get(name, name)})
        )
        return f"NOT arrays_overlap(names, array({accepted_names}))"

    missing_by_file = derive(
        project(headers, "file_id", names=header_names_sql("header")),
        missing=concat_matching_names(
            {name: is_missing_sql(name) for name in required_columns}, separator=", "
        ),
    )
    summary = aggregate(
        missing_by_file,
        n_files="count(*)",
        n_faulty="count_if(missing != '')",
        example="min(struct(file_id, missing)) FILTER (WHERE missing != '')",
    ).first()
    if not summary.n_files:
        raise MissingInputError(f"There are no CSV files in {path}")
    if summary.n_faulty:
        raise MissingColumnsError(
            f"{summary.n_faulty} of the files in {path} lack columns;"
            f" {summary.example.file_id} lacks {summary.example.missing}"
        )


def _raise_on_malformed_records(records: DataFrame, path: str, reason: str) -> None:
    if first := records.select(*RECORD_ORDER).orderBy(*RECORD_ORDER).first():
        raise MalformedRecordError(
            f"Record {first.record_no} of {first.file_id} in {path} {reason}"
        )


def _validate_and_number_rows(
    csv_files: CsvFiles, required_columns: Sequence[str], path: str
) -> DataFrame:
    """Validate the files and return rows with batch_id (file number) and row_id (record number)."""
    _require_headers(csv_files.headers, required_columns, path)
    _raise_on_malformed_records(
        csv_files.overlong_records(), path, "has more fields than its header"
    )
    batch_ids = number_rows(
        csv_files.headers.select("file_id"), ["file_id"], "batch_id"
    )
    rows = lookup_join(csv_files.lines(), batch_ids, ["file_id"])
    return rows.withColumnRenamed("record_no", "row_id").drop("file_id")


def read_cleaned_suppliers(spark: SparkSession, path: str) -> DataFrame:
    """Read a supplier file or folder as staged rows, failing on any invalid file or supplier_id."""
    csv_files = _SupplierFiles.from_folder(spark, path, "supplier file or folder")
    rows = _validate_and_number_rows(csv_files, STAGED_SUPPLIER_SCHEMA.names, path)
    _raise_on_malformed_records(
        csv_files.lines().where("supplier_id IS NULL"), path, "has no supplier_id"
    )
    return rows


def read_cleaned_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read an order file or folder as staged rows. Value validation is left to the loader."""
    csv_files = _OrderFiles.from_folder(spark, path, "order file or folder")
    date_exprs = {
        name: f"coalesce({name}, left({alias}, 10))"
        for name, alias in _DATE_COLUMN_ALIASES.items()
    }
    rows = _validate_and_number_rows(csv_files, STAGED_ORDER_SCHEMA.names, path)
    return derive(rows, **date_exprs).drop(*_DATE_COLUMN_ALIASES.values())
