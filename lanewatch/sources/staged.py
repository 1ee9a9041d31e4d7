"""Read and write the staged CSV files passed from preprocessing to loading.

A staging directory has one subdirectory of part files per table. Each file is UTF-8 with a
byte-order mark and a header, so that it opens correctly in a spreadsheet.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructType

from lanewatch.functions.dates import format_staged_date
from lanewatch.functions.numbers import parse_integer
from lanewatch.functions.text import null_if_marker
from lanewatch.operators.frames import derive, project
from lanewatch.schemas import STAGED_ORDER_SCHEMA, STAGED_SUPPLIER_SCHEMA, build_schema
from lanewatch.sources import files

SUPPLIERS, ORDERS = "suppliers", "orders"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
MAX_ROWS_PER_FILE = 500_000

# Matches the output of a completed or interrupted write, including checksum files.
_OUTPUT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


def _raise_on_unexpected_files(spark: SparkSession, folder: str) -> None:
    for path in files.matching_paths(spark, f"{files.escape_glob(folder)}/*"):
        if not _OUTPUT_FILE_PATTERN.fullmatch(path.rpartition("/")[2]):
            raise FileExistsError(
                f"Will not overwrite {folder}: {path} is no staged file"
            )


def write_staged(
    rows: DataFrame, staging_dir: str, table: str, finished: bool = True
) -> None:
    """Overwrite a staged table. Nulls are written as empty fields and empty strings are quoted."""
    folder = f"{staging_dir}/{table}"
    _raise_on_unexpected_files(rows.sparkSession, folder)
    first_column = rows.columns[0]
    with_bom_df = rows.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    files.create_writer(with_bom_df, finished).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    ).csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_batch(suppliers: DataFrame, orders: DataFrame, staging_dir: str) -> None:
    """Overwrite the staged suppliers and orders.

    Supplier ids are only valid within one extract, so the suppliers' success marker is written
    after the orders. An interrupted write then never leaves mismatched tables that look complete.
    """
    write_staged(suppliers, staging_dir, SUPPLIERS, finished=False)
    write_staged(orders, staging_dir, ORDERS)
    files.write_success_marker(orders.sparkSession, f"{staging_dir}/{SUPPLIERS}")


def read_staged_verbatim(
    spark: SparkSession, staging_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read a staged table exactly as written, failing on a header mismatch or malformed record."""
    folder = f"{staging_dir}/{table}"
    if not files.has_success_marker(spark, folder):
        raise files.MissingInputError(
            f"There are no finished staged {table} in {folder}; preprocess first"
        )
    return spark.read.csv(
        files.escape_glob(folder),
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        multiLine=True,
        # Use a sentinel that never occurs in the data; otherwise Spark also reads "" as null.
        nullValue=uuid.uuid4().hex,
    )


def read_staged(
    spark: SparkSession, staging_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read a staged table, converting missing-value markers in string columns to null."""
    string_exprs = {
        field.name: null_if_marker(field.name)
        for field in schema
        if field.dataType == StringType()
    }
    return derive(
        read_staged_verbatim(spark, staging_dir, table, schema), **string_exprs
    )


def read_batch(
    spark: SparkSession, staging_dir: str, batch_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Read the staged suppliers and orders as a single batch for the loader.

    Non-key order columns remain strings, so that the loader applies its own conversion rules.
    """
    string_schema = build_schema(
        **dict.fromkeys(STAGED_ORDER_SCHEMA.names, StringType())
    )
    suppliers = read_staged(spark, staging_dir, SUPPLIERS, STAGED_SUPPLIER_SCHEMA)
    orders = read_staged(spark, staging_dir, ORDERS, string_schema)
    position_exprs = {
        "batch_id": f"{batch_id}L",
        "row_id": "monotonically_increasing_id()",
    }
    key_exprs = {key: parse_integer(key) for key in ("order_id", "supplier_id")}
    # Spark writes infinity as "Infinity", which the loader would treat as invalid.
    double_columns = (
        field.name for field in STAGED_ORDER_SCHEMA if field.dataType == DoubleType()
    )
    double_exprs = {
        name: f"replace({name}, 'Infinity', 'inf')" for name in double_columns
    }
    return derive(suppliers, **position_exprs), derive(
        orders, **key_exprs, **double_exprs, **position_exprs
    )


def to_staged_layout(stored_orders: DataFrame) -> DataFrame:
    """Convert stored orders to the column layout of a staged order file."""
    date_exprs = {
        f"{name}_str": format_staged_date(name) for name in ("order_date", "ship_date")
    }
    return project(
        stored_orders,
        **{name: date_exprs.get(name, name) for name in STAGED_ORDER_SCHEMA.names},
    )
