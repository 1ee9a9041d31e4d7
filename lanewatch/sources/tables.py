"""Read input tables from a data directory, where each is a ``<table>.parquet`` file or directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lanewatch.sources.files import MissingInputError, escape_glob
from lanewatch.sources.store import Store
from lanewatch.workspace import new_scratch_path

# Maps store table names to their names in a data directory.
STORED_TABLES = {
    "suppliers": "stored_suppliers",
    "orders": "stored_orders",
    "anomaly_results": "stored_anomalies",
}

MAX_BYTES_PER_INCREMENT = 256 << 30

# By default Spark ignores files a week older than the newest, which could skip late-arriving ones.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data directory."""
    try:
        return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"There is no table {name} in {data_dir}") from error


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *initial_tables: str
) -> Store:
    """Open a store, using the tables in ``data_dir`` as initial data for ``initial_tables``.

    Uses a new scratch directory if ``store_dir`` is None.
    """
    initial_dfs = {
        name: read_table(spark, data_dir, STORED_TABLES[name])
        for name in initial_tables
    }
    return Store(spark, store_dir or new_scratch_path(spark, "store"), **initial_dfs)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and limits the micro-batch size."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_INCREMENT, maxFileAge=MAX_FILE_AGE
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The file source treats a plain path as a directory, while a glob can also match a single file.
    pattern = f"{escape_glob(data_dir)}/{{{name}}}.parquet"
    schema = read_table(spark, data_dir, name).schema
    return create_file_stream_reader(spark).schema(schema).parquet(pattern)
