"""Streaming ingestion of raw exports from a landing directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from lanewatch.operators.cleaning import DROP_REASON, IS_USABLE
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.schemas import ORDER_LINE_SCHEMA, build_schema
from lanewatch.sources.csv_files import SMALL_FILE_SETTINGS, scan_folder
from lanewatch.sources.exports import Exports
from lanewatch.sources.tables import create_file_stream_reader
from lanewatch.sources.versioned import VersionedTable
from lanewatch.streaming.job import StreamJob, micro_batch_idempotency_key
from lanewatch.workspace import scratch_scope

_SOURCE_RECORD_SCHEMA = build_schema(file_id=StringType(), record_no=LongType())


class IngestionTables:
    """Output tables for ingestion: usable lines, quarantined lines and overlong records."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.lines = VersionedTable(
            spark,
            f"{output_dir}/lines",
            build_schema(_SOURCE_RECORD_SCHEMA, ORDER_LINE_SCHEMA),
        )
        self.quarantine = VersionedTable(
            spark,
            f"{output_dir}/quarantine",
            build_schema(_SOURCE_RECORD_SCHEMA, ORDER_LINE_SCHEMA, reason=StringType()),
        )
        self.overlong_records = VersionedTable(
            spark,
            f"{output_dir}/overlong_records",
            build_schema(_SOURCE_RECORD_SCHEMA, record=StringType()),
        )

    def take_in(self, exports: Exports, batch_id: int) -> None:
        """Append the records from a micro-batch of files, parsing each file with its own header."""
        lines = exports.lines()
        label = micro_batch_idempotency_key(batch_id)
        self.lines.append(lines.where(IS_USABLE), label)
        self.quarantine.append(
            derive(lines.where(f"NOT {IS_USABLE}"), reason=DROP_REASON), label
        )
        self.overlong_records.append(exports.overlong_records(), label)

    def counts_per_file(self) -> DataFrame:
        """Count usable lines, quarantined lines and distinct orders for each file that has lines."""
        usable_df = project(self.lines.read(), "file_id", "order_id")
        quarantined_df = project(self.quarantine.read(), "file_id", order_id="NULL")
        return aggregate(
            usable_df.union(quarantined_df),
            ["file_id"],
            n_usable="count(order_id)",
            n_quarantined="count_if(order_id IS NULL)",
            n_orders="count(DISTINCT order_id)",
        )


def foreach_file_batch(
    spark: SparkSession, landing_dir: str, handler: Callable[[Exports, int], None]
) -> DataStreamWriter:
    """Build a stream writer that calls ``handler`` with each micro-batch of new files and its id."""

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(Exports.from_scan(batch_df, landing_dir), batch_id)

    stream_df = scan_folder(create_file_stream_reader(spark), landing_dir)
    return stream_df.writeStream.foreachBatch(process_batch)


def start_export_ingestion(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> StreamJob:
    """Build a job that ingests each CSV file in ``landing_dir`` exactly once.

    Files must be added atomically, for example by a rename.
    """
    tables = IngestionTables(spark, output_dir)
    writer = foreach_file_batch(spark, landing_dir, tables.take_in)
    return StreamJob(
        spark, writer, output_dir, tables.counts_per_file, SMALL_FILE_SETTINGS
    )
