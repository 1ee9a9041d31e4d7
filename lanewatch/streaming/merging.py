"""Automated ingestion: clean each export as it lands and merge it into the store."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType

from lanewatch.functions.dates import EXPORT_TIME_FORMAT
from lanewatch.functions.sql import literal
from lanewatch.jobs.preprocess import warn_of_faulty_files
from lanewatch.jobs.upkeep import admit_extracts
from lanewatch.operators import cleaning
from lanewatch.operators.frames import aggregate, derive
from lanewatch.operators.joins import Lookup
from lanewatch.operators.ordered import number_rows
from lanewatch.schemas import build_schema
from lanewatch.sources.csv_files import SMALL_FILE_SETTINGS, scan_folder
from lanewatch.sources.exports import Exports, check_headers
from lanewatch.sources.files import list_input_files
from lanewatch.sources.store import Store
from lanewatch.sources.versioned import VersionedTable
from lanewatch.streaming.exports import foreach_file_batch
from lanewatch.streaming.job import StreamJob, micro_batch_idempotency_key

# Sort keys for file arrival order: modification time, or file names that sort chronologically.
ORDER_BY_TIME = ("modified_at", "file_id")
ORDER_BY_NAME = ("file_id",)

_FILE_SCHEMA = build_schema(file_id=StringType())
_FILE_VALIDATION_SCHEMA = build_schema(
    _FILE_SCHEMA, missing_headers=StringType(), is_accepted=BooleanType()
)
_OVERLONG_RECORD_SCHEMA = build_schema(
    _FILE_SCHEMA, record_no=LongType(), record=StringType()
)
_MERGED_ORDER_SCHEMA = build_schema(
    _FILE_SCHEMA, order_id=LongType(), increment_no=LongType(), batch_id=LongType()
)


class ExportMerger:
    """Merges each landed file as a separate extract, with per-file medians and deduplication.

    Files in a micro-batch are processed together, with the same result as processing them in order.
    Replaying a micro-batch after a restart is idempotent. ``output_dir`` holds the stream's
    checkpoint, file validation results, overlong records, and file-to-order lineage.
    """

    def __init__(
        self,
        store: Store,
        output_dir: str,
        date_layout: str = EXPORT_TIME_FORMAT,
        clock: Callable[[], dt.datetime] = dt.datetime.now,
        arrival_order: Sequence[str] = ORDER_BY_TIME,
    ) -> None:
        self.store = store
        self.output_dir = output_dir
        self.date_layout = date_layout
        self.clock = clock
        self.arrival_order = arrival_order
        self.header_report = VersionedTable(
            store.spark, f"{output_dir}/header_report", _FILE_VALIDATION_SCHEMA
        )
        self.empty_files = VersionedTable(
            store.spark, f"{output_dir}/empty_files", _FILE_VALIDATION_SCHEMA
        )
        self.overlong = VersionedTable(
            store.spark, f"{output_dir}/overlong_records", _OVERLONG_RECORD_SCHEMA
        )
        self.merged_orders = VersionedTable(
            store.spark, f"{output_dir}/merged_orders", _MERGED_ORDER_SCHEMA
        )

    def watch(self, landing_dir: str) -> StreamJob:
        """Return a job that ingests each CSV file in a directory once. Files must land atomically."""
        return StreamJob(
            self.store.spark,
            foreach_file_batch(self.store.spark, landing_dir, self.merge),
            self.output_dir,
            self.orders_with_files,
            SMALL_FILE_SETTINGS,
            finish=lambda: self._report_empty_files(landing_dir),
        )

    def merge(self, exports: Exports, micro_batch_id: int) -> None:
        """Record validation results for new files and merge the accepted ones into the store."""
        idempotency_key = micro_batch_idempotency_key(micro_batch_id)
        if self.merged_orders.has_label(idempotency_key):
            return
        report = exports.header_report()
        self.header_report.append(report, idempotency_key)
        self.overlong.append(exports.overlong_records(), idempotency_key)
        warn_of_faulty_files(report, self.header_report.path)

        accepted_files = exports.headers.join(
            report.where("is_accepted"), "file_id", "left_semi"
        )
        numbered_files = number_rows(
            accepted_files.drop("header"), self.arrival_order, "batch_id"
        )
        file_batch_lookup = Lookup.of(numbered_files.select("file_id", "batch_id"))
        lines = file_batch_lookup.join_to(exports.lines(), ["file_id"], "inner")
        normalized_lines = cleaning.normalize_date_format(lines, self.date_layout)
        imputed_lines = cleaning.impute_missing_by_extract(normalized_lines, "batch_id")
        changes = admit_extracts(self.store, imputed_lines, self.clock(), ["record_no"])
        self.store.upsert_orders(changes)
        lineage = file_batch_lookup.join_to(changes, ["batch_id"])
        self.merged_orders.append(
            derive(lineage, increment_no=literal(micro_batch_id)), idempotency_key
        )

    def orders_with_files(self) -> DataFrame:
        """Return stored orders with n_files (files that inserted or matched each) and last_file_id."""
        lineage = aggregate(
            self.merged_orders.read(),
            ["order_id"],
            n_files="count(*)",
            last_file_id="max_by(file_id, struct(increment_no, batch_id))",
        )
        return (
            self.store.orders.read()
            .join(lineage, "order_id", "left")
            .fillna(0, "n_files")
        )

    def _report_empty_files(self, landing_dir: str) -> None:
        """Report zero-byte files using a separate scan, because the stream never delivers them."""
        scan = scan_folder(self.store.spark.read, landing_dir)
        empty_files = list_input_files(scan).join(scan, "file_id", "left_anti")
        self.empty_files.replace(check_headers(derive(empty_files, content="X''")))
        warn_of_faulty_files(self.empty_files.read(), self.empty_files.path)
