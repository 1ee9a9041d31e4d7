"""Read CSV files with differing column layouts into numbered records, mapped by header name.

Spark's CSV reader applies one schema to all files, does not number records, and cannot split files
with multiline quoted fields. Instead, each small file is read whole as a single row, and large
files go through Spark's text reader so their splits are distributed across tasks. Both paths use
the same parsing expressions, so the resulting rows do not depend on file size.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lanewatch.functions.sql import comma_separated, literal
from lanewatch.operators.frames import derive, project
from lanewatch.operators.joins import lookup_join
from lanewatch.session import tuned
from lanewatch.sources import files
from lanewatch.sources.csv_text import (
    fields_of,
    records_of,
    records_of_blocks,
    unquoted,
)
from lanewatch.workspace import scratch_table, write_scratch_table_with_metrics

log = logging.getLogger(__name__)

CSV_GLOB = "*.[cC][sS][vV]"
LATIN_1, UTF_8 = "ISO-8859-1", "UTF-8"

MAX_WHOLE_FILE_BYTES = 16 << 20
BYTES_PER_BLOCK = 1 << 20

# Spark's default 4 MB open cost limits each task, and so each output file, to 32 input files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 64 << 10}

# Sort key for records across multiple files.
RECORD_ORDER = ("file_id", "record_no")


def _decode_sql(content: str, encoding: str) -> str:
    if encoding == UTF_8:
        return f"make_valid_utf8(string({content}))"
    return f"decode({content}, '{encoding}')"


def file_text_sql(encoding: str) -> str:
    """Build SQL to decode a file like Spark's text reader: complete lines, no byte-order mark."""
    content = "IF(startswith(content, X'EFBBBF'), substr(content, 4), content)"
    return _decode_sql(
        f"{content} || IF(endswith(content, X'0A'), X'', X'0A')", encoding
    )


def header_names_sql(header: str) -> str:
    """Build SQL to parse a header record into an array of column names."""
    return f"IF({header} != '', transform({fields_of(header)}, it -> {unquoted('it')}), array())"


def scan_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Return a batch or streaming scan of a folder's CSV files for ``CsvFiles.from_scan``."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = (
        reader.format("binaryFile").schema(schema).option("pathGlobFilter", CSV_GLOB)
    )
    scan = derive(
        reader.load(files.escape_glob(folder)),
        file_id="substring_index(path, '/', -1)",
        modified_at="unix_millis(modificationTime)",
    )
    small_files = scan.where(f"length <= {MAX_WHOLE_FILE_BYTES}")
    large_files = scan.where(f"length > {MAX_WHOLE_FILE_BYTES}")
    return project(
        small_files, "file_id", "modified_at", "content", is_large="false"
    ).union(project(large_files, "file_id", "modified_at", "binary(NULL)", "true"))


def _join_lines_into_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate a split's consecutive lines into blocks, keyed by their first line's position."""
    for batch in batches:
        lines = batch["line"].cast(pa.binary())
        block_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // BYTES_PER_BLOCK
        is_block_start = np.diff(block_ids, prepend=-1) != 0
        for column in (batch["file_id"], batch["split_start"]):
            is_block_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        block_starts = np.flatnonzero(is_block_start)
        spans = pairwise([*block_starts, len(lines)])
        blocks = [
            b"\n".join(lines[start:end].to_pylist()) + b"\n" for start, end in spans
        ]
        yield batch.drop_columns("line").take(block_starts).append_column(
            "line", pa.array(blocks)
        )


def _read_large_file_blocks(
    large_files: DataFrame, folder: str, encoding: str
) -> DataFrame:
    """Read large files as text blocks.

    The scan is pruned by file size and modification time to avoid collecting the file names.
    """
    earliest, latest = project(
        large_files, "min(modified_at)", "max(modified_at)"
    ).first()
    lines = large_files.sparkSession.read.text(
        files.escape_glob(folder), lineSep="\n", pathGlobFilter=CSV_GLOB
    ).where(
        f"""_metadata.file_size > {MAX_WHOLE_FILE_BYTES} AND _metadata.file_modification_time
            BETWEEN timestamp_millis({earliest}) AND timestamp_millis({latest})"""
    )
    lines = project(
        lines,
        file_id="_metadata.file_name",
        split_start="_metadata.file_block_start",
        line_no="monotonically_increasing_id()",
        line="binary(value)",
    )
    blocks = project(
        lines.mapInArrow(_join_lines_into_blocks, lines.schema),
        file_id=files.file_name_sql("file_id"),
        position="struct(split_start, line_no)",
        text=_decode_sql("line", encoding),
    )
    return lookup_join(blocks, large_files.select("file_id"), ["file_id"], "left_semi")


def _split_contents_into_blocks(contents: DataFrame, encoding: str) -> DataFrame:
    block_pattern = rf"(?s).{{0,{BYTES_PER_BLOCK}}}\n|[^\n]*+\n"
    blocks = contents.where(f"length(content) > {MAX_WHOLE_FILE_BYTES}").selectExpr(
        "file_id",
        f"posexplode(regexp_extract_all({file_text_sql(encoding)}, r'{block_pattern}', 0)) AS (position, text)",
    )
    n_partitions = contents.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(n_partitions, "file_id", "position")


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, parsed once. When read from a folder, file_id is the file name.

    Subclasses define the encoding, the mapping from headers to output columns, and the SQL
    expressions that convert those columns from strings.
    """

    ENCODING: ClassVar[str]
    COLUMNS: ClassVar[Mapping[str, str]]
    CONVERSIONS: ClassVar[Mapping[str, str]]

    # One row per file: file_id, modified_at (epoch milliseconds) and the raw header.
    headers: DataFrame
    _records: DataFrame

    @classmethod
    def from_contents(cls, contents: DataFrame) -> Self:
        """Parse files from a DataFrame with file_id and binary content columns."""
        is_large = f"length(content) > {MAX_WHOLE_FILE_BYTES}"
        scan = project(
            contents,
            "file_id",
            modified_at="bigint(NULL)",
            is_large=f"coalesce({is_large}, false)",
            content=f"IF({is_large}, NULL, content)",
        )
        return cls._read(
            scan, lambda _: _split_contents_into_blocks(contents, cls.ENCODING)
        )

    @classmethod
    def from_scan(cls, scan: DataFrame, folder: str) -> Self:
        """Parse the files in a ``scan_folder`` result, or a subset of its rows."""
        return cls._read(
            scan,
            lambda large_files: _read_large_file_blocks(
                large_files, folder, cls.ENCODING
            ),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, what: str = "export folder"
    ) -> Self:
        """Parse all CSV files in a folder, or a single file."""
        if not files.matching_paths(spark, files.escape_glob(folder)):
            raise files.MissingInputError(f"There is no {what} {folder}")
        scan = scan_folder(spark.read, folder)
        csv_files = cls.from_scan(scan, folder)
        if csv_files.headers.isEmpty():
            log.warning("There are no CSV files with content in %s", folder)
        # The scan skips zero-byte files, but they must still be listed in headers.
        empty_files = files.list_input_files(scan).join(
            csv_files.headers, "file_id", "left_anti"
        )
        empty_headers = derive(empty_files, modified_at="NULL", header="''")
        return cls(csv_files.headers.union(empty_headers), csv_files._records)

    def lines(self) -> DataFrame:
        """Return the converted records with file_id and record_no. Missing columns are null."""
        valid_records = self._records.where("record_no > 0 AND overlong_record IS NULL")
        return project(valid_records, *RECORD_ORDER, *self.COLUMNS.values())

    def overlong_records(self) -> DataFrame:
        """Return raw records with more fields than their header. ``lines`` excludes these."""
        overlong = self._records.where("overlong_record IS NOT NULL")
        return project(overlong, *RECORD_ORDER, record="overlong_record")

    @classmethod
    def _read(
        cls, scan: DataFrame, read_blocks: Callable[[DataFrame], DataFrame]
    ) -> Self:
        whole_files = derive(scan, records=records_of(file_text_sql(cls.ENCODING)))
        whole_files = derive(
            whole_files, layout=cls._layout("get(records, 0)"), first_record_no="0L"
        )
        # The outer explode keeps a header row for empty files and for large files not yet read.
        parsed = cls._parse(whole_files, "posexplode_outer", "modified_at", "is_large")
        with tuned(scan.sparkSession, SMALL_FILE_SETTINGS):
            records, metrics = write_scratch_table_with_metrics(
                parsed, n_large="count_if(is_large)"
            )
        headers = records.where("record_no = 0").select(
            "file_id", "modified_at", "header", "is_large"
        )
        if metrics["n_large"]:
            large_files = headers.where("is_large").drop("header")
            chunks, large_file_headers = records_of_blocks(read_blocks(large_files))
            layouts = project(
                large_file_headers, "file_id", layout=cls._layout("header")
            )
            large_file_records = scratch_table(
                cls._parse(lookup_join(chunks, layouts, ["file_id"]), "posexplode")
            )
            records = records.unionByName(large_file_records, allowMissingColumns=True)
            large_files = large_files.join(
                large_file_headers, "file_id", "left"
            ).fillna("", "header")
            headers = headers.where("NOT is_large").unionByName(large_files)
        return cls(headers.drop("is_large"), records)

    @classmethod
    def _layout(cls, header: str) -> str:
        """Build a SQL array that describes a file's column layout.

        It holds each mapped header's 1-based position (0 if missing), then the total column count.
        """
        mapped_headers = f"array({comma_separated(map(literal, cls.COLUMNS))})"
        positions = (
            f"transform({mapped_headers}, kept -> int(array_position(names, kept)))"
        )
        wrapped_names = f"array({header_names_sql(header)})"
        return (
            f"transform({wrapped_names}, names -> {positions} || array(size(names)))[0]"
        )

    @classmethod
    def _parse(
        cls, chunks: DataFrame, explode_func: str, *passthrough_columns: str
    ) -> DataFrame:
        """Explode (file_id, layout, first_record_no, records) into one parsed row per record.

        Record 0 is the header.
        """
        records = chunks.selectExpr("*", f"{explode_func}(records) AS (place, record)")
        raw_fields = project(
            derive(
                records,
                record_no="first_record_no + coalesce(place, 0)",
                fields=fields_of("record"),
            ),
            *RECORD_ORDER,
            *passthrough_columns,
            header="IF(record_no = 0, coalesce(record, ''), NULL)",
            overlong_record="IF(size(fields) > element_at(layout, -1), record, NULL)",
            **{
                name: unquoted(f"get(fields, layout[{i}] - 1)")
                for i, name in enumerate(cls.COLUMNS.values())
            },
        )
        return derive(raw_fields, **cls.CONVERSIONS)
