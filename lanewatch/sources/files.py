"""File and folder utilities for any Hadoop-compatible file system configured in Spark."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark adds this file to an output folder once the write completes.
SUCCESS_MARKER = "_SUCCESS"


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing, usually because the upstream job has not finished."""


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path).rstrip("/"))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, glob = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def file_name_sql(uri: str) -> str:
    """Build SQL to extract the decoded file name from a URI."""
    return f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))"


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the input file names of ``scan`` as a file_id column, including empty files."""
    spark = scan.sparkSession
    # Build the DataFrame in the JVM: DataFrame.inputFiles would fetch every path into Python.
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(scan._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return listing.selectExpr(f"{file_name_sql('value')} AS file_id")


def count_sequential_files(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Count files numbered 1, 2, ... using exponential search to avoid a directory listing."""
    file_system, _ = resolve_hadoop_path(spark, path_of(1))
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def is_missing(number: int) -> bool:
        return not file_system.exists(path_class(path_of(number)))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, returning None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically via a rename, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex[:8]}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(json.dumps(value).encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has just made {path}")


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker, indicating a completed write."""
    return bool(matching_paths(spark, f"{escape_glob(folder)}/{SUCCESS_MARKER}"))


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete after it was written without a success marker."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.create(marker).close()


def create_writer(df: DataFrame, with_marker: bool = True) -> DataFrameWriter:
    """Create a writer with the success marker on or off, overriding the cluster default."""
    return df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", with_marker
    )
