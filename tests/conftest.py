import logging
import os
import sys
import time
import uuid
from collections import Counter

import pytest

from lanewatch.forest import scoring
from lanewatch.models import normal_ranges
from lanewatch.operators import joins, ordered
from lanewatch.session import build_session, tuned
from lanewatch.sources import csv_files, ranged, versioned
from tests import tables

# The suite runs thousands of tiny jobs, whose runtime would otherwise be dominated by JIT
# compilation, checksum files, and the subprocesses that Hadoop spawns for every local file.
TINY_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism="
    + ("VFORK" if sys.platform == "linux" else "POSIX_SPAWN"),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming"
    ".checkpointing.FileSystemBasedCheckpointFileManager",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings | TINY_JOB_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    """Handwritten edge-case tables with nulls, ties, duplicates, hot keys and boundary values."""
    return tables.write_data_dir(
        tmp_path_factory.mktemp("awkward"), tables.generate_edge_case_rows(), small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    """A data directory in which every table except the saved forest is empty."""
    return tables.write_data_dir(tmp_path_factory.mktemp("empty"), {}, small_dir)


@pytest.fixture
def everything_is_large(monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 400)
    monkeypatch.setattr(csv_files, "BYTES_PER_BLOCK", 61)
    monkeypatch.setattr(ranged, "ROWS_PER_PART", 60)
    monkeypatch.setattr(ranged, "MAX_ROWS_PER_TASK", 40)
    monkeypatch.setattr(normal_ranges, "MAX_VALUES_PER_TASK", 8)
    monkeypatch.setattr(scoring, "ROWS_PER_CHUNK", 50)
    monkeypatch.setattr(versioned, "INCREMENTS_PER_CHECK", 2)
    monkeypatch.setattr(versioned, "MAX_PENDING_INCREMENTS", 2)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default thresholds, and with ``everything_is_large``."""
    if request.param == "large":
        request.getfixturevalue("everything_is_large")


@pytest.fixture
def task_warnings(spark):
    """Yield a function that returns the messages logged by tasks since the test started."""

    def collect_worker_logs() -> Counter:
        # Spark stores worker logs in order, but asynchronously. Log a marker and poll for it: once
        # the marker is visible, so is every earlier record.
        def log_marker(batches):
            logging.getLogger("marker").warning(marker)
            yield from batches

        marker = uuid.uuid4().hex
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            spark.range(1, numPartitions=1).mapInArrow(log_marker, "id long").collect()
            records = spark.tvf.python_worker_logs().collect()
            if any(record.msg == marker for record in records):
                return Counter(
                    record.msg for record in records if record.logger != "marker"
                )
        raise TimeoutError("What tasks log does not reach Spark's worker log")

    with tuned(spark, {"spark.sql.pyspark.worker.logging.enabled": True}):
        baseline_logs = collect_worker_logs()
        yield lambda: list((collect_worker_logs() - baseline_logs).elements())
