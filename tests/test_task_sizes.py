"""Test that the task count scales with input size, keeping rows per task bounded."""

import uuid

import pyarrow.parquet as pq
import pytest
from lanewatch.operators import frames
from lanewatch.operators.keyed import first_per_key
from lanewatch.reports.extract import find_duplicate_lines
from lanewatch.sources.ranged import RangePartitionedTable
from tests.tables import FIXED_TIMESTAMP, create_arrow_table

N_LINES, N_ORDERS = 6000, 5000


@pytest.fixture
def lines(spark, tmp_path, monkeypatch):
    """Return order lines sized for four tasks per core. The last 1,000 are duplicates."""
    base_row = dict.fromkeys(["order_date", "ship_date"], "1/5/2024 9:05")
    base_row |= {
        "received_at": FIXED_TIMESTAMP,
        "ship_days_real": 3.0,
        "ship_days_sched": 2.0,
    }
    rows = [base_row | {"line_id": n, "order_id": n % N_ORDERS} for n in range(N_LINES)]
    path = tmp_path / "lines.parquet"
    pq.write_table(create_arrow_table("order_lines", rows), path, row_group_size=2000)
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(frames, "FILE_BYTES_PER_TASK", path.stat().st_size // n_tasks)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session.read.parquet(str(path))


def measure_max_tasks_per_core(spark, action) -> float:
    """Run ``action`` and return the number of tasks per core in its largest stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage) / sc.defaultParallelism


def test_duplicate_line_detection_limits_task_size(spark, lines):
    duplicates = []
    assert (
        measure_max_tasks_per_core(
            spark, lambda: duplicates.extend(find_duplicate_lines(lines).collect())
        )
        >= 4
    )
    duplicate_counts = sorted((row.first_line_id, row.n_repeats) for row in duplicates)
    assert duplicate_counts == [(n, 1) for n in range(N_LINES - N_ORDERS)]


def test_shuffle_partitions_increase_only_within_context_for_known_large_input(lines):
    session = lines.sparkSession
    session.conf.set("spark.sql.shuffle.partitions", 2)
    original_conf = session.conf.getAll
    with frames.limit_partition_size(lines):
        n_partitions = session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        assert int(n_partitions) >= 4 * session.sparkContext.defaultParallelism
    with frames.limit_partition_size(session.createDataFrame(lines.rdd, lines.schema)):
        assert session.conf.getAll == original_conf


def test_table_merge_limits_task_size(spark, lines, tmp_path):
    def merge(stored_df, changes_df):
        return first_per_key(stored_df.union(changes_df), ["order_id"], ["line_id"])

    orders = RangePartitionedTable(
        lines.sparkSession, str(tmp_path / "orders"), lines.schema, merge=merge
    )
    assert measure_max_tasks_per_core(spark, lambda: orders.apply(lines)) >= 4
    assert orders.read().count() == N_ORDERS
