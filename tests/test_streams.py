"""Test streams with out-of-order input batches and a simulated pre-commit crash after each."""

import os
import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from lanewatch.forest.scoring import score_offset
from lanewatch.plans import loading_sql, streams, streams_sql
from lanewatch.sources.store import open_rejected_orders_table
from lanewatch.sources.tables import read_table, stream_table
from lanewatch.streaming import alerts
from lanewatch.streaming.exports import IngestionTables, start_export_ingestion
from lanewatch.streaming.lines import start_scorecard_stream
from tests.brute_force import counts_per_file, parse_export_lines, is_usable
from tests.comparing import assert_same_table, run_duckdb_query
from tests.tables import create_arrow_table, read_rows, collect_rows, create_df


class IncrementalSource:
    """A copy of a data directory in which one table is populated batch by batch."""

    def __init__(self, source_dir: str, name: str, root: Path) -> None:
        self.name = name
        self.data_dir = str(
            shutil.copytree(
                source_dir, root / "data", ignore=shutil.ignore_patterns(f"{name}.*")
            )
        )
        self.output_dir = str(root / "output")
        Path(self.data_dir).chmod(0o755)
        self.folder = Path(self.data_dir, f"{name}.parquet")
        self.folder.mkdir()

    def land(self, rows: list[dict]) -> None:
        n_files = len(list(self.folder.iterdir()))
        pq.write_table(
            create_arrow_table(self.name, rows), self.folder / f"{n_files}.parquet"
        )


def delete_last_commit(output_dir: str) -> None:
    """Simulate a crash between the table writes and the commit so Spark replays the micro-batch."""
    commits_dir = Path(output_dir, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "source", "sql"),
    [
        pytest.param(
            streams.stream_first_line_per_order,
            "order_lines",
            streams_sql.FIRST_LINES,
            id="first_lines",
        ),
        pytest.param(
            streams.stream_supplier_scorecard,
            "order_lines",
            streams_sql.LIVE_SCORECARD,
            id="scorecard",
        ),
        pytest.param(
            streams.stream_daily_late_rate,
            "order_lines",
            streams_sql.DAILY_LATE_RATE,
            id="days",
        ),
        pytest.param(
            streams.stream_anomaly_alerts,
            "order_lines",
            streams_sql.LINE_ALERTS,
            id="alerts",
        ),
        pytest.param(
            streams.stream_upsert_orders,
            "staged_orders",
            streams_sql.LIVE_ORDERS,
            id="upsert",
        ),
    ],
)
def test_output_is_independent_of_arrival_order_and_restarts(
    spark, awkward_dir, tmp_path, either_size, query, source, sql
):
    rows = read_rows(awkward_dir, source)
    random.Random(1).shuffle(rows)
    feed = IncrementalSource(awkward_dir, source, tmp_path)
    for batch in (rows[:100], rows[100:101], rows[101:]):
        feed.land(batch)
        result_df = query(spark, feed.data_dir, feed.output_dir)
        delete_last_commit(feed.output_dir)
    assert_same_table(result_df, run_duckdb_query(awkward_dir, sql))

    if source == "staged_orders":
        expected = run_duckdb_query(awkward_dir, loading_sql.REJECTED_ROWS)
        assert_same_table(
            open_rejected_orders_table(spark, feed.output_dir)
            .read()
            .select(expected.schema.names),
            expected,
        )


def test_running_stream_keeps_output_table_up_to_date(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "order_lines")
    feed = IncrementalSource(awkward_dir, "order_lines", tmp_path)
    feed.land(rows[:50])
    job = start_scorecard_stream(
        stream_table(spark, feed.data_dir, "order_lines"), feed.output_dir
    )
    streaming_query = job.keep_running("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert job.read().groupBy().sum("total_orders").first()[0] == sum(
            map(is_usable, rows[:50])
        )
    finally:
        streaming_query.stop()
    feed.land(rows[50:])
    assert_same_table(
        job.catch_up(), run_duckdb_query(awkward_dir, streams_sql.LIVE_SCORECARD)
    )


def test_each_file_is_ingested_exactly_once(spark, awkward_dir, tmp_path, either_size):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    files = [
        (f"{file['file_id']}.csv", file["content"])
        for file in read_rows(awkward_dir, "order_files")
    ]
    for batch in (files[:6], files[6:]):
        for name, content in batch:
            (landing_dir / name).write_bytes(content)
        counts_df = start_export_ingestion(
            spark, str(landing_dir), output_dir
        ).catch_up()
        delete_last_commit(output_dir)

    lines = [line for file in sorted(files) for line in parse_export_lines(*file)]
    tables = IngestionTables(spark, output_dir)
    assert collect_rows(tables.lines.read(), "file_id", "record_no") == [
        line for line in lines if is_usable(line)
    ]
    quarantined_df = tables.quarantine.read().where("reason IS NOT NULL").drop("reason")
    assert collect_rows(quarantined_df, "file_id", "record_no") == [
        line for line in lines if not is_usable(line)
    ]
    assert sorted(map(tuple, counts_df.collect())) == counts_per_file(lines)


def test_refit_does_not_broadcast_stored_orders(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    original_write = alerts.scratch_table
    monkeypatch.setattr(
        alerts, "scratch_table", lambda df: df.explain() or original_write(df)
    )
    scorer = alerts.RefittingScorer(
        read_table(spark, small_dir, "stored_orders"), str(tmp_path)
    )
    for batch_id in range(2):
        scorer.score_increment(read_table(spark, small_dir, "order_lines"), batch_id)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
