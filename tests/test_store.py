from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from lanewatch import workspace
from lanewatch.operators import joins
from lanewatch.operators.keyed import sparse_upsert
from lanewatch.session import tuned
from lanewatch.sources import files, ranged, staged, versioned
from lanewatch.sources.files import MissingInputError
from lanewatch.sources.ranged import RangePartitionedTable
from lanewatch.sources.versioned import VersionedTable


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def inject_failure(df):
    return df.where("assert_true(id < 0, 'made-up failure') IS NULL")


@pytest.fixture
def numbers(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/a [table]", spark.range(0).schema)


def test_table_is_created_only_if_absent(spark, numbers):
    assert not numbers.exists()
    numbers.create_if_absent()
    assert numbers.exists()
    assert ids(numbers.read()) == []
    numbers.replace(spark.range(2))
    numbers.create_if_absent()
    assert ids(numbers.read()) == [0, 1]


def test_replacing_table_from_itself_preserves_snapshot_isolation(spark, numbers):
    numbers.replace(spark.range(3))
    snapshot_df = numbers.read()
    assert numbers.replace(snapshot_df.where("id > 0")) == 2
    assert ids(numbers.read()) == [1, 2]
    assert ids(snapshot_df) == [0, 1, 2]


def test_failed_write_preserves_existing_rows(spark, numbers):
    numbers.replace(spark.range(2))
    for write in (numbers.replace, numbers.append):
        with pytest.raises(PySparkException, match="made-up failure"):
            write(inject_failure(spark.range(10)))
        assert ids(numbers.read()) == [0, 1]


def test_uncommitted_files_are_ignored(spark, numbers):
    numbers.append(spark.range(2), "first")
    numbers.append(spark.range(5, 7), "second")
    Path(numbers.path, "_versions", "_2.json").unlink()
    assert (numbers.has_label("first"), numbers.has_label("second")) == (True, False)
    assert ids(numbers.read()) == [0, 1]
    numbers.append(spark.range(0), "another")
    numbers.append(spark.range(5, 7), "second")
    assert ids(numbers.read()) == [0, 1, 5, 6]


def test_labelled_append_is_idempotent_after_compaction(spark, numbers):
    numbers.append(spark.range(2), "batch-1")
    numbers.compact()
    numbers.append(spark.range(2), "batch-1")
    assert ids(numbers.read()) == [0, 1]


@pytest.mark.parametrize(("n_rows", "snapshots"), [(1, [3, 6]), (100_000, [5])])
def test_increments_are_compacted_at_size_or_count_threshold(
    spark, tmp_path, monkeypatch, n_rows, snapshots
):
    monkeypatch.setattr(versioned, "INCREMENTS_PER_CHECK", 2)
    monkeypatch.setattr(versioned, "MAX_PENDING_INCREMENTS", 4)
    initial_df = spark.range(n_rows)
    table = VersionedTable(
        spark,
        str(tmp_path),
        initial_df.schema,
        initial_df,
        lambda a, b: a.union(b).distinct(),
    )
    for start in range(-1, -6, -1):
        table.append(spark.range(start, 1))
    assert ids(table.read()) == list(range(-5, n_rows))
    assert (
        sorted(int(path.name[:8]) for path in tmp_path.glob("*.snapshot.*"))
        == snapshots
    )


def test_append_avoids_listing_history_and_read_scans_few_directories(
    spark, numbers, monkeypatch
):
    monkeypatch.setattr(versioned, "INCREMENTS_PER_CHECK", 2)
    monkeypatch.delattr(files, "matching_paths")
    for n in range(11):
        numbers.append(spark.range(n, n + 1, numPartitions=1), f"step-{n}")
    assert ids(numbers.read()) == ids(numbers.increments()) == list(range(11))
    assert len({Path(path).parent for path in numbers.read().inputFiles()}) == 3


def test_latest_version_is_found_with_few_probes(spark, tmp_path):
    def get_version_path(version: int) -> str:
        probed.append(version)
        return f"{tmp_path}/{version}"

    for n_files in (0, 1, 2, 3, 4, 1000):
        for version in range(1, n_files + 1):
            (tmp_path / str(version)).touch()
        probed = []
        assert (
            files.count_sequential_files(spark, get_version_path) == n_files
            and len(probed) < 25
        )


@pytest.mark.parametrize("step", [1, 10**15])
def test_merge_reads_and_rewrites_only_affected_key_ranges(
    spark, tmp_path, monkeypatch, step
):
    def make_df(start: int, end: int, value: str):
        return spark.range(start, end).selectExpr(
            f"id * {step} AS id", f"'{value}' AS value"
        )

    def merge(stored_df, changes_df):
        n_merged.append(stored_df.count())
        return sparse_upsert(stored_df, changes_df, "id", ["value"])

    monkeypatch.setattr(ranged, "ROWS_PER_PART", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    n_merged = []
    initial_df = make_df(-500, 500, "old")
    table = RangePartitionedTable(
        spark, f"{tmp_path}/a [table]", initial_df.schema, merge=merge, key="id"
    )
    assert table.replace(initial_df) == 1000
    files_before = set(table.read().inputFiles())
    written_df = table.apply(make_df(-470, -460, "new").union(make_df(490, 800, "new")))
    files_after = set(table.read().inputFiles())

    assert (
        n_merged[0] < 230
        and len(files_before - files_after) == 2
        and len(files_after - files_before) > 3
    )
    action_counts = dict(written_df.groupBy("load_action").count().collect())
    assert (action_counts["matched"], action_counts["inserted"], table.count()) == (
        20,
        300,
        1300,
    )
    assert ids(table.read()) == [n * step for n in range(-500, 800)]

    # Only the two replaced partitions are eligible for deletion by a retention job.
    assert table.superseded(n_versions_kept=2) == []
    superseded = {Path(directory).name for directory in table.superseded()}
    assert superseded == {Path(path).parent.name for path in files_before - files_after}

    table.append(make_df(0, 5, "newer"))
    assert table.read().where("value = 'newer'").count() == 5 and n_merged[-1] < 230


def test_initial_rows_use_copy_on_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranged, "ROWS_PER_PART", 100)
    initial_df = spark.range(1000)
    table = RangePartitionedTable(
        spark,
        str(tmp_path),
        initial_df.schema,
        initial_df,
        type(initial_df).union,
        key="id",
    )
    table.apply(spark.range(1000, 1010))
    assert ids(table.read()) == list(range(1010))
    assert spark.read.parquet(f"{tmp_path}/*.snapshot.*").count() < 130
    with pytest.raises(MissingInputError, match="adopted"):
        RangePartitionedTable(spark, str(tmp_path), initial_df.schema, key="id").read()


def test_staged_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        '"',
        '""',
        '\\"',
        "\\",
        "a,b",
        "#x",
        "\ufeffx",
        "x\0y",
        "📦",
        "\t",
        "",
        "NA",
        None,
    ]
    df = spark.createDataFrame(
        [(i, text, text) for i, text in enumerate(texts)], "id LONG, a STRING, b STRING"
    )
    staged.write_staged(spark.range(99), str(tmp_path), "orders")
    staged.write_staged(df, str(tmp_path), "orders")

    for part_file in tmp_path.glob("orders/*.csv"):
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbfid,a,b\n")
    verbatim_df = staged.read_staged_verbatim(spark, str(tmp_path), "orders", df.schema)
    assert sorted(verbatim_df.collect()) == sorted(df.collect())
    loaded_df = staged.read_staged(spark, str(tmp_path), "orders", df.schema)
    loaded_texts = [row.b for row in sorted(loaded_df.select("id", "b").collect())]
    assert loaded_texts == [*texts[:-3], None, None, None]


def test_read_staged_rejects_incomplete_writes_and_header_mismatches(spark, tmp_path):
    schema = spark.range(0).schema
    with pytest.raises(PySparkException, match="made-up failure"):
        staged.write_staged(inject_failure(spark.range(3)), str(tmp_path), "orders")
    with pytest.raises(MissingInputError, match="preprocess first"):
        staged.read_staged(spark, str(tmp_path), "orders", schema)
    staged.write_staged(spark.range(3).toDF("other"), str(tmp_path), "orders")
    with pytest.raises(Exception, match="CSV header does not conform"):
        staged.read_staged(spark, str(tmp_path), "orders", schema).collect()


def test_read_batch_rejects_partially_written_batch(spark, tmp_path, monkeypatch):
    def fail_on_orders_write(df, staging_dir, table, **options):
        if table == staged.ORDERS:
            raise InterruptedError
        original_write(df, staging_dir, table, **options)

    staged.write_batch(spark.range(1), spark.range(1), str(tmp_path))
    staged.read_batch(spark, str(tmp_path))
    original_write = staged.write_staged
    monkeypatch.setattr(staged, "write_staged", fail_on_orders_write)
    with pytest.raises(InterruptedError):
        staged.write_batch(spark.range(2), spark.range(2), str(tmp_path))
    with pytest.raises(MissingInputError):
        staged.read_batch(spark, str(tmp_path))


def test_staging_does_not_overwrite_unmanaged_files(spark, tmp_path):
    unmanaged_file = tmp_path / "orders" / "ledger.csv"
    unmanaged_file.parent.mkdir()
    unmanaged_file.touch()
    with pytest.raises(FileExistsError, match="ledger.csv"):
        staged.write_staged(spark.range(1), str(tmp_path), "orders")
    assert unmanaged_file.exists()


def test_scratch_tables_are_deleted_when_their_scope_exits(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped = get_table_dir(workspace.scratch_table(spark.range(1)))
    with workspace.scratch_scope():
        outer = get_table_dir(workspace.scratch_table(spark.range(1)))
        with workspace.scratch_scope():
            inner = get_table_dir(workspace.scratch_table(spark.range(1)))
        assert (unscoped.exists(), outer.exists(), inner.exists()) == (
            True,
            True,
            False,
        )
    assert (unscoped.exists(), outer.exists()) == (True, False)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tuning_respects_user_settings_and_restores_config(spark):
    session = spark.newSession()
    user_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(user_key, 5)
    with tuned(session, {user_key: 1, unset_key: 8000}):
        assert (session.conf.get(user_key), session.conf.get(unset_key)) == (
            "5",
            "8000",
        )
    assert (session.conf.get(user_key), session.conf.get(unset_key, None)) == (
        "5",
        None,
    )
