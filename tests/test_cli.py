import logging

import pytest

from lanewatch import cli
from lanewatch.jobs.stages import get_store
from tests.comparing import assert_same_table
from tests.tables import read_rows


@pytest.fixture(scope="module")
def export_dirs(medium_dir, tmp_path_factory):
    """Split the sample exports into two batches, each in its own directory."""
    batch_dirs = [tmp_path_factory.mktemp("exports") for _ in range(2)]
    for file in read_rows(medium_dir, "order_files"):
        (batch_dirs[file["file_id"] % 2] / f"{file['file_id']}.csv").write_bytes(
            file["content"]
        )
    return [str(batch_dir) for batch_dir in batch_dirs]


@pytest.fixture(scope="module")
def work_dir(spark, export_dirs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("work"))
    assert (
        cli.main(["--run-time", "2027-02-03 04:05", "run", export_dirs[0], path], spark)
        == 0
    )
    return path


def test_run_populates_all_three_tables(spark, work_dir):
    store = get_store(spark, work_dir)
    counts = dict(store.row_counts().collect())
    assert counts["anomaly_results"] == pytest.approx(counts["orders"] / 20, abs=1)
    assert str(store.suppliers.read().first().created_at) == "2027-02-03 04:05:00"


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_runs_on_the_store(spark, work_dir, capsys, name):
    assert cli.main(["report", work_dir, name], spark) == 0
    assert capsys.readouterr().out.startswith("+--")


def test_staged_files_load_as_plain_csv(spark, work_dir, tmp_path, capsys):
    staged_paths = [f"{work_dir}/staged/{name}" for name in ("suppliers", "orders")]
    for _ in range(2):
        command = [
            "--run-time",
            "2027-02-03 04:05",
            "load-csv",
            *staged_paths,
            str(tmp_path),
        ]
        assert cli.main(command, spark) == 0
    for name in ("suppliers", "orders"):
        stores = (get_store(spark, str(path)) for path in (tmp_path, work_dir))
        assert_same_table(*(store.tables[name].read() for store in stores))
    assert cli.main(["superseded", str(tmp_path)], spark) == 0
    superseded_tables = [
        path.split("/")[-2] for path in capsys.readouterr().out.split()
    ]
    assert superseded_tables == ["suppliers", "orders"]


def test_individual_stages_then_incremental_merge(spark, export_dirs, tmp_path, caplog):
    work_path = str(tmp_path)
    store = get_store(spark, str(tmp_path))
    assert cli.main(["preprocess", export_dirs[0], work_path], spark) == 0
    assert cli.main(["load", work_path], spark) == 0
    initial_lanes_df = store.suppliers.read().select(
        "supplier_id", "market", "order_region", "shipping_mode"
    )
    n_initial_orders = store.orders.read().count()

    assert cli.main(["--append", "merge", export_dirs[1], work_path], spark) == 0
    assert cli.main(["refresh", work_path], spark) == 0
    with caplog.at_level(logging.INFO):
        assert (
            cli.main(
                ["detect", work_path, "--trees", "20", "--contamination", "0.1"], spark
            )
            == 0
        )
    assert initial_lanes_df.exceptAll(
        store.suppliers.read().select(initial_lanes_df.columns)
    ).isEmpty()
    assert store.orders.read().count() > n_initial_orders
    assert "(10.0%)" in caplog.text


def test_detect_runs_on_files_ingested_by_watch(spark, export_dirs, tmp_path):
    assert cli.main(["watch", export_dirs[0], str(tmp_path)], spark) == 0
    assert cli.main(["detect", str(tmp_path), "--trees", "20"], spark) == 0
    assert get_store(spark, str(tmp_path)).anomaly_results.read().count() > 0


def test_named_query_writes_to_specified_paths(spark, small_dir, tmp_path):
    options = ["--output-dir", f"{tmp_path}/store", "--save", f"{tmp_path}/result"]
    assert cli.main(["query", small_dir, "load_staged_suppliers", *options], spark) == 0
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result/*"),
        get_store(spark, str(tmp_path)).suppliers.read(),
    )


@pytest.mark.parametrize("command", ["load", "detect", "refresh"])
def test_missing_input_logs_message_and_returns_exit_code_1(
    spark, tmp_path, caplog, command
):
    assert cli.main([command, str(tmp_path)], spark) == 1
    assert "first" in caplog.text
