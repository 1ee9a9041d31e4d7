"""Test that rewriting the orders table shuffles each row once and matches the baseline merge."""

import math
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewatch.operators import joins, keyed
from lanewatch.operators.conforming import build_supplier_lookup
from lanewatch.operators.frames import derive, project
from lanewatch.sources import ranged
from lanewatch.sources.store import Store
from lanewatch.sources.tables import stream_table
from lanewatch.sources.versioned import SNAPSHOT, VersionedTable
from lanewatch.streaming.orders import start_order_upsert_stream
from lanewatch.workspace import scratch_table
from tests.tables import create_arrow_table, make_staged_order, create_df

HOT_ORDER, N_HOT_ROWS = 42, 300

parametrize_layouts = pytest.mark.parametrize(
    "rows_per_part", [100, 10_000], ids=["parts", "one_part"]
)
parametrize_inputs = pytest.mark.parametrize(
    ("stored_ids", "changed_ids"),
    [
        pytest.param(
            [*range(300), 5, 6, 6, None, None],
            [*range(0, 450, 3), None, None],
            id="odd",
        ),
        pytest.param(
            range(300), [HOT_ORDER, 999] * N_HOT_ROWS + [*range(400)], id="hot"
        ),
        pytest.param(range(300), [], id="no_changes"),
        pytest.param([], [*range(300), 7], id="first_load"),
    ],
)


@pytest.fixture
def snapshot_plans(monkeypatch, capsys, rows_per_part):
    """Capture each snapshot write's plan, lowering limits so small inputs use multiple tasks."""

    def explain_and_write(self, df, label, *args):
        if label == SNAPSHOT:
            df.explain()
            plans.append(capsys.readouterr().out)
        return original_write(self, df, label, *args)

    plans, original_write = [], VersionedTable._write
    monkeypatch.setattr(VersionedTable, "_write", explain_and_write)
    monkeypatch.setattr(ranged, "ROWS_PER_PART", rows_per_part)
    monkeypatch.setattr(ranged, "MAX_ROWS_PER_TASK", 70)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    return plans


def orders(spark, order_ids):
    """Build a DataFrame of distinct synthetic order rows, leaving most columns null."""
    rows = [
        {
            "order_id": order_id,
            "quantity": n,
            "delivery_status": f"state {n}" if n % 3 else None,
        }
        for n, order_id in enumerate(order_ids)
    ]
    return scratch_table(create_df(spark, "stored_orders", rows).coalesce(1))


def create_changes_df(spark, order_ids):
    return derive(
        orders(spark, order_ids), batch_id="nullif(quantity % 4, 0)", row_id="quantity"
    )


def start_order_stream(spark, data_dir: Path, stored_ids, changed_ids):
    """Start an upsert stream over synthetic staged rows that arrive out of order."""
    rows = [
        make_staged_order(
            n, order_id, n % 4 or None, quantity=str(n), delay_days=str(n)
        )
        | ({} if n % 3 else {"delivery_status": None})
        for n, order_id in enumerate(changed_ids)
    ]
    pq.write_table(
        create_arrow_table("staged_orders", rows), data_dir / "staged_orders.parquet"
    )
    return start_order_upsert_stream(
        stream_table(spark, str(data_dir), "staged_orders"),
        orders(spark, stored_ids),
        build_supplier_lookup(
            create_df(spark, "stored_suppliers", [{"supplier_id": 1}])
        ),
        str(data_dir / "output"),
    )


def collect_row_counts(df) -> Counter:
    return Counter(df.collect())


def get_writer_task_ids(df) -> list[str]:
    """Return the ID of the task that wrote each of the DataFrame's input files."""
    return [Path(path).name.split("-")[1] for path in df.inputFiles()]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@parametrize_layouts
def test_compaction_does_not_shuffle_between_merge_and_write(
    spark, tmp_path, snapshot_plans
):
    store = Store(spark, str(tmp_path), orders=orders(spark, range(300)))
    store.append_orders(create_changes_df(spark, range(0, 450, 3)))
    store.orders.compact()

    [plan] = snapshot_plans
    after_join, _, before_join = plan.partition("SortMergeJoin")
    assert (count_shuffles(after_join), count_shuffles(before_join)) == (0, 2)
    assert "Broadcast" not in plan
    task_ids = get_writer_task_ids(store.orders.read())
    assert len(set(task_ids)) == len(task_ids) >= 450 / ranged.MAX_ROWS_PER_TASK
    assert store.orders.count() == store.orders.read().count() == 350


@parametrize_layouts
@parametrize_inputs
def test_rewrite_matches_baseline_merge(
    spark, tmp_path, snapshot_plans, stored_ids, changed_ids
):
    stored_df = derive(orders(spark, stored_ids), order_id="int(order_id)")
    changes_df = create_changes_df(spark, changed_ids)
    store, baseline = (
        Store(spark, f"{tmp_path}/{name}", orders=stored_df) for name in ("a", "b")
    )
    baseline.orders = replace(baseline.orders, change_order=())
    assert collect_row_counts(store.upsert_orders(changes_df)) == collect_row_counts(
        baseline.upsert_orders(changes_df)
    )
    assert store.orders.count() == baseline.orders.count()


@parametrize_layouts
def test_hot_key_is_pre_aggregated_before_merge(spark, tmp_path, snapshot_plans):
    def count_and_merge(stored_df, changes_df, tasks):
        change_counts.update(
            row.order_id for row in project(changes_df, "order_id").collect()
        )
        return original_merge(stored_df, changes_df, tasks)

    store = Store(spark, str(tmp_path), orders=orders(spark, range(300)))
    change_counts = Counter()
    original_merge = store.orders.merge
    store.orders = replace(store.orders, merge=count_and_merge)
    store.upsert_orders(
        create_changes_df(spark, [HOT_ORDER] * N_HOT_ROWS + [*range(400)])
    )
    assert change_counts[HOT_ORDER] == 2 and len(change_counts) == 400


@pytest.mark.parametrize("rows_per_part", [100_000])
def test_sparse_upsert_to_one_partition_does_not_shuffle_unchanged_rows(
    spark, tmp_path, snapshot_plans
):
    store = Store(spark, str(tmp_path), orders=orders(spark, range(20_000)))
    store.upsert_orders(create_changes_df(spark, [7]))
    [plan] = snapshot_plans
    assert "LeftAnti" in plan and count_shuffles(plan.partition("LeftAnti")[2]) == 0


@pytest.mark.parametrize("rows_per_part", [100])
def test_sparse_upsert_across_partitions_writes_one_partition_per_task(
    spark, tmp_path, monkeypatch, snapshot_plans
):
    monkeypatch.setattr(keyed, "MAX_SPARSE_SHARE", math.inf)
    store = Store(spark, str(tmp_path), orders=orders(spark, range(300)))
    written_df = store.upsert_orders(create_changes_df(spark, [7, 150, 290, 500]))
    action_counts = Counter(row.load_action for row in written_df.collect())
    assert action_counts == {"untouched": 297, "matched": 3, "inserted": 1}
    task_ids = get_writer_task_ids(store.orders.read())
    assert len(set(task_ids)) == len(task_ids)


@parametrize_layouts
def test_streaming_upsert_merges_and_writes_with_one_shuffle(
    spark, tmp_path, snapshot_plans
):
    written_df = start_order_stream(
        spark, tmp_path, range(300), range(0, 450, 3)
    ).catch_up()
    [plan] = snapshot_plans
    assert count_shuffles(plan) == 1 and "Broadcast" not in plan
    assert "Sort" not in plan.partition("Exchange")[2]
    task_ids = get_writer_task_ids(written_df)
    assert len(set(task_ids)) == len(task_ids) and written_df.count() == 350


@parametrize_layouts
@parametrize_inputs
def test_streaming_rewrite_matches_merge_on_read(
    spark, tmp_path, snapshot_plans, stored_ids, changed_ids
):
    job = start_order_stream(spark, tmp_path, stored_ids, changed_ids)
    merge_on_read_counts = collect_row_counts(replace(job, finish=None).catch_up())
    job.finish()
    assert collect_row_counts(job.read()) == merge_on_read_counts


@pytest.mark.parametrize("rows_per_part", [100])
def test_sparse_streaming_upsert_writes_one_partition_per_task(
    spark, tmp_path, monkeypatch, snapshot_plans
):
    monkeypatch.setattr(keyed, "MAX_SPARSE_SHARE", math.inf)
    written_df = start_order_stream(
        spark, tmp_path, range(300), [7, 150, 290, 500]
    ).catch_up()
    assert sorted(row.order_id for row in written_df.collect()) == [*range(300), 500]
    task_ids = get_writer_task_ids(written_df)
    assert len(set(task_ids)) == len(task_ids)
