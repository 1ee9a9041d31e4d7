"""Tests for the physical plan properties that scalability depends on."""

import re

from lanewatch.operators.keyed import first_per_key, sparse_upsert
from lanewatch.plans import detection, loading, preprocessing, reporting
from lanewatch.schemas import DELIVERY_STATE_COLUMNS, FEATURES
from lanewatch.sources.tables import read_table
from lanewatch.workspace import scratch_table


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def parse_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_prunes_columns_and_does_not_shuffle(spark, small_dir, capsys):
    plan = get_physical_plan(
        detection.score_with_saved_forest(spark, small_dir), capsys
    )
    assert "Exchange" not in plan
    assert parse_plan_operators(plan).count("ArrowEvalPython") == 1
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == ["order_id", *FEATURES]


def test_cleaning_pushes_down_filters_and_avoids_python_udfs(spark, small_dir, capsys):
    plan = get_physical_plan(preprocessing.clean_order_lines(spark, small_dir), capsys)
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_date)" in plan


def test_supplier_join_uses_broadcast_without_shuffle(spark, small_dir, capsys):
    operators = parse_plan_operators(
        get_physical_plan(
            preprocessing.attach_stored_suppliers(spark, small_dir), capsys
        )
    )
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


def test_foreign_key_check_does_not_broadcast_order_ids(
    spark, awkward_dir, capsys, either_size
):
    plan = get_physical_plan(loading.check_foreign_keys(spark, awkward_dir), capsys)
    assert re.findall(r"(\w+Join)\nLeft keys \[\d\]: \[order_id#", plan) == [
        "SortMergeJoin"
    ]


def test_first_per_key_partially_aggregates_before_shuffle(spark, small_dir, capsys):
    plan = get_physical_plan(
        first_per_key(
            read_table(spark, small_dir, "order_lines"), ["order_id"], ["line_id"]
        ),
        capsys,
    )
    assert "partial_min_by" in plan
    assert parse_plan_operators(plan).count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    operators = parse_plan_operators(
        get_physical_plan(
            reporting.worst_anomalies_per_supplier(spark, small_dir), capsys
        )
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_sparse_upsert_does_not_shuffle_unchanged_orders(spark, medium_dir, capsys):
    orders_df = read_table(spark, medium_dir, "stored_orders")
    merged_df = sparse_upsert(
        orders_df, scratch_table(orders_df.limit(3)), "order_id", DELIVERY_STATE_COLUMNS
    )
    plan = get_physical_plan(merged_df, capsys)
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan
