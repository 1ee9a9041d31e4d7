import datetime as dt
import logging
import re

import pytest
from lanewatch.jobs.stages import STAGES, run_stages
from lanewatch.operators.conforming import conform_orders, summarize_conversion_losses
from lanewatch.plans import (
    DEFAULT_RUN_TIME,
    detection,
    loading,
    preprocessing,
    preprocessing_sql,
)
from lanewatch.reports.anomalies import enrich_orders_with_tiers
from lanewatch.schemas import (
    LANE_COLUMNS,
    RAW_HEADERS,
    STAGED_ORDER_SCHEMA,
)
from lanewatch.sources import staged
from lanewatch.sources.files import MissingInputError
from lanewatch.sources.store import Store
from lanewatch.sources.tables import read_table
from lanewatch.sources.versioned import VersionedTable
from tests.comparing import assert_same_table, run_duckdb_query
from tests.tables import read_rows, collect_rows, make_staged_order, create_df

FUTURE_TIMESTAMP = dt.datetime(2030, 1, 1)

# Synthetic export. The last field of each record describes the case it covers.
EXPORT_CSV = ",".join([*RAW_HEADERS, "Note"]) + "\n" + """\
1,1/31/2018 22:56,2/3/2018 22:56,3,4,0,early,1,0.04,0.29,Café,E,EU,West,OK,Std,10,R,Latin-1
1,1/31/2018 22:56,2/3/2018 22:56,3,4,0,early,5,0.10,0.10,Belt,E,EU,West,OK,Std,10,R,second line
2,2/1/2018 9:05,2/7/2018 9:05,6,4,1,late,,0.20,-0.80,"A ""B"", C",B,EU,West,OK,Std,11,F,no quantity
3,2/2/2018 0:00,2/4/2018 0:00,2,1,,,2,,0.05,Disc,B,NA,East,OPEN,Air,12,,missing marker
4,not-a-date,2/5/2018 1:00,2,2,0,on time,100,0.00,0.40,Hose,E,EU,West,OK,Std,13,R,bad date
,2/6/2018 1:00,2/8/2018 1:00,2,2,0,on time,999,0.90,0.90,Hose,E,EU,West,OK,Std,14,R,no id
5,12/30/2017 8:00,1/1/2018 8:00,2,2,0,on time,3,0.06,,Lamp,L,APAC,South,OK,Air,15,F,no delay
6,3/1/2018 12:00,3/6/2018 12:00,5,,1,late,4,0.30,0.30,Wing,L,APAC,South,OK,Air,16,F,no schedule
6,3/1/2018 12:00,3/4/2018 12:00,3,2,1,late,2,0.02,0.15,Lamp,L,APAC,South,OK,Air,16,F,survivor
"""


@pytest.fixture
def export_dir(tmp_path):
    path = tmp_path / "exports"
    path.mkdir()
    (path / "2.csv").write_text(EXPORT_CSV, encoding="latin-1")
    return path


def read_staged_rows(spark, staging_dir, table_name, schema, *columns) -> list[tuple]:
    df = staged.read_staged_verbatim(spark, str(staging_dir), table_name, schema)
    return sorted(tuple(row) for row in df.select(*columns or "*").collect())


def snapshot(store: Store) -> dict[str, list]:
    tables = {**store.tables, "rejected_orders": store.rejected_orders}
    return {
        name: collect_rows(table.read(), *table.schema.names)
        for name, table in tables.items()
    }


def test_dropped_lines_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    dropped_df = preprocessing.quarantine_order_lines(spark, awkward_dir, str(tmp_path))
    lines_df = read_table(spark, awkward_dir, "order_lines")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*")
    assert_same_table(
        quarantined_df.select(lines_df.columns),
        lines_df.join(dropped_df, "line_id", "left_semi"),
    )


def test_plain_date_columns_are_parsed_from_first_ten_characters(spark):
    row = make_staged_order(
        1, 1, order_date_str="2024-01-05 09:30:00", ship_date_str="2024-01-08T10"
    )
    column_mapping = {"order_date_str": "order_date", "ship_date_str": "ship_date"}
    staged_df = create_df(spark, "staged_orders", [row])
    conformed = conform_orders(staged_df.withColumnsRenamed(column_mapping)).first()
    assert (conformed.order_date.day, conformed.ship_date.day, conformed.is_valid) == (
        5,
        8,
        True,
    )
    assert not conform_orders(staged_df).first().is_valid


def test_conversion_losses_are_counted_by_column_and_kind(spark):
    quantities = ["2", "2.0", "0", "2.5", "-0.5", None, "nan", "tbd", "inf", "1e30"]
    rows = [
        make_staged_order(i, i, quantity=quantity)
        for i, quantity in enumerate(quantities)
    ]
    lossy_values = {
        "order_status": "s" * 51,
        "ship_date_str": "soon",
        "delay_days": "0.125",
    }
    rows += [make_staged_order(20, 1, market="", **lossy_values)] * 2
    assert sorted(
        map(
            tuple,
            summarize_conversion_losses(
                create_df(spark, "staged_orders", rows)
            ).collect(),
        )
    ) == [
        ("delay_days", "rounded", 1, "0.125"),
        ("order_status", "cut", 1, "s" * 51),
        ("quantity", "gap_as_zero", 2, "nan"),
        ("quantity", "junk_as_zero", 2, "inf"),
        ("quantity", "rounded", 2, "-0.5"),
        ("quantity", "unstorable", 1, "1e30"),
        ("ship_date", "unstorable", 1, "soon"),
    ]


def test_rerun_with_different_partitioning_is_idempotent(spark, awkward_dir, tmp_path):
    snapshots = []
    for n_partitions, run_time in [(4, DEFAULT_RUN_TIME), (3, FUTURE_TIMESTAMP)]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        lines_df = read_table(session, awkward_dir, "order_lines")
        snapshots.append(
            snapshot(run_stages(session, lines_df, str(tmp_path), run_time, STAGES[:2]))
        )
    assert snapshots[0] == snapshots[1] and len(snapshots[0]["rejected_orders"]) > 5


def test_new_lanes_are_inserted_once_and_existing_suppliers_are_unchanged(
    spark, awkward_dir, tmp_path
):
    first_run_rows = collect_rows(
        loading.assign_stable_supplier_ids(spark, awkward_dir, str(tmp_path)), "row_id"
    )
    suppliers = collect_rows(
        Store(spark, str(tmp_path)).suppliers.read(), "supplier_id"
    )
    existing_suppliers = sorted(
        read_rows(awkward_dir, "stored_suppliers"), key=lambda row: row["supplier_id"]
    )
    new_suppliers = suppliers[len(existing_suppliers) :]
    assert suppliers[: len(existing_suppliers)] == existing_suppliers
    assert (
        len({tuple(row[name] for name in LANE_COLUMNS) for row in new_suppliers})
        == len(new_suppliers)
        > 0
    )

    second_run_rows = collect_rows(
        loading.assign_stable_supplier_ids(
            spark, awkward_dir, str(tmp_path), FUTURE_TIMESTAMP
        ),
        "row_id",
    )
    assert [row["stable_supplier_id"] for row in second_run_rows] == [
        row["stable_supplier_id"] for row in first_run_rows
    ]
    assert (
        collect_rows(Store(spark, str(tmp_path)).suppliers.read(), "supplier_id")
        == suppliers
    )


def test_refresh_supplier_metrics_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df, second_run_df = (
        loading.refresh_supplier_metrics(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_table(second_run_df, first_run_df)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_raises_on_missing_input(spark, tmp_path, stage):
    with pytest.raises(MissingInputError):
        run_stages(spark, None, str(tmp_path), FUTURE_TIMESTAMP, [stage])


def test_pipeline_matches_reference_sql_and_each_stage_is_idempotent(
    spark, awkward_dir, tmp_path
):
    result = detection.run_all_stages(spark, awkward_dir, str(tmp_path)).toArrow()
    reference_sql = f"""
        SELECT order_id, supplier_id, round(delay_days::VARCHAR::DECIMAL(30, 9), 2)::DECIMAL(10, 2)
                   AS delay_days,
               trunc(quantity)::BIGINT AS quantity, late_rate::DECIMAL(6, 2) AS late_rate
        FROM ({preprocessing_sql.STAGED_ORDERS})
        JOIN ({preprocessing_sql.SCORECARD}) USING (supplier_id)
        WHERE delay_days < 1e8 AND discount_rate < 1e4 AND coalesce(late_delivery_risk, 0) < 10"""
    assert_same_table(
        result.drop_columns(["anomaly_score", "risk_level"]),
        run_duckdb_query(awkward_dir, reference_sql),
    )
    assert (
        0
        < result.num_rows - result["anomaly_score"].null_count
        <= -(-(result.num_rows - 1) // 20)
    )

    lines_df = read_table(spark, awkward_dir, "order_lines").repartition(5)
    for stage in STAGES:
        store = run_stages(spark, lines_df, str(tmp_path), FUTURE_TIMESTAMP, [stage])
        assert_same_table(
            enrich_orders_with_tiers(
                store.anomaly_results.read(),
                store.orders.read(),
                store.suppliers.read(),
            ),
            result,
        )
