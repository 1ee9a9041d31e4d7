"""Test reports against manually calculated results."""

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from lanewatch.functions.chances import binomial_tail
from lanewatch.plans.loading import rejected_staged_orders
from lanewatch.reports.delivery import disruptions
from lanewatch.reports.extract import find_duplicate_files, find_duplicate_lines
from tests.tables import (
    FIXED_TIMESTAMP,
    NAN,
    make_staged_order,
    create_df,
    write_data_dir,
)

MONDAY = dt.date(2023, 1, 2)


def create_weekly_orders_df(spark, weekly_late_flags: dict[int, list[list[bool]]]):
    """Build a stored_orders DataFrame from per-order late flags grouped by supplier and week."""
    rows = [
        {
            "supplier_id": supplier_id,
            "order_date": MONDAY + dt.timedelta(7 * week + order_index % 7),
            "delay_days": Decimal(is_late),
        }
        for supplier_id, weeks in weekly_late_flags.items()
        for week, late_flags in enumerate(weeks)
        for order_index, is_late in enumerate(late_flags)
    ]
    return create_df(spark, "stored_orders", rows)


def test_binomial_tail_matches_exact_probability(spark):
    cases = [
        (1, 1, 0.05),
        (20, 0, 0.5),
        (30, 25, 0.2),
        (400, 400, 0.99),
        (2000, 1130, 0.5),
    ]
    df = spark.createDataFrame(cases, "n LONG, k LONG, p DOUBLE")
    for n, k, p, tail in df.selectExpr("*", binomial_tail("n", "k", "p")).collect():
        p = Fraction(str(p))
        exact = sum(
            math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k, n + 1)
        )
        assert tail == pytest.approx(float(exact), rel=1e-9, abs=0)


def test_detects_only_injected_disruption(spark):
    rng = random.Random(0)
    baseline = [True] + [False] * 9
    disrupted = [True] * 8 + [False] * 2
    weekly_late_flags = {
        1: [baseline] * 10 + [disrupted] * 3 + [baseline] * 17,
        2: [[False]] * 19 + [[True]],
        **{
            noisy_supplier_id: [
                [rng.random() < 0.3 for _ in range(12)] for _ in range(50)
            ]
            for noisy_supplier_id in range(10, 30)
        },
    }
    [disruption] = disruptions(
        create_weekly_orders_df(spark, weekly_late_flags)
    ).collect()
    assert disruption[:6] == (
        1,
        dt.date(2023, 3, 13),
        dt.date(2023, 4, 2),
        30,
        24,
        80.0,
    )
    assert disruption.usual_late_pct == pytest.approx(17) and disruption.p_value < 1e-12


def test_duplicate_lines_match_on_all_values_including_null_and_nan(spark):
    line = {"order_id": 5, "market": "EU", "quantity": NAN}
    resent_at = FIXED_TIMESTAMP + dt.timedelta(3)
    lines = [
        line | {"line_id": 9, "received_at": FIXED_TIMESTAMP},
        line | {"line_id": 4, "received_at": resent_at},
        line | {"line_id": 7, "received_at": resent_at},
        line | {"line_id": 1, "received_at": FIXED_TIMESTAMP, "customer_segment": ""},
    ]
    duplicates = find_duplicate_lines(create_df(spark, "order_lines", lines)).collect()
    assert list(map(tuple, duplicates)) == [
        (4, 5, "EU", None, None, 2, FIXED_TIMESTAMP, resent_at)
    ]


def test_duplicate_files_match_on_content_not_name(spark):
    files = [
        (3, "a", b"x\n"),
        (1, "b", b"x\n"),
        (2, "b", b"x\r\n"),
        (4, "c", b""),
        (5, "c", b""),
    ]
    rows = [dict(zip(["file_id", "file_name", "content"], file)) for file in files]
    duplicates = find_duplicate_files(create_df(spark, "order_files", rows)).collect()
    assert list(map(tuple, duplicates)) == [(3, "a", 2, 1)]


def test_rejected_row_is_listed_once_with_first_validation_error(
    spark, small_dir, tmp_path
):
    rows_by_table = {
        "stored_suppliers": [{"supplier_id": 1}],
        "staged_suppliers": [{"row_id": 1, "batch_id": 9, "supplier_id": 2}],
        "staged_orders": [
            make_staged_order(1, 10, quantity="junk"),
            make_staged_order(2, 20, supplier_id=2),
            *[make_staged_order(3, 30, ship_date_str="2023-02-29", supplier_id=3)] * 2,
            make_staged_order(4, 40, order_month="100"),
            make_staged_order(5, 50, supplier_id=None),
            make_staged_order(6, 60, batch_id=2, supplier_id=3),
        ],
    }
    rejected_df = rejected_staged_orders(
        spark, write_data_dir(tmp_path, rows_by_table, small_dir)
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (3, 1, 30, "bad_date"),
        (4, 1, 40, "number_out_of_range"),
        (5, 1, 50, "missing_supplier"),
        (6, 2, 60, "unknown_supplier"),
    ]
