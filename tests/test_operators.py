import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lanewatch.operators import joins, keyed
from lanewatch.operators.cleaning import compute_medians
from lanewatch.operators.frames import aggregate, derive
from lanewatch.operators.integrity import find_primary_key_violations
from lanewatch.operators.ordered import OrderedGroups, number_rows
from lanewatch.operators.percentiles import (
    compute_order_statistics,
    percentile_ranks,
    compute_percentiles,
    compute_percentiles_by_key,
)
from tests import brute_force
from tests.comparing import assert_same_table
from tests.tables import collect_rows, create_df

_RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "normal": _RNG.normal(size=2001),
    "mostly_one_value": np.where(_RNG.random(2001) < 0.7, 0.25, _RNG.random(2001)),
    "closely_packed": 0.5 + _RNG.integers(0, 500, 2001) * np.spacing(0.5),
    "many_magnitudes": _RNG.choice([-1, 1], 2001) * 10 ** _RNG.uniform(-20, 20, 2001),
    "zeros_of_both_signs": _RNG.choice([-0.0, 0.0, 1.0], 2001),
}


@pytest.fixture
def skewed(spark):
    """Return 300 rows with about a third on key 0, some null keys and many nulls in v."""
    rng = random.Random(5)
    keys = [
        rng.choice([0, 0, 0, None, 1, *rng.sample(range(2, 80), 4)]) for _ in range(300)
    ]
    values = [rng.choice([None, 1, 2]) for _ in keys]
    table = pa.table(
        {"k": keys, "position": rng.sample(range(10**15), len(keys)), "v": values}
    )
    return spark.createDataFrame(table).repartition(4)


@pytest.mark.parametrize("decimals", [None, 4])
def test_percentiles_match_numpy(spark, decimals):
    percents = (0, 5, 33, 50, 100)
    df = spark.createDataFrame(pa.table(DISTRIBUTIONS)).limit(2000).repartition(4)
    stats = compute_order_statistics(
        df,
        list(DISTRIBUTIONS),
        percentile_ranks([pct / 100 for pct in percents]),
        decimals,
    )
    for name, values in DISTRIBUTIONS.items():
        sorted_values = np.sort(values[:2000])
        assert stats[name].n == 2000
        assert stats[name].at_rank == {
            rank: sorted_values[rank] for rank in stats[name].at_rank
        }
        for pct in percents:
            assert stats[name].percentile(pct / 100) == pytest.approx(
                np.percentile(sorted_values, pct), rel=1e-9
            )


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([1.0, 2.0, 3.0, 4.0, None, math.nan], 2.5),
        ([7.0], 7.0),
        ([], None),
        ([None, math.nan], None),
        ([1.7e308, 1.5e308], 1.6e308),
        ([-math.inf, 1e300, math.inf], 1e300),
    ],
)
@pytest.mark.parametrize("decimals", [None, 4])
def test_median_handles_edge_cases(spark, values, median, decimals):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    assert compute_percentiles(df, ["x"], 0.5, decimals) == {"x": pytest.approx(median)}


def test_order_statistics_are_exact_near_rounding_boundaries(spark):
    centres = [-1.5, -1.0, -0.2265, -0.00005, 0.0, 0.00015, 0.05, 0.9999, 1.0, 2.0]
    values = sorted(
        math.nextafter(x, to) for x in centres for to in (-math.inf, x, x, math.inf)
    )
    df = spark.createDataFrame(pa.table({"x": values}))
    stats = compute_order_statistics(
        df, ["x"], [f"{rank}L" for rank in range(len(values))], decimals=4
    )
    assert stats["x"].at_rank == dict(enumerate(values))


def test_low_precision_medians_use_single_scan_despite_nearby_values(spark):
    def count_scanned_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    line = dict.fromkeys(["order_date", "ship_date"], "1/5/2024 9:05")
    line |= {
        "order_id": 1,
        "ship_days_real": 3.0,
        "ship_days_sched": 2.0,
        "quantity": 2.0,
    }
    rows = [
        line | {"discount_rate": 0.05 + offset, "profit_ratio": -0.2265 + offset}
        for offset in (-1e-9, 0, 0, 0, 1e-9, math.nan)
    ]
    rows += [line, line | {"order_id": None, "discount_rate": 0.9}]
    lines_df = create_df(spark, "order_lines", rows)
    n_read = spark.sparkContext.accumulator(0)
    medians = compute_medians(lines_df.mapInArrow(count_scanned_rows, lines_df.schema))
    assert medians == {"quantity": 2.0, "discount_rate": 0.05, "profit_ratio": -0.2265}
    assert n_read.value == len(rows)


def test_percentile_at_integer_rank_is_exact(spark):
    # In floating point, 0.07 * 100 is slightly more than 7.
    assert compute_percentiles(spark.range(101), ["id"], 0.07) == {"id": 7.0}


def test_percentiles_by_group(spark):
    groups = {name: values[:700].tolist() for name, values in DISTRIBUTIONS.items()}
    groups["single"] = [3.0]
    rows = [{"g": name, "x": x} for name, values in groups.items() for x in values]
    df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"g": "no values"}, {"x": 1.0}])
    )
    assert collect_rows(
        compute_percentiles_by_key(df, ["g"], "x", p5=0.05, p90=0.9), "g"
    ) == [
        {
            "g": name,
            "n": len(values),
            "p5": pytest.approx(brute_force.percentile(values, 5), rel=1e-12),
            "p90": pytest.approx(brute_force.percentile(values, 90), rel=1e-12),
        }
        for name, values in sorted(groups.items())
    ]


def test_ordered_groups_match_window_functions(skewed, either_size):
    groups = OrderedGroups.of(skewed, ["k"], ["position"])
    actual = (
        groups.with_previous("before", "position")
        .where("v IS NOT NULL OR position % 2 = 0")
        .with_running_sum("total", "coalesce(v, 0)")
        .with_next("after", "position")
    )
    window = "OVER (PARTITION BY k ORDER BY position)"
    filtered_df = derive(skewed, before=f"lag(position) {window}").where(
        "v IS NOT NULL OR position % 2 = 0"
    )
    expected = derive(
        filtered_df,
        total=f"sum(coalesce(v, 0)) {window}",
        after=f"lead(position) {window}",
    )
    assert_same_table(actual.rows, expected)


def test_large_group_is_split_across_window_partitions(skewed, everything_is_large):
    groups = OrderedGroups.of(skewed, ["k"], ["position"])
    max_rows = max(
        row.n
        for row in aggregate(groups._rows, ["k", "_slice"], n="count(*)").collect()
    )
    assert max_rows < skewed.where("k = 0").count() / 2


def test_number_rows_is_dense_and_in_order(skewed, either_size):
    numbered = collect_rows(
        number_rows(skewed, ["-position"], "number", after=10), "number"
    )
    assert [row["number"] for row in numbered] == list(range(11, 311))
    assert [row["position"] for row in numbered] == sorted(
        (row["position"] for row in numbered), reverse=True
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, either_size, how):
    labels_df = spark.range(0, 60, 2).selectExpr("id AS k", "string(id) AS label")
    assert_same_table(
        joins.lookup_join(skewed, labels_df, ["k"], how),
        skewed.join(labels_df, "k", how),
    )


def test_salted_join_distributes_identical_rows_across_tasks(
    spark, everything_is_large
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    hot_key_df = session.range(0, 800, 1, 16).selectExpr("id DIV 1000 AS k")
    joined_df = joins.salted_join(
        hot_key_df, session.range(3).selectExpr("id AS k", "id AS v"), ["k"]
    )
    with_task_id_df = derive(joined_df, task="spark_partition_id()")
    counts_per_task = aggregate(with_task_id_df, ["task"], n="count(v)").collect()
    assert sum(row.n for row in counts_per_task) == 800
    assert max(row.n for row in counts_per_task) <= 400


def test_lookup_counts_string_length_toward_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert joins.Lookup.of(spark.range(10).selectExpr("id", "'x' AS text")).is_small
    long_text_df = spark.range(10).selectExpr(
        "id", "struct(repeat('x', 2000) AS text) AS nested"
    )
    assert not joins.Lookup.of(long_text_df).is_small


@pytest.mark.parametrize("upsert", [keyed.upsert, keyed.sparse_upsert])
def test_upsert_matches_sequential_updates_and_is_idempotent(
    spark, skewed, either_size, monkeypatch, upsert
):
    monkeypatch.setattr(keyed, "MAX_SPARSE_SHARE", math.inf)
    target_df = spark.range(0, 200, 3).selectExpr(
        "id AS k", "IF(id % 2 = 0, NULL, -1L) AS kept", "9L AS v"
    )
    changes_df = derive(skewed.where("k IS NOT NULL"), kept="position")

    expected = {
        row["k"]: row | {"load_action": "untouched"} for row in collect_rows(target_df)
    }
    for change in collect_rows(changes_df, "position"):
        row = expected.setdefault(
            change["k"],
            {"k": change["k"], "kept": change["kept"], "load_action": "inserted"},
        )
        row.update(
            v=change["v"],
            load_action=row["load_action"].replace("untouched", "matched"),
        )

    merged_df = upsert(target_df, changes_df, "k", ["v"], ["position"])
    assert collect_rows(merged_df, "k") == [expected[key] for key in sorted(expected)]
    replayed_df = upsert(
        merged_df.drop("load_action"), changes_df, "k", ["v"], ["position"]
    )
    assert_same_table(replayed_df.drop("load_action"), merged_df.drop("load_action"))


def test_primary_key_check_finds_null_and_duplicate_order_ids(spark):
    orders = [
        {"order_id": 1},
        {"order_id": 1},
        {"order_id": 1, "market": "x"},
        {"order_id": 2},
        {},
    ]
    table_names = (
        "staged_orders",
        "staged_suppliers",
        "stored_orders",
        "stored_suppliers",
        "stored_anomalies",
    )
    violations_df = find_primary_key_violations(
        *(
            create_df(spark, name, orders if name == "stored_orders" else [])
            for name in table_names
        )
    )
    counts_df = violations_df.select("key_value", "n_rows", "n_distinct_rows").orderBy(
        "key_value"
    )
    assert counts_df.collect() == [(None, 1, 1), (1, 3, 2)]
