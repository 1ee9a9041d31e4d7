import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from lanewatch.forest import detectors
from lanewatch.forest.features import standardize
from lanewatch.forest.trees import Forest, Nodes, grow_trees
from lanewatch.plans import detection, preprocessing_sql
from lanewatch.schemas import SUPPLIER_METRICS
from lanewatch.sources.tables import read_table
from tests.brute_force import (
    average_path_length,
    compute_forest_scores,
    matrix,
    percentile,
    get_risk_tier,
)
from tests.comparing import assert_same_table, run_duckdb_query
from tests.tables import read_rows, collect_rows, create_df


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def orders(data_dir):
    return sorted(
        read_rows(data_dir, "stored_orders"), key=lambda order: order["order_id"]
    )


def column_to_array(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows])


def assert_scores_match_reference(scores: np.ndarray, expected: np.ndarray) -> None:
    abs_errors = np.abs(scores - expected)
    assert abs_errors.mean() <= 0.02
    assert abs_errors.max() <= 0.12


def assert_lowest_are_flagged(rows: list[dict]) -> None:
    scores = column_to_array(rows, "raw_score")
    assert np.array_equal(
        column_to_array(rows, "is_anomaly"), scores < percentile(scores, 5)
    )


def test_bitset_scoring_matches_tree_traversal():
    rng = np.random.default_rng(0)
    nodes, _ = grow_trees(rng.random((30, 1000, 3)), rng)
    node_lookup = {
        (tree_id, node_no): fields for tree_id, node_no, *fields in zip(*nodes)
    }
    boundary_points = np.repeat(nodes.threshold[:60, None], 3, axis=1)
    points = np.vstack(
        [rng.random((100, 3)), boundary_points, [[-np.inf, np.inf, 0.5]]]
    )

    def compute_path_length(tree_id: int, point: np.ndarray, node_no: int = 1) -> float:
        depth, feature, threshold, n_rows = node_lookup[tree_id, node_no]
        if feature < 0:
            return depth + average_path_length(n_rows)
        return compute_path_length(
            tree_id, point, 2 * node_no + (point[feature] > threshold)
        )

    shuffled_nodes = Nodes(*nodes).take(rng.permutation(len(nodes.tree_id)))
    expected = [
        np.mean([compute_path_length(tree_id, point) for tree_id in range(30)])
        for point in points
    ]
    assert Forest(shuffled_nodes).mean_paths(points) == pytest.approx(
        expected, rel=1e-13
    )


def test_fitted_forest_satisfies_isolation_tree_invariants(spark, data_dir, orders):
    features_by_id = dict(zip(column_to_array(orders, "order_id"), matrix(orders)))
    nodes = {
        (row["tree_id"], row["node_no"]): row
        for row in collect_rows(detection.fit_isolation_forest(spark, data_dir))
    }
    splits = []

    def validate_and_collect_ids(tree_id: int, node_no: int) -> list[int]:
        node = nodes.pop((tree_id, node_no))
        assert node["node_depth"] == node_no.bit_length() - 1
        if node["feature_no"] == -1:
            ids = node["order_ids"]
            assert ids == sorted(ids) and node["threshold"] == 0
            assert (
                node["node_depth"] == 8
                or len({tuple(features_by_id[i]) for i in ids}) == 1
            )
        else:
            left_ids = validate_and_collect_ids(tree_id, 2 * node_no)
            right_ids = validate_and_collect_ids(tree_id, 2 * node_no + 1)
            left_values, right_values = (
                [features_by_id[i][node["feature_no"]] for i in child_ids]
                for child_ids in (left_ids, right_ids)
            )
            assert max(left_values) <= node["threshold"] < min(right_values)
            assert node["node_depth"] < 8 and node["order_ids"] == []
            splits.append(
                (
                    node_no,
                    node["feature_no"],
                    (node["threshold"] - min(left_values))
                    / (max(right_values) - min(left_values)),
                )
            )
            ids = left_ids + right_ids
        assert node["n_rows"] == len(ids)
        return ids

    samples = [validate_and_collect_ids(tree_id, 1) for tree_id in range(1, 201)]
    assert not nodes
    assert all(len(set(sample)) == 256 for sample in samples)
    n_sampled = len({order_id for sample in samples for order_id in sample})
    assert n_sampled == pytest.approx(
        len(orders) * (1 - (1 - 256 / len(orders)) ** 200), rel=0.01
    )
    assert np.mean(samples) == pytest.approx(
        np.mean(list(features_by_id)), abs=0.03 * np.std(list(features_by_id))
    )
    density, _ = np.histogram(
        [normalized_threshold for *_, normalized_threshold in splits],
        4,
        (0, 1),
        density=True,
    )
    assert density == pytest.approx([1] * 4, abs=0.1)
    root_feature_counts = Counter(
        feature for node_no, feature, _ in splits if node_no == 1
    )
    assert all(25 < root_feature_counts[feature] < 75 for feature in range(4))


def test_constant_feature_standardizes_to_zero(spark):
    df = spark.range(1, 50, 1, 7).selectExpr("0.1D AS constant", "id % 2 AS varying")
    scaled = standardize(df, ["constant", "varying"]).toArrow()
    assert set(scaled["z_constant"].to_pylist()) == {0.0}
    assert np.std(scaled["z_varying"]) == pytest.approx(1)


def test_detection_matches_reference_implementation(spark, medium_dir):
    stored_orders = read_rows(medium_dir, "stored_orders")
    reference_scores = compute_forest_scores(
        matrix(stored_orders), matrix(stored_orders)
    )
    expected_by_id = dict(
        zip(
            column_to_array(stored_orders, "order_id"),
            reference_scores - percentile(reference_scores, 5),
        )
    )
    results = collect_rows(detection.detect_anomalies(spark, medium_dir))
    expected_scores = np.array([expected_by_id[row["order_id"]] for row in results])

    assert len(results) == math.ceil((len(stored_orders) - 1) / 20)
    assert np.mean(expected_scores < 0) >= 0.7
    assert (
        np.mean(
            np.abs(
                expected_scores
                - column_to_array(results, "anomaly_score").astype(float)
            )
        )
        <= 0.03
    )
    assert all(
        row["risk_level"] == get_risk_tier(min(float(row["anomaly_score"]), -1e-9))
        for row in results
    )
    max_stored_id = max(
        column_to_array(read_rows(medium_dir, "stored_anomalies"), "result_id")
    )
    assert sorted(column_to_array(results, "result_id")) == list(
        range(max_stored_id + 1, max_stored_id + 1 + len(results))
    )


def test_markets_are_scored_independently(spark, data_dir, orders):
    rows_by_market = defaultdict(list)
    for order, row in zip(
        orders,
        collect_rows(
            detection.detect_anomalies_per_market(spark, data_dir), "order_id"
        ),
        strict=True,
    ):
        assert row["market"] == (
            "Unknown" if order["market"] is None else order["market"]
        )
        rows_by_market[row["market"]].append(order | row)

    expected = [
        compute_forest_scores(matrix(rows), matrix(rows))
        for rows in rows_by_market.values()
    ]
    scores = [column_to_array(rows, "raw_score") for rows in rows_by_market.values()]
    assert_scores_match_reference(np.concatenate(scores), np.concatenate(expected))
    for rows, raw_scores in zip(rows_by_market.values(), scores):
        assert column_to_array(rows, "anomaly_score") == pytest.approx(
            raw_scores - percentile(raw_scores, 5)
        )
        assert all(
            row["risk_level"] == get_risk_tier(row["anomaly_score"]) for row in rows
        )


def test_scores_ignore_other_markets_and_single_order_gets_neutral_score(
    spark, awkward_dir
):
    orders_df = read_table(spark, awkward_dir, "stored_orders")
    single_order_df = create_df(
        spark, "stored_orders", [{"order_id": 10**6, "market": "Lone"}]
    )
    subset_scores_df = detectors.detect_per_market(
        orders_df.where("market = 'North'").union(single_order_df)
    )
    assert_same_table(
        subset_scores_df.where("market = 'North'"),
        detectors.detect_per_market(orders_df).where("market = 'North'"),
    )
    assert tuple(subset_scores_df.where("market = 'Lone'").first())[2:] == (
        -0.5,
        0.0,
        "NORMAL",
    )


def test_line_anomalies(spark, data_dir):
    lines = (
        run_duckdb_query(data_dir, preprocessing_sql.CLEAN_LINES)
        .sort_by("line_id")
        .to_pylist()
    )
    rows = collect_rows(detection.detect_line_anomalies(spark, data_dir), "line_id")
    first_line_ids = {line["order_id"]: line["line_id"] for line in reversed(lines)}

    assert [
        (row["line_id"], row["order_id"], row["is_first_line"]) for row in rows
    ] == [
        (
            line["line_id"],
            line["order_id"],
            first_line_ids[line["order_id"]] == line["line_id"],
        )
        for line in lines
    ]
    assert_scores_match_reference(
        column_to_array(rows, "raw_score"),
        compute_forest_scores(matrix(lines), matrix(lines)),
    )
    assert_lowest_are_flagged(rows)


def test_unusual_supplier_months(spark, data_dir):
    monthly_metrics_sql = """
        SELECT supplier_id, date_trunc('month', order_date)::DATE AS month_start,
               count(*) AS total_orders, avg(coalesce(delay_days, 0)) AS avg_delay_days,
               100 * count(*) FILTER (delay_days > 0) / count(*) AS late_rate,
               avg(coalesce(quantity, 0)) AS avg_quantity
        FROM stored_orders WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    result_df = detection.detect_unusual_supplier_months(spark, data_dir)
    assert_same_table(
        result_df.drop("raw_score", "is_anomaly"),
        run_duckdb_query(data_dir, monthly_metrics_sql),
    )
    rows = collect_rows(result_df, "supplier_id", "month_start")
    features = matrix(rows, SUPPLIER_METRICS)
    assert_scores_match_reference(
        column_to_array(rows, "raw_score"), compute_forest_scores(features, features)
    )
    assert_lowest_are_flagged(rows)


def test_backtest_trains_on_prior_quarters(spark, data_dir, orders):
    orders_by_quarter = defaultdict(list)
    for order in orders:
        if order_date := order["order_date"]:
            orders_by_quarter[
                order_date.replace(month=(order_date.month - 1) // 3 * 3 + 1, day=1)
            ].append(order)
    results = collect_rows(
        detection.backtest_detection_by_quarter(spark, data_dir), "order_id"
    )
    assert results

    train_orders = []
    for quarter_start, quarter_orders in sorted(orders_by_quarter.items()):
        rows = [row for row in results if row["quarter_start"] == quarter_start]
        assert [row["order_id"] for row in rows] == [
            order["order_id"] for order in quarter_orders if len(train_orders) >= 256
        ]
        if rows:
            scores = compute_forest_scores(
                matrix(train_orders), matrix(train_orders + quarter_orders)
            )
            assert_scores_match_reference(
                column_to_array(rows, "raw_score"), scores[len(train_orders) :]
            )
            [(n_train, offset)] = {
                (row["n_train"], row["score_offset"]) for row in rows
            }
            assert n_train == len(train_orders)
            assert offset == pytest.approx(
                percentile(scores[: len(train_orders)], 5), abs=0.04
            )
            assert all(row["is_anomaly"] == (row["raw_score"] < offset) for row in rows)
        train_orders += quarter_orders


def test_seed_stability_counts_flags_across_five_distinct_forests(
    spark, data_dir, orders
):
    rows = collect_rows(detection.forest_seed_stability(spark, data_dir), "order_id")
    scores_per_seed = column_to_array(rows, "raw_scores").T
    expected = compute_forest_scores(matrix(orders), matrix(orders))
    assert len({tuple(scores) for scores in scores_per_seed}) == 5
    for scores in scores_per_seed:
        assert_scores_match_reference(scores, expected)
    assert np.array_equal(
        column_to_array(rows, "times_flagged"),
        sum(scores < percentile(scores, 5) for scores in scores_per_seed),
    )


def test_approx_threshold_is_within_rank_tolerance(spark, data_dir):
    approx_df = detection.approx_flag_orders(spark, data_dir)
    exact_df = detection.score_with_saved_forest(spark, data_dir)
    assert_same_table(
        approx_df.select("order_id", "raw_score"),
        exact_df.select("order_id", "raw_score"),
    )

    rows = collect_rows(approx_df)
    scores, [offset] = column_to_array(rows, "raw_score"), set(
        column_to_array(rows, "score_offset")
    )
    assert np.sum(scores < offset) <= 0.051 * len(rows) + 1
    assert np.sum(scores <= offset) >= 0.049 * len(rows) - 1
    assert [(row["is_anomaly"], row["risk_level"]) for row in rows] == [
        (score < offset, get_risk_tier(score - offset)) for score in scores
    ]
