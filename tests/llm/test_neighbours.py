import math

import numpy as np
import pyarrow as pa
import pytest

from lanewatch.llm import neighbours, queries
from lanewatch.llm.multiprobe import HashTables, generate_perturbations
from lanewatch.llm.neighbours import nearest_neighbours
from tests.llm import corpus


def create_vectors_df(spark, rows):
    return corpus.create_df(
        spark, rows, [("vec_id", "int64"), ("embedding", pa.list_(pa.float32()))]
    )


def recall_against_brute_force(neighbours_df, matrix, query_ids, k):
    """Return recall@k, asserting that each query has k correctly ranked rows with exact scores."""
    neighbours_df = neighbours_df.toPandas().sort_values(["query_id", "rank"])
    n_hits = 0
    assert neighbours_df.query_id.unique().tolist() == list(query_ids)
    for query_id, rows in neighbours_df.groupby("query_id"):
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert rows["rank"].tolist() == list(range(1, k + 1))
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        assert rows.equals(
            rows.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        n_hits += len(set(rows.vec_id) & set(np.argsort(-scores, kind="stable")[:k]))
    return n_hits / (k * len(query_ids))


def test_generates_all_valid_perturbations_with_nearest_boundaries_first():
    perturbations = generate_perturbations(3, 1000)
    assert len({tuple(row) for row in perturbations}) == len(perturbations) == 3**3
    assert not (perturbations & perturbations[:, ::-1]).any()
    assert [np.flatnonzero(row).tolist() for row in perturbations[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]


def test_probes_have_decreasing_hit_rates_and_few_false_positives():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((4000, 16))
    nearby_points = points + rng.normal(0, 0.1, points.shape)
    tables = HashTables.draw(16, 1, 8, width=3.0, n_probes=40, seed=0)
    hit_rates = (
        tables.probes(points) == tables.buckets(nearby_points)[..., None]
    ).mean(axis=(0, 1))
    assert hit_rates[0] > hit_rates[1] > hit_rates[2:10].mean() > hit_rates[10:].mean()
    assert hit_rates.sum() > 2 * hit_rates[0]
    unrelated_buckets = tables.buckets(nearby_points[::-1])[..., None]
    assert (tables.probes(points) == unrelated_buckets).any(axis=2).mean() < 0.01


def test_recall_across_blocks_of_clustered_vectors_with_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROW_BLOCK_VALUES", 16 * 500)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_VALUES", 16 * 150)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 16))[np.arange(3000) % 29] + rng.normal(
        0, 0.3, (3000, 16)
    )
    matrix = (matrix * rng.lognormal(0, 0.5, (3000, 1))).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 7 = 0"), k=10
    )
    assert (
        recall_against_brute_force(neighbours_df, matrix, range(0, 3000, 7), 10) >= 0.9
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (4, [-1]),
        (5, [2.0**126, 0, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    )
    vectors_df = corpus.with_conflicting_columns(vectors_df)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    expected = [(1, 1, 5, 2.0**126), (1, 2, 2, 2.0), (1, 3, 3, 2.0), (1, 4, 4, -1.0)]
    assert sorted(map(tuple, neighbours_df.collect())) == expected


@pytest.mark.parametrize("n_rows, n_queries", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, n_rows, n_queries):
    input_dfs = (
        create_vectors_df(spark, [(1, [1.0])] * n) for n in (n_rows, n_queries)
    )
    assert nearest_neighbours(*input_dfs).collect() == []


def test_query_meets_recall_target(spark, medium_dir):
    matrix = np.stack(
        corpus.read(medium_dir, "embeddings").sort_values("vec_id").embedding
    )
    neighbours_df = queries.embedding_neighbours(spark, medium_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall_against_brute_force(neighbours_df, matrix, range(0, len(matrix), 20), 20)
        >= 0.9
    )
