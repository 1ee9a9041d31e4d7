import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanewatch.llm import near_duplicates, queries, queries_sql
from lanewatch.llm.components import connected_components
from lanewatch.llm.minhash import MinHash
from lanewatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lanewatch.operators import joins
from tests.comparing import assert_same_table, run_duckdb_query
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    replace_words,
    generate_text,
    create_df,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, shingle_size):
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        for w in word_lists
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return find_connected_components(range(len(texts)), edges)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        (5, 5),
        (6, None),
    ]
    edges += [(rng.randint(500, 800), rng.randint(500, 800)) for _ in range(140)]
    components_df = connected_components(
        create_df(spark, edges, [("a", "int64"), ("b", "int64")])
    )
    expected = find_connected_components(
        range(1000), (edge for edge in edges if None not in edge)
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (n, c) for n, c in expected.items() if n != c
    ]


@pytest.mark.parametrize("tile_weight", [5, 1000])
def test_clusters_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, tile_weight
):
    monkeypatch.setattr(near_duplicates, "QUICK_TILE_WEIGHT", tile_weight)
    monkeypatch.setattr(near_duplicates, "EXHAUSTIVE_TILE_WEIGHT", tile_weight)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", tile_weight)
    texts = [
        replace_words(generate_text(0, 100), 3 + n % 7, seed=n) for n in range(120)
    ]
    texts += [replace_words(text, 5, seed=500 + n) for n, text in enumerate(texts[::4])]
    texts += [texts[6]] * 30 + [generate_text(n, 30) for n in range(10, 40)]
    for n in range(12):
        texts.append(
            replace_words(texts[-1] if n else generate_text(1, 200), 9, seed=n)
        )
    random.Random(0).shuffle(texts)
    rows_by_id = collect_by_id(
        near_duplicate_groups(create_documents_df(spark, texts), shingle_words=2)
    )
    expected = brute_force_clusters(texts, 2)
    assert 50 < len(set(expected.values())) < 130
    assert {n: row.component_id for n, row in rows_by_id.items()} == expected


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    texts = ["a b c d e f g h i", "A b  c d\ne f g H", "a b c d e f g"]
    texts += ["x y", "X Y", "y x", "É", "é"]
    rows_by_id = collect_by_id(near_duplicate_groups(create_documents_df(spark, texts)))
    assert [rows_by_id[n].component_id for n in range(8)] == [0, 0, 2, 3, 3, 5, 6, 7]
    assert [rows_by_id[n].n_shingles for n in range(8)] == [5, 4, 3, 1, 1, 1, 1, 1]


def test_minhash_signatures_estimate_jaccard_similarity():
    hasher = MinHash.of(1, 0.8, 256, seed=0)
    errors = []
    for n in range(100):
        words = [f"w{n}.{i}" for i in range(100)]
        pair = hasher.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        errors.append(
            np.mean(hasher.signature(pair[0]) == hasher.signature(pair[1])) - 0.8
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_handles_edge_case_rows(spark):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (8, replace_words(corpus.LONG_TEXT, 500, seed=0)),
        (9, ""),
    ]
    docs = corpus.with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(collect_by_id(deduplicated_df)) == set(corpus.EDGE_CASE_TEXTS) - {7} | {
        9
    }


def test_handles_empty_or_blank_input_and_rejects_invalid_parameters(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    blank_rows = near_duplicate_groups(
        create_documents_df(spark, [None, " "])
    ).collect()
    assert sorted(map(tuple, blank_rows)) == [(0, 0, 0, True), (1, 0, 1, True)]
    with pytest.raises(ValueError, match="too few"):
        near_duplicate_groups(create_documents_df(spark, []), n_hashes=4)


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(small_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_table(queries.near_duplicate_components(spark, small_dir), expected)
