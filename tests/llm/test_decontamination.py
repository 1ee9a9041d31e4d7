import math
import random
import re

import pytest

from lanewatch.llm import queries, queries_sql
from lanewatch.llm.decontamination import drop_contaminated, find_contamination
from lanewatch.operators import joins
from tests.comparing import assert_same_table, run_duckdb_query
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    create_df,
)


def create_benchmark_df(spark, items):
    return create_df(spark, items, [("item_id", "int64"), ("text", "string")])


def brute_force_contamination(text, items, window_words, containment):
    words = re.findall(r"\w+", text.lower())
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = re.findall(r"\w+", item.lower())
        window_size = min(len(item), window_words)
        ngram_size = min(window_size, 3)
        offsets = range(window_size - ngram_size + 1)
        for item_start in range(len(item) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                n_aligned_ngrams = sum(
                    item[item_start + i :][:ngram_size]
                    == words[doc_start + i :][:ngram_size]
                    for i in offsets
                )
                if n_aligned_ngrams >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_item_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("window_words, containment", [(5, 1.0), (10, 1.0), (10, 0.5)])
def test_contamination_matches_brute_force(
    spark, monkeypatch, window_words, containment
):
    if containment < 1:
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    rng = random.Random(window_words)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(4, 16))))
        for item_id in range(12)
    ]
    items += [(12, "Rare"), (13, "rare, pair")]
    fragments = [*"abcd" * 20, "RARE", "rare-pair", *(item[4:] for _, item in items)]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(80)]
    result = collect_by_id(
        find_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            window_words,
            containment,
        )
    )
    for doc_id, text in enumerate(texts):
        hit_positions = [
            position for span in result[doc_id].spans for position in range(*span)
        ]
        expected = brute_force_contamination(text, items, window_words, containment)
        assert (
            result[doc_id].n_words,
            hit_positions,
            result[doc_id].item_ids,
        ) == expected
        assert result[doc_id].n_hit == len(hit_positions)


def test_windows_do_not_cross_document_boundaries(spark):
    words = generate_text(0, 10).split()
    texts = [" ".join(part) for part in (words[:5], words[5:], words[:9], words)]
    result = find_contamination(
        create_documents_df(spark, texts).coalesce(1),
        create_benchmark_df(spark, [(1, texts[3])]),
    )
    assert {doc_id: row.n_hit for doc_id, row in collect_by_id(result).items()} == {
        0: 0,
        1: 0,
        2: 0,
        3: 10,
    }


def test_handles_edge_case_rows(spark):
    suffix = " ".join(corpus.LONG_TEXT.split()[-12:])
    items = [
        (10, suffix),
        (10, suffix),
        (9, suffix),
        (1, None),
        (2, "?!"),
        (None, "123"),
    ]
    docs = corpus.create_edge_case_documents_df(spark)
    items = corpus.with_conflicting_columns(create_benchmark_df(spark, items))
    result = collect_by_id(find_contamination(docs, items))
    assert set(result) == set(corpus.EDGE_CASE_TEXTS)
    assert (result[4].n_hit, result[4].item_ids) == (12, ["10", "9"])
    assert (result[2**63 - 1].n_hit, result[2**63 - 1].item_ids) == (1, [])
    assert (result[1].n_words, result[1].n_hit, result[1].spans) == (0, 0, [])

    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert set(collect_by_id(clean_docs)) == set(result) - {4, 2**63 - 1}


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit) == (2, 0)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, medium_dir), expected)
