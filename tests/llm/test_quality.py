import numpy as np
import pyarrow as pa
import pytest

from lanewatch.llm import queries
from lanewatch.llm.quality import Ranker, preferences_from_labels, rank_quality
from lanewatch.llm.text_signals import SIGNALS, compute_text_signals
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    create_df,
)


def labels(spark, rows):
    return create_df(spark, rows, [("doc_id", "int64"), ("quality", "int32")])


def test_text_signals_match_hand_computed_values():
    noisy_signals, null_signals, next_doc_signals = compute_text_signals(
        pa.array(["Go go GO! #1", None, "1"])
    )
    expected = {
        "upper_case": 3 / 12,
        "symbols": 1 / 12,
        "stutter": 2 / 4,
        "repeated_2": 1 / 3,
    }
    assert {
        name: noisy_signals[SIGNALS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not null_signals.any() and next_doc_signals[SIGNALS.index("stutter")] == 0


def test_ranker_recovers_non_monotonic_utility_from_noisy_preferences():
    rng = np.random.default_rng(0)
    signals = rng.uniform(-1, 1, (500, 3))
    utility = 2 * signals[:, 0] - 4 * abs(signals[:, 1])
    a, b = rng.integers(500, size=(2, 20_000))
    a_wins = rng.random(20_000) < 1 / (1 + np.exp(utility[b] - utility[a]))
    ranker = Ranker.fit(signals, np.where(a_wins, a, b), np.where(a_wins, b, a))
    assert np.std(ranker.features(signals) @ ranker.weights - utility) < 0.1


def test_keeps_top_scoring_fraction(spark):
    # Synthetic noise: higher IDs get more symbols, so their quality is lower.
    docs = create_documents_df(
        spark, [generate_text(0, 60) + " ###" * n for n in range(40)]
    )
    pairs = [(n, n + gap) for n in range(39) for gap in (1, 7)] + [(None, 1), (3, 3)]
    preferences = create_df(
        spark, pairs, [("winner_id", "int64"), ("loser_id", "int64")]
    )
    ranked = collect_by_id(
        rank_quality(docs, preferences, keep_share=0.25, score_at_cut=0.7)
    )
    assert [n for n in range(40) if ranked[n].kept] == list(range(10))
    scores = [ranked[n].score for n in range(40)]
    assert scores == sorted(scores, reverse=True) and scores[9] >= 0.7 > scores[10]


def test_handles_edge_case_rows_and_labels(spark):
    label_rows = [
        (4, 1),
        (6, 1),
        (6, 1),
        (5, 0),
        (1, 0),
        (3, 0),
        (3, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    preferences = preferences_from_labels(labels(spark, label_rows))
    assert {row.loser_id for row in preferences.collect()} == {1, 5, 99}
    rows = rank_quality(
        corpus.create_edge_case_documents_df(spark), preferences
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(corpus.EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[1] == scores[2] < scores[6] == scores[7]


def test_scores_tie_without_preferences_and_empty_input_returns_no_rows(spark):
    empty_preferences = preferences_from_labels(labels(spark, [(0, 1)]))
    rows = rank_quality(
        create_documents_df(spark, ["a", "b!"]), empty_preferences, score_at_cut=0.7
    ).collect()
    assert [(row.score, row.kept) for row in rows] == [(0.7, True)] * 2
    assert (
        rank_quality(create_documents_df(spark, []), empty_preferences).collect() == []
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir).toPandas()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    held_out = scored[scored.held_out].merge(corpus.read(medium_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
