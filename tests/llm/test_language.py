import random

import pytest

from lanewatch.llm import queries
from lanewatch.llm.language import N_DIMS, LanguageIdentifier
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text


def make_language_syllables(language_id: int) -> str:
    """Generate a synthetic language's syllables, half of which are shared by all languages."""
    rng = random.Random(language_id)
    extra_syllables = (
        rng.choice("bcdfghjqwxzñж") + rng.choice("aeiouyäя") for _ in range(5)
    )
    return " ".join(["ka lo mi ne tu", *extra_syllables])


def sample(n_languages: int, doc_ids: range, n_words: int):
    return [
        (
            n,
            generate_text(n, n_words, make_language_syllables(n % n_languages)),
            f"l{n % n_languages}",
        )
        for n in doc_ids
    ]


@pytest.mark.parametrize("n_languages", [3, N_DIMS + 2])
def test_confidence_is_calibrated_and_rejection_improves_precision(spark, n_languages):
    train_docs = create_documents_df(spark, sample(n_languages, range(900), 40))
    identifier = LanguageIdentifier.fit(train_docs, max_documents=600)
    test_rows = sample(n_languages, range(1000, 2000), 1) + sample(
        n_languages, range(2000, 2200), 40
    )
    predictions = identifier.identify(create_documents_df(spark, test_rows)).toPandas()
    predictions["is_right"] = predictions.language == predictions.lang
    short_docs = predictions[predictions.doc_id < 2000]
    long_docs = predictions[predictions.doc_id >= 2000]
    assert long_docs.is_right.all() and long_docs.is_reliable.all()
    assert 0.2 < short_docs.is_reliable.mean() < 1
    assert short_docs[short_docs.is_reliable].is_right.mean() > max(
        0.9, short_docs.is_right.mean()
    )
    assert short_docs.confidence.mean() == pytest.approx(
        short_docs.is_right.mean(), abs=0.07
    )


def test_sampling_retains_rare_languages(spark):
    rows = sample(2, range(0, 2000, 2), 20) + sample(2, range(1, 8, 2), 20)
    identifier = LanguageIdentifier.fit(
        create_documents_df(spark, rows), max_documents=40
    )
    predictions = identifier.identify(
        create_documents_df(spark, sample(2, range(5000, 5020), 30))
    )
    assert all(row.language == row.lang for row in predictions.collect())


def test_fit_uses_full_text_of_long_documents(spark):
    # The texts differ only in one synthetic word, placed mid-way through each of eight segments.
    filler = "kalo " * 100
    marker_words = {"l0": "zyxzyx", "l1": "qwuqwu"}
    rows = [
        (n, f"{filler}{marker_words[f'l{n % 2}']} {filler}" * 8, f"l{n % 2}")
        for n in range(8)
    ]
    identifier = LanguageIdentifier.fit(create_documents_df(spark, rows))
    predictions = identifier.identify(
        create_documents_df(
            spark, [(0, word, lang) for lang, word in marker_words.items()]
        )
    )
    assert all(row.language == row.lang for row in predictions.collect())


def test_handles_edge_case_rows(spark):
    docs = corpus.create_edge_case_documents_df(spark)
    rows = LanguageIdentifier.fit(docs).identify(docs).collect()
    assert len(rows) == len(corpus.EDGE_CASE_ROWS) and {row.guess for row in rows} == {
        "mine"
    }
    predictions = {
        row.doc_id: (row.language, row.confidence, row.is_reliable) for row in rows
    }
    assert {predictions[doc_id] for doc_id in (1, 2, 3, 2**63 - 1)} == {
        ("und", 0, False)
    }
    assert [predictions[doc_id][0] for doc_id in (4, 5, 6, -(2**63))] == [
        "aa",
        "aa",
        "aa",
        "bb",
    ]
    assert predictions[6] == predictions[7]


def test_handles_unlabelled_training_data_and_empty_input(spark):
    unlabelled = create_documents_df(spark, ["some words"])
    assert (
        LanguageIdentifier.fit(unlabelled).identify(unlabelled).first().language
        == "und"
    )
    identifier = LanguageIdentifier.fit(create_documents_df(spark, [(1, "a", "aa")]))
    assert identifier.identify(create_documents_df(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = corpus.read(medium_dir, "documents")
    predictions = collect_by_id(queries.document_languages(spark, medium_dir))
    is_correct = [
        predictions[n].lang_pred == lang
        for n, lang in zip(docs.doc_id, docs.lang)
        if predictions[n].held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 200
