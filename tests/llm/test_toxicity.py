"""Toxicity classifier tests. The test data uses only made-up or mild abusive terms."""

import random

import numpy as np
import pytest

from lanewatch.llm import queries
from lanewatch.llm.label_model import UNKNOWN, LabelModel
from lanewatch.llm.toxicity import train_toxicity_classifier
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    create_df,
)


def labels(spark, rows):
    return create_df(spark, rows, [("doc_id", "int64"), ("toxic", "int32")])


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.15
    rates = np.array([[0.01, 0.02, 0.005, 0.05, 0.2], [0.6, 0.5, 0.4, 0.7, 0.2]])
    votes = rng.random((len(is_toxic), 5)) < rates[is_toxic.astype(int)]
    correlated_votes = votes[:, [3, 3]] ^ (rng.random((len(votes), 2)) < 0.01)
    votes = np.hstack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(counts), UNKNOWN), counts)

    assert model.prevalence == pytest.approx(0.15, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[voted_toxic].mean() for voted_toxic in votes.T], abs=0.02
    )
    dependencies = [
        {voter, parent} for voter, parent in enumerate(model.parents) if voter != parent
    ]
    assert len(dependencies) == 2 and set.union(*dependencies) == {3, 5, 6}
    correlated_pattern = np.array([[0, 0, 0, 1, 0, 1, 1]], bool)
    expected_posterior = is_toxic[(votes == correlated_pattern).all(axis=1)].mean()
    assert model.posterior(correlated_pattern)[0] == pytest.approx(
        expected_posterior, abs=0.03
    )


@pytest.mark.parametrize("has_labels", [True, False])
def test_drops_toxic_documents_and_keeps_clean_ones(spark, has_labels):
    toxic_terms = (
        "grozzle wibbet snarf"
        if has_labels
        else "idiot moron loser pathetic scum trash"
    )
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 60)} {' '.join(rng.sample(toxic_terms.split(), 3 * (n % 7 == 0))).upper()}."
        for n in range(600)
    ]
    labels_df = (
        labels(spark, [(n, int(n % 7 == 0)) for n in range(200)])
        if has_labels
        else None
    )
    docs = create_documents_df(spark, texts)
    clean_df = train_toxicity_classifier(docs, labels_df).drop_toxic(docs)
    assert set(collect_by_id(clean_df)) == {n for n in range(600) if n % 7}


@pytest.mark.parametrize("ending", ["", "page{}"], ids=["copies", "near_copies"])
def test_duplicates_of_long_toxic_document_do_not_mask_other_toxic_terms(spark, ending):
    texts = [
        f"{generate_text(n, 60)} {'grozzle wibbet' * (n % 20 == 0)}" for n in range(600)
    ]
    long_text = " ".join(f"{n:05d}word" for n in range(9000))
    texts += [f"{long_text} snarf {ending.format(n)}" for n in range(30)]
    label_rows = [(n, int(n % 20 == 0)) for n in range(400)] + [
        (n, 1) for n in range(600, 630)
    ]
    docs = create_documents_df(spark, texts)
    clean_df = train_toxicity_classifier(docs, labels(spark, label_rows)).drop_toxic(
        docs
    )
    assert {n for n in collect_by_id(clean_df) if n < 600} == {
        n for n in range(600) if n % 20
    }


def test_term_mining_counts_duplicate_documents_once(spark):
    docs = create_documents_df(
        spark, ["grozzle wibbet", "grozzle wibbet", "Grozzle, wibbet!", "fine"]
    )
    labels_df = labels(spark, [(0, 1), (1, 1), (2, 1), (3, 0)])
    assert (
        len(train_toxicity_classifier(docs, labels_df, lexicons={}).voters.vocabulary)
        == 0
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = corpus.create_edge_case_documents_df(spark)
    labels_df = labels(
        spark, [(4, 0), (6, 0), (6, 0), (5, 1), (3, 0), (3, 1), (2, None), (None, 1)]
    )
    classifier = train_toxicity_classifier(
        docs, corpus.with_conflicting_columns(labels_df)
    )
    rows = classifier.score(docs).collect()
    scores = {row.doc_id: row.toxicity for row in rows}
    assert len(rows) == len(corpus.EDGE_CASE_ROWS) and all(
        0 <= row.toxicity <= 1 for row in rows
    )
    assert scores[1] == scores[2] < 0.5 and scores[6] == scores[7]
    assert classifier.drop_toxic(docs).columns == docs.columns


def test_predefined_voters_apply_with_empty_training_data(spark):
    empty_df = create_documents_df(spark, [])
    classifier = train_toxicity_classifier(empty_df, labels(spark, []))
    assert classifier.score(empty_df).collect() == []
    docs = create_documents_df(
        spark, ["A fine day.", f"{corpus.LONG_TEXT} Shut up, you idiot!", None]
    )
    assert set(collect_by_id(classifier.drop_toxic(docs))) == {0, 2}


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    held_out = scored[scored.held_out].merge(corpus.read(large_dir, "labels"))
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
