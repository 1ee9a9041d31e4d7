"""A toxicity classifier trained by weak supervision (Ratner et al., "Data Programming", 2016).

Lexicon and regex voters (labelling functions) run on every document. A generative label model
estimates their accuracies and correlations from vote pattern counts over the whole corpus. Its
posterior is then the soft label for a linear classifier on votes and individual terms. This lets
the classifier train on unlabelled documents too, and learn which lexicon terms are reliable.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrays import (
    to_list_column,
    list_sums,
    from_list_column,
    owners,
    sigmoid,
)
from lanewatch.llm.label_model import UNKNOWN, LabelModel
from lanewatch.llm.rows import binary_labels, bounded_sample, select_id_and_text
from lanewatch.llm.tasks import Columns, apply_text_udf, map_texts
from lanewatch.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    Voters,
    deduplicate_labelled_texts,
)
from lanewatch.operators.frames import aggregate, derive
from lanewatch.workspace import checkpoint, scratch_scope, scratch_table

_VOTE_PENALTY = 0.1
_TERM_PENALTY = 1.0
_N_STEPS = 300
_LEARNING_RATE = 1.0


def _fit_classifier(
    rows: np.ndarray, features: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with AdaGrad. Row ``rows[i]`` has binary feature ``features[i]``."""
    weights = np.zeros(len(penalties))
    squared_grad_sum = np.ones(len(penalties))
    for _ in range(_N_STEPS):
        residuals = targets - sigmoid(
            np.bincount(rows, weights[features], len(targets))
        )
        gradient = (
            np.bincount(features, residuals[rows], len(weights)) - penalties * weights
        )
        squared_grad_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear toxicity classifier, with its voters and fitted label model."""

    voters: Voters
    label_model: LabelModel
    term_weights: np.ndarray
    vote_weights: np.ndarray
    bias: float

    def probability(self) -> Column:
        """Return the probability that the ``text`` column is toxic.

        Null or empty text scores like any text with no votes, long text is not truncated, and
        identical texts get the same score. Reads no other column and needs no shuffle.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            votes, term_ids, offsets = self.voters.read(texts)
            vote_scores = (self.voters.unpack(votes) * self.vote_weights).sum(axis=1)
            term_scores = list_sums(self.term_weights[term_ids], offsets)
            return pa.array(sigmoid(self.bias + vote_scores + term_scores))

        return apply_text_udf("double", score_batch)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``toxicity`` on every row, including those with null or duplicate ids."""
        return docs.withColumn("toxicity", self.probability())

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return rows scoring below ``threshold``, unchanged. Empty input gives empty output."""
        return docs.where(self.probability() < threshold)


def _train_from_examples(
    voters: Voters, label_model: LabelModel, examples: pa.Table
) -> ToxicityClassifier:
    # Add two synthetic examples per voter (only its vote, no vote) to avoid underweighting rare ones.
    synthetic_votes = np.outer([1, 0], 1 << np.arange(len(voters.names))).ravel()
    vote_matrix = voters.unpack(
        np.concatenate([examples["votes"].to_numpy(), synthetic_votes])
    )
    labels = np.concatenate(
        [examples["label"].to_numpy(), np.full(len(synthetic_votes), UNKNOWN)]
    )
    targets = np.where(labels == UNKNOWN, label_model.posterior(vote_matrix), labels)

    term_ids, offsets = from_list_column(examples["terms"])
    row_indices, voter_indices = np.nonzero(
        np.column_stack([vote_matrix, np.ones(len(vote_matrix))])
    )
    n_terms = len(voters.vocabulary)
    n_voters = len(voters.names)
    weights = _fit_classifier(
        np.concatenate([owners(offsets), row_indices]),
        np.concatenate([term_ids, n_terms + voter_indices]),
        targets,
        np.repeat([_TERM_PENALTY, _VOTE_PENALTY, 0], [n_terms, n_voters, 1]),
    )
    return ToxicityClassifier(
        voters, label_model, weights[:n_terms], weights[n_terms:-1], float(weights[-1])
    )


@scratch_scope()
def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Iterable[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = 20_000,
    max_examples: int = 100_000,
) -> ToxicityClassifier:
    """Train a classifier on ``docs``, with optional ``labels`` (doc_id, toxic).

    At most ``max_labelled`` labels are used to mine lexicons for the corpus's own languages and
    to anchor the label model. Null and conflicting labels are ignored, and duplicate texts with
    the same label count once. The label model is fitted on the votes of all rows, and the
    classifier on a sample of at most ``max_examples``.
    """
    texts = derive(select_id_and_text(docs), label=str(UNKNOWN))
    labelled = None
    if labels is not None:
        matched_labels = binary_labels(labels, "toxic").join(
            texts, "doc_id", "left_semi"
        )
        label_sample = F.broadcast(
            checkpoint(bounded_sample(matched_labels, max_labelled, "doc_id"))
        )
        texts = texts.drop("label")
        unique_docs = aggregate(
            texts.join(label_sample, "doc_id"), ["doc_id", "label"], text="min(text)"
        )
        labelled = scratch_table(deduplicate_labelled_texts(unique_docs))
        gold_labels = F.broadcast(labelled.drop("text"))
        texts = texts.join(gold_labels, "doc_id", "left").fillna(UNKNOWN, "label")
    voters = Voters.of(lexicons, patterns, labelled)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        votes, term_ids, offsets = voters.read(batch["text"])
        terms = to_list_column(term_ids.astype(np.int32), offsets)
        return {"votes": votes, "terms": terms} | {
            c: batch[c] for c in ("doc_id", "label")
        }

    features = scratch_table(
        map_texts(
            texts,
            "doc_id long, label int, votes long, terms array<int>",
            featurize_batch,
        )
    )
    vote_counts = aggregate(features, ["votes", "label"], n="count(*)").toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, known_labels, counts = (column.to_numpy() for column in vote_counts.columns)
    label_model = LabelModel.fit(voters.unpack(votes), known_labels, counts)
    examples = bounded_sample(
        features, max_examples, "doc_id", "votes", "terms"
    ).toArrow()
    return _train_from_examples(voters, label_model, examples)
