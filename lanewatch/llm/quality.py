"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's latent score (``merit``) is linear in its features, and one document is preferred to
another with probability ``sigmoid(merit_a - merit_b)``. The weights therefore minimize a logistic
loss on the feature differences of the preference pairs. The features are piecewise linear ramps
between quantiles of ``compute_text_signals``, so both extremes of a signal can be penalized.

Merit is only defined up to an additive constant, so the filtering threshold is an exact quantile
of merit over the whole corpus. The texts are read once and never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.sql import literal
from lanewatch.llm.arrays import to_list_column, from_list_column, sigmoid
from lanewatch.llm.rows import binary_labels, bounded_sample, select_id_and_text
from lanewatch.llm.tasks import Columns, map_texts
from lanewatch.llm.text_signals import SIGNALS, compute_text_signals
from lanewatch.operators.frames import derive, project
from lanewatch.operators.percentiles import compute_percentiles
from lanewatch.workspace import checkpoint_with_metrics, scratch_scope, scratch_table

MAX_PAIRS = 20_000

_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50


def _fit_logistic(examples: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights minimizing ``sum(log(1 + exp(-example @ weights)))`` plus an L2 penalty."""
    weights = np.zeros(examples.shape[1])
    ridge = penalty * np.eye(examples.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        errors = sigmoid(-examples @ weights)
        hessian = (examples.T * (errors * (1 - errors))) @ examples + ridge
        step = np.linalg.solve(hessian, errors @ examples - penalty * weights)
        weights += step
        if np.abs(step).max(initial=0) < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class Ranker:
    """A linear merit model, with a logistic calibration from merit to the preferred class."""

    # Each feature rises linearly from 0 to 1 as its signal goes from start to start + width.
    signal_of_ramp: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    weights: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, signals: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> "Ranker":
        """Fit on pairs of row indices into ``signals``. With no pairs, every merit is 0."""
        if not len(winners):
            return cls(np.zeros(0, int), *np.zeros((3, 0)))
        knots = np.quantile(signals, _KNOT_QUANTILES, axis=0)
        knot, signal = np.nonzero(np.diff(knots, axis=0) > 1e-9)
        ramps = (
            signal,
            knots[knot, signal],
            knots[knot + 1, signal] - knots[knot, signal],
        )
        features = cls(*ramps, np.zeros(len(signal))).features(signals)
        weights = _fit_logistic(features[winners] - features[losers], _L2_PENALTY)

        design_matrix = np.column_stack([features @ weights, np.ones(len(signals))])
        examples = design_matrix[np.unique(winners)], -design_matrix[np.unique(losers)]
        return cls(
            *ramps, weights, *_fit_logistic(np.concatenate(examples), 0.01).tolist()
        )

    def features(self, signals: np.ndarray) -> np.ndarray:
        values = signals.take(self.signal_of_ramp, axis=1)
        return np.clip((values - self.starts) / self.widths, 0, 1)

    def merit(self, column: str) -> Column:
        @F.arrow_udf("double")
        def compute(signals: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum(
                    "ij,j->i", self.features(_to_signal_matrix(signals)), self.weights
                )
            )

        return compute(column)


def _to_signal_matrix(signals: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_column(signals)[0].reshape(-1, len(SIGNALS)).astype(float)


def _compute_signals(docs: pa.RecordBatch) -> Columns:
    values = compute_text_signals(docs["text"]).astype(np.float32).ravel()
    bounds = np.arange(len(docs) + 1) * len(SIGNALS)
    return {"doc_id": docs["doc_id"], "signals": to_list_column(values, bounds)}


def preferences_from_labels(
    labels: DataFrame,
    label_col: str = "quality",
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a winner_id labelled 1 and a loser_id labelled 0.

    Null and conflicting labels are ignored. The result is empty unless both classes are present.
    """
    valid_df = binary_labels(labels, label_col)
    rng = np.random.default_rng(seed)
    sampled_ids = {
        name: bounded_sample(
            valid_df.where(f"label = {label}"), max_pairs // 2, "doc_id", seed=seed
        )
        .toArrow()["doc_id"]
        .to_numpy()
        for name, label in [("winner_id", 1), ("loser_id", 0)]
    }
    n_pairs = min(max_pairs, math.prod(map(len, sampled_ids.values())))
    pairs = {
        name: rng.permutation(np.resize(ids, n_pairs))
        for name, ids in sampled_ids.items()
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def _fit_ranker(signals: DataFrame, preferences: DataFrame, max_pairs: int) -> Ranker:
    pairs = project(preferences, winner="bigint(winner_id)", loser="bigint(loser_id)")
    pairs = bounded_sample(
        pairs.where("winner != loser"), max_pairs, "winner", "loser"
    ).toArrow()
    ids = np.unique(np.concatenate([column.to_numpy() for column in pairs.columns]))
    ids_df = F.broadcast(
        signals.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    )
    matched = (
        signals.join(ids_df, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("signals").alias("signals"))
    )
    matched = matched.toArrow().sort_by("doc_id")
    doc_index = pd.Index(matched["doc_id"].to_numpy())
    winners, losers = (
        doc_index.get_indexer(column.to_numpy()) for column in pairs.columns
    )
    is_valid = (winners >= 0) & (losers >= 0)
    return Ranker.fit(
        _to_signal_matrix(matched["signals"]), winners[is_valid], losers[is_valid]
    )


@scratch_scope()
def rank_quality(
    docs: DataFrame,
    preferences: DataFrame,
    keep_share: float | None = None,
    score_at_cut: float = 0.5,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return doc_id, merit, score (0 to 1, increasing with merit) and a kept flag for each row.

    ``preferences`` has winner_id and loser_id columns. The model is fitted on a sample of at most
    ``max_pairs`` pairs, ignoring self-pairs and pairs with a null or unknown id. The top
    ``keep_share`` of rows is kept, including ties at the threshold. This defaults to the fraction
    of the corpus that the model expects to be in the preferred class. The score equals
    ``score_at_cut`` at the threshold, and a row is kept if and only if it scores at least that.

    Scores depend only on the text: nulls are treated as empty, long texts are not truncated, and
    identical texts score the same. Rows with a null or duplicate doc_id are scored normally, and
    other columns are ignored. Empty input gives empty output. With no pairs, all rows tie and are
    kept.
    """
    if not 0 < score_at_cut < 1:
        raise ValueError("score_at_cut must lie strictly between 0 and 1")
    signals = scratch_table(
        map_texts(
            select_id_and_text(docs),
            "doc_id long, signals array<float>",
            _compute_signals,
        )
    )
    ranker = _fit_ranker(signals, preferences, max_pairs)
    log_odds = f"{literal(ranker.slope)} * merit + {literal(ranker.intercept)}"
    merits, metrics = checkpoint_with_metrics(
        signals.select("doc_id", ranker.merit("signals").alias("merit")),
        share=f"round(coalesce(avg(1 / (1 + exp(-({log_odds})))), 1), 6)",
    )
    share = metrics["share"] if keep_share is None else keep_share
    min_merit = literal(
        compute_percentiles(merits, ["merit"], 1 - share)["merit"] or 0.0
    )
    min_score = literal(score_at_cut)
    scored = derive(
        merits,
        score=f"{min_score} / ({min_score} + (1 - {min_score}) * exp({min_merit} - merit))",
    )
    return derive(scored, kept=f"score >= {min_score}")
