"""A smoothed unigram model, used as the baseline for language model scores.

Tokens are whitespace-delimited words with A to Z lowercased, plus one end-of-text token per text.
A token seen c times among N tokens, with a vocabulary of size V, has probability
``(c + 0.5) / (N + 0.5 * (V + 1))``. Words are identified by a 64-bit hash.

The vocabulary is a table and can be any size. Its most frequent words are broadcast and looked up
map-side, which keeps most tokens, and all hot keys, out of the join that handles the rest.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewatch.functions.sql import literal
from lanewatch.llm.arrays import bounds_from_sizes, to_list_column, list_sums
from lanewatch.llm.groups import salted_join
from lanewatch.llm.rows import select_id_and_text, deduplicate_by_id
from lanewatch.llm.tasks import Batches, count_keys, map_tasks, slice_batches
from lanewatch.llm.text import Words
from lanewatch.operators.frames import aggregate, project
from lanewatch.workspace import (
    checkpoint,
    scratch_scope,
    write_scratch_table_with_metrics,
)

# 8 MB of hashes and counts.
MAX_BROADCAST_WORDS = 1 << 19

SMOOTHING = 0.5
_END_KEY = 0


def _token_keys(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(docs["text"])
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_KEY)
    return keys, bounds_from_sizes(words.counts + 1)


def _log_gain(count: str) -> str:
    """Return SQL for the log10 probability ratio of a token seen ``count`` times to an unseen one."""
    return f"log10({count} / {literal(SMOOTHING)} + 1)"


def _score_frequent(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each text's token count, frequent-token count and gain, and remaining token keys."""
    frequent = vocabulary.orderBy(vocabulary.n.desc(), "key").limit(MAX_BROADCAST_WORDS)
    frequent = project(frequent, "key", gain=_log_gain("n")).toArrow()
    broadcast = texts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent.columns]
    )

    def score_partition(batches: Batches):
        vocab_index = pd.Index(broadcast.value[0])
        gains = np.append(broadcast.value[1], 0)
        for batch in slice_batches(batches):
            keys, offsets = _token_keys(batch)
            indices = vocab_index.get_indexer(keys)
            n_frequent = list_sums(indices >= 0, offsets, np.int64)
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": n_frequent,
                "gain": list_sums(gains[indices], offsets),
                "others": to_list_column(
                    keys[indices < 0], bounds_from_sizes(np.diff(offsets) - n_frequent)
                ),
            }

    schema = "doc_id long, n_tokens long, n_known long, gain double, others array<long>"
    return map_tasks(texts, schema, score_partition)


@scratch_scope()
def unigram_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each document with a unigram model fitted on ``training``.

    Returns doc_id, n_tokens, n_known (tokens seen in ``training``), train_tokens and base_score,
    the text's log10 probability. Every training row is counted. Null or empty text has only the
    end-of-text token, and long text is not truncated. ``docs`` is deduplicated by doc_id, and rows
    with a null doc_id are dropped. Other columns are ignored. Empty ``docs`` gives an empty result,
    and empty ``training`` makes every score 0.
    """
    counts = count_keys(
        project(training, text="string(text)"), lambda batch: _token_keys(batch)[0]
    )
    vocabulary, totals = write_scratch_table_with_metrics(
        counts, n_tokens="coalesce(sum(n), 0)", n_distinct="count(*)"
    )
    frequent_scores, rare_metrics = write_scratch_table_with_metrics(
        _score_frequent(select_id_and_text(deduplicate_by_id(docs)), vocabulary),
        n_texts="count_if(size(others) > 0)",
    )
    rare_tokens = project(frequent_scores, "doc_id", key="explode(others)")
    rare_counts = aggregate(rare_tokens, ["doc_id", "key"], times="count(*)")
    matched = salted_join(rare_counts, vocabulary, ["key"], rare_metrics["n_texts"])
    partial_scores = frequent_scores.drop("others").unionByName(
        project(
            matched,
            "doc_id",
            n_tokens="0L",
            n_known="times",
            gain=f"times * {_log_gain('n')}",
        )
    )
    unseen_prob = SMOOTHING / (
        totals["n_tokens"] + SMOOTHING * (totals["n_distinct"] + 1)
    )
    return checkpoint(
        aggregate(
            partial_scores,
            ["doc_id"],
            n_tokens="sum(n_tokens)",
            n_known="sum(n_known)",
            train_tokens=literal(totals["n_tokens"]),
            base_score=f"sum(gain) + sum(n_tokens) * log10({literal(unseen_prob)})",
        )
    )
