import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewatch.llm import arrays, tasks
from lanewatch.llm.key_filter import KeyFilter
from lanewatch.llm.rows import deduplicate_by_id
from lanewatch.llm.text import NOT_ALPHANUMERIC, WHITE_SPACE, Words
from tests.llm.corpus import create_documents_df

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("aAbZ9é漢 \t\n\x0b\x00.,")
    | st.text("ab", min_size=7, max_size=30),
    min_size=1,
)
WORD_PATTERNS = {
    WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.sampled_from(list(WORD_PATTERNS)))
def test_word_splitting_matches_regex_and_hashes_do_not_collide(texts, separators):
    words = Words.of(pa.array(texts, pa.string()), separators)
    actual = [
        [words.passage(n, n) for n in range(*span)] for span in pairwise(words.bounds)
    ]
    assert actual == [
        re.findall(WORD_PATTERNS[separators], (t or "").encode().lower()) for t in texts
    ]
    all_words = sum(actual, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_binary_column_decodes_correctly_after_slicing():
    column = arrays.to_binary_column(
        np.arange(6, dtype="<u4"), np.array([0, 2, 2, 5, 6])
    )
    values, bounds = arrays.from_binary_column(column[1:3], "<u4")
    assert (values.tolist(), bounds.tolist()) == ([2, 3, 4], [0, 0, 3])
    assert arrays.list_sums(values, bounds).tolist() == [0, 9]


def test_slice_batches_preserves_rows_and_limits_size():
    batch = pa.record_batch({"text": ["a" * 300] * 20 + [None, "b" * 5000, ""]})
    slices = list(tasks.slice_batches([batch], max_bytes=1000))
    assert pa.concat_batches(slices) == batch
    assert max(map(len, slices)) <= 4


def test_count_keys_is_exact_when_partial_counts_are_flushed_early(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_COUNTS_HELD", 2)
    docs = create_documents_df(spark, ["a b " * 300_000, "a c", "a"] * 2)
    counts = tasks.count_keys(docs, lambda batch: Words.of(batch["text"]).hashes())
    assert sorted(row.n for row in counts.collect()) == [2, 600_000, 600_004]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = arrays.mix64(np.arange(100_000, dtype=np.uint64))
    inserted_keys_df = spark.createDataFrame(
        pa.table({"key": keys[:1000].view(np.int64)})
    )
    matched_indices = KeyFilter.of(inserted_keys_df, "key", 1000).passing(keys)
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1050
    )


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (None, "c"), (2, "d"), (2, "d")]
    forward, backward = (
        sorted(deduplicate_by_id(create_documents_df(spark, r)).collect())
        for r in (rows, rows[::-1])
    )
    assert forward == backward and [row.doc_id for row in forward] == [1, 2]
