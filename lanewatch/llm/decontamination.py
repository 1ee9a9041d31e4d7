"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of (word shingle, offset) pairs. A document span of the
same length matches if it meets the containment threshold. If ``needed`` of n shingles must match,
then any subset of ``n - needed + 1`` includes at least one match. Each window's shingles are
therefore ranked by corpus frequency, and only that many of the rarest (its *prefix*) are joined
with the documents. Length and position filters prune the candidate pairs, and the rest are
verified against the actual words.

The corpus is scanned twice and never shuffled. Scan tasks emit only the occurrences of prefix
shingles, each with a few words of context. There is no limit on benchmark size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewatch.llm.arrays import bounds_from_sizes, to_list_column, concat_ranges
from lanewatch.llm.groups import salted_join
from lanewatch.llm.key_filter import KeyFilter
from lanewatch.llm.rows import select_id_and_text, deduplicate_by_id, exclude_documents
from lanewatch.llm.tasks import Columns, count_keys, map_texts
from lanewatch.llm.text import NOT_ALPHANUMERIC, Words, shingle_hashes
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.workspace import (
    checkpoint,
    scratch_scope,
    scratch_table,
    write_scratch_table_with_metrics,
)

_WINDOW_COLUMNS = ["item_id", "passage", "size", "width", "n_shingles"]


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows with their text, size and ``width``-word shingles."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], NOT_ALPHANUMERIC)
        sizes = np.minimum(words.counts, window_words)
        n_windows = np.where(sizes > 0, words.counts - sizes + 1, 0)
        item_idx = np.repeat(np.arange(len(batch)), n_windows)
        first_word = concat_ranges(words.bounds[:-1], n_windows)
        size = sizes[item_idx]
        width = np.minimum(size, shingle_words)
        n_shingles = size - width + 1
        starts = concat_ranges(first_word, n_shingles)
        widths = np.repeat(width, n_shingles)
        shingles = np.zeros(len(starts), np.uint64)
        hashes = words.hashes()
        for n in np.unique(width):
            shingles[widths == n] = shingle_hashes(hashes, n)[starts[widths == n]]
        return {
            "item_id": batch["item_id"].take(item_idx),
            "passage": [
                words.passage(start, start + n - 1)
                for start, n in zip(first_word, size)
            ],
            "size": size,
            "width": width,
            "n_shingles": n_shingles,
            "shingles": to_list_column(
                shingles.view(np.int64), bounds_from_sizes(n_shingles)
            ),
        }

    items = project(benchmark, item_id="string(item_id)", text="string(text)")
    schema = "item_id string, passage binary, size int, width int, n_shingles int"
    return map_texts(
        items, f"{schema}, shingles array<long>", extract_windows
    ).distinct()


def _find_shingle_occurrences(
    words: Words, widths: list[int], key_filter: KeyFilter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingles that pass the filter, with their text and first-word batch indices."""
    hashes = words.hashes()
    occurrences = [np.zeros((3, 0), np.int64)]
    for width in widths:
        shingles = shingle_hashes(hashes, width)
        starts = key_filter.passing(shingles)
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + width <= words.bounds[text_idx + 1]
        occurrences.append(
            np.stack([shingles[starts].view(np.int64), text_idx, starts])[:, in_bounds]
        )
    return tuple(np.concatenate(occurrences, axis=1))


def _select_prefix_shingles(
    tokens: DataFrame,
    n_tokens: int,
    texts: DataFrame,
    widths: list[int],
    containment: float,
) -> DataFrame:
    """Select each window's rarest shingles, just enough that any match must contain one."""
    benchmark_filter = KeyFilter.of(tokens, "shingle", n_tokens)

    def extract_shingles(batch: pa.RecordBatch) -> np.ndarray:
        return _find_shingle_occurrences(
            Words.of(batch["text"], NOT_ALPHANUMERIC), widths, benchmark_filter
        )[0]

    counts = count_keys(texts.select("text"), extract_shingles).toDF(
        "shingle", "n_in_corpus"
    )
    numerator, denominator = (
        Fraction(containment).limit_denominator(10_000).as_integer_ratio()
    )
    ranked = derive(
        salted_join(tokens, counts, ["shingle"], n_tokens, "left"),
        needed=f"(bigint(n_shingles) * {numerator} + {denominator - 1}) DIV {denominator}",
        rank="""row_number() OVER (
            PARTITION BY item_id, passage ORDER BY n_in_corpus NULLS FIRST, shingle, offset)""",
    )
    return ranked.where("rank <= n_shingles - needed + 1 AND n_in_corpus IS NOT NULL")


def _build_probes(
    texts: DataFrame, key_filter: KeyFilter, widths: list[int], max_window_size: int
) -> DataFrame:
    """Emit a null-shingle row per document, plus a row per occurrence that passes the filter.

    ``context`` holds all words that a window around the occurrence could cover.
    """

    def extract_probes(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], NOT_ALPHANUMERIC)
        shingle, doc_idx, first_word = _find_shingle_occurrences(
            words, widths, key_filter
        )
        start = np.maximum(first_word - max_window_size + 1, words.bounds[doc_idx])
        end = np.minimum(first_word + max_window_size, words.bounds[doc_idx + 1])
        row_idx = np.concatenate([doc_idx, np.arange(len(batch))])
        nulls = [None] * len(batch)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "n_words": words.counts[row_idx],
            "shingle": shingle.tolist() + nulls,
            "position": (first_word - words.bounds[doc_idx]).tolist() + nulls,
            "context_start": (start - words.bounds[doc_idx]).tolist() + nulls,
            "context": [words.passage(a, b - 1) for a, b in zip(start, end)] + nulls,
        }

    schema = "doc_id long, n_words long, shingle long, position int, context_start int"
    return map_texts(texts, f"{schema}, context binary", extract_probes)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the word spans ``[start, end)`` that meet their window's containment threshold."""
    aligned = derive(
        candidates, start="position - offset", end="position - offset + size"
    )
    is_long_enough = "n_words >= size"
    in_bounds = "start >= 0 AND end <= n_words"
    span_words = "slice(split(string(context), ' '), start - context_start + 1, size)"
    word_matches = (
        f"zip_with({span_words}, split(string(passage), ' '), (a, b) -> a = b)"
    )
    n_contained = """size(filter(sequence(1, n_shingles),
        first -> NOT array_contains(slice(agrees, first, width), false)))"""
    meets_threshold = (
        f"exists(array({word_matches}), agrees -> {n_contained} >= needed)"
    )
    verified = aligned.where(
        f"IF({is_long_enough} AND {in_bounds}, {meets_threshold}, false)"
    )
    return verified.select("doc_id", "item_id", "start", "end")


def _merge_matches_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches. ``reach`` is the maximum end of earlier ones."""
    max_previous_end = """max(end) OVER (PARTITION BY doc_id ORDER BY start, end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    starts = (
        "array_sort(collect_list(start) FILTER (WHERE reach IS NULL OR start > reach))"
    )
    ends = "array_append(array_sort(collect_list(reach) FILTER (WHERE start > reach)), max(end))"
    return aggregate(
        derive(matches, reach=max_previous_end),
        ["doc_id"],
        n_hit="sum(greatest(end - greatest(start, reach), 0))",
        spans=f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b))",
        item_ids="array_sort(collect_set(item_id))",
    )


@scratch_scope()
def _compute_contamination(
    texts: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    shingle_words: int,
) -> DataFrame:
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Windows and shingles need a word, and containment must lie in (0, 1]"
        )
    windows = _build_benchmark_windows(benchmark, window_words, shingle_words)
    tokens, token_metrics = write_scratch_table_with_metrics(
        windows.selectExpr(
            *_WINDOW_COLUMNS, "posexplode(shingles) AS (offset, shingle)"
        ),
        n_rows="count(*)",
        widths="collect_set(width)",
        longest="coalesce(max(size), 0)",
    )
    widths = sorted(token_metrics["widths"])
    prefixes = scratch_table(
        _select_prefix_shingles(
            tokens, token_metrics["n_rows"], texts, widths, containment
        )
    )
    prefix_filter = KeyFilter.of(prefixes, "shingle", token_metrics["n_rows"])
    probes, probe_metrics = write_scratch_table_with_metrics(
        _build_probes(texts, prefix_filter, widths, token_metrics["longest"]),
        n_rows="count(shingle)",
    )
    candidates = salted_join(
        probes.where("shingle IS NOT NULL"),
        prefixes,
        ["shingle"],
        probe_metrics["n_rows"],
    )
    hits = _merge_matches_by_document(_verify_candidates(candidates))
    return checkpoint(
        project(
            probes.where("shingle IS NULL").join(hits, "doc_id", "left"),
            "doc_id",
            "n_words",
            n_hit="coalesce(n_hit, 0)",
            spans="coalesce(spans, array())",
            item_ids="coalesce(item_ids, array())",
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Report benchmark overlap per document: doc_id, n_words, n_hit, spans and item_ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    item is split into sliding windows of ``window_words`` words; a shorter item is a single window.
    A ``containment`` of 1 requires an exact match. Below 1, that fraction of the window's shingles
    must match at the same offsets, which tolerates word substitutions. Spans are zero-based word
    ranges ``[start, end)``. Item IDs are cast to strings and sorted lexicographically.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    items count once; items with a null ID produce hits but are not listed. Rows with a null doc_id
    are dropped, the rest are deduplicated by doc_id, and other columns are ignored. Empty ``docs``
    yields no rows, and an empty ``benchmark`` yields no hits.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    return _compute_contamination(
        texts, benchmark, window_words, containment, shingle_words
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a hit, preserving all columns."""
    docs = deduplicate_by_id(docs)
    report = _compute_contamination(
        select_id_and_text(docs), benchmark, window_words, containment, shingle_words
    )
    return exclude_documents(docs, report.where("n_hit > 0"))
