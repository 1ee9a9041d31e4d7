"""Pack documents into training sequences that each hold the same mixture of sources.

A source's documents form a token queue, in seeded random order. ``mixture`` maps each queue's token
ranges to sequences, so a task only needs a document's queue position to split it into pieces.
Positions are prefix sums, computed within slices of bounded size and offset by the totals of
earlier slices, so a source of any size is distributed across the cluster.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from lanewatch.functions.sql import literal
from lanewatch.llm.arrays import (
    bounds_from_sizes,
    to_binary_column,
    from_binary_column,
    concat_ranges,
    run_bounds,
)
from lanewatch.llm.mixture import Lane, Mixture
from lanewatch.llm.rows import deduplicate_by_id
from lanewatch.llm.tasks import Batches, Columns, map_tasks, slice_batches
from lanewatch.llm.tokenizing import ID_TYPE, narrowest_id_type, tokenize
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.workspace import observe_metrics, scratch_table

# Maximum dedicated queues when no weights are given. Other sources become lanes of a shared queue.
MAX_QUEUES = 64
TOKENS_PER_SLICE = 1 << 16
MAX_SLICES_PER_QUEUE = 1 << 20

_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def _plan_queues(
    tokens: DataFrame, n_tokens: int, weights: Mapping[str, float] | None
) -> tuple[list[str], np.ndarray]:
    """Return the sources with dedicated queues and each queue's token count, shared queue last."""
    totals = aggregate(
        tokens.where("source IS NOT NULL"), ["source"], n="sum(n_tokens)"
    )
    if weights is not None:
        totals = totals.where(totals.source.isin(*weights))
    n_queues = MAX_QUEUES if weights is None else len(weights)
    top_sources = sorted(totals.orderBy(totals.n.desc(), "source").take(n_queues))
    sizes = [row.n for row in top_sources]
    return [row.source for row in top_sources], np.array(
        [*sizes, n_tokens - sum(sizes)]
    )


def _build_lane_forks(totals: DataFrame) -> DataFrame:
    """Build each lane's binary tree path from (lane, n) rows, branching on the lane id's bits."""
    lanes = derive(
        aggregate(totals, ["lane"], n="sum(n)"), depth="explode(sequence(0, 63))"
    )
    branches = derive(
        lanes, fork="lane & ~shiftleft(-1L, depth)", is_right="bit_get(lane, depth) = 1"
    )
    subtree_totals = aggregate(
        branches,
        ["depth", "fork"],
        n_left="sum(IF(is_right, 0, n))",
        n_right="sum(IF(is_right, n, 0))",
    )
    return aggregate(
        branches.join(
            subtree_totals.where("n_left > 0 AND n_right > 0"), ["depth", "fork"]
        ),
        ["lane"],
        forks="array_sort(collect_list(struct(depth, n_left, n_right, is_right)))",
    )


def _assign_queue_positions(
    tokens: DataFrame, sources: list[str], sizes: np.ndarray, seed: int
) -> DataFrame:
    """Add queue, lane, forks and position columns, ordering each lane by a hash of doc_id."""
    cases = "".join(
        f"WHEN source = {literal(name)} THEN {n} " for n, name in enumerate(sources)
    )
    n_slices = np.minimum(sizes // TOKENS_PER_SLICE + 1, MAX_SLICES_PER_QUEUE)
    hashed = derive(
        tokens,
        queue=f"CASE {cases}WHEN true THEN {len(sources)} END",
        lane="xxhash64(source)",
        draw=f"shiftrightunsigned(xxhash64({seed}, doc_id), 32)",
    )
    sliced = derive(
        hashed,
        slice=f"shiftright(draw * array({', '.join(map(str, n_slices))})[queue], 32)",
    )
    keys = ["queue", "lane", "slice"]
    totals = aggregate(sliced, keys, n="sum(n_tokens)")
    slice_offsets = project(
        totals,
        *keys,
        before="sum(n) OVER (PARTITION BY queue, lane ORDER BY slice) - n",
    )
    shared_totals = totals.where(f"queue = {len(sources)}" if sizes[-1] else "false")
    slice_offsets = slice_offsets.join(_build_lane_forks(shared_totals), "lane", "left")
    running_sum = (
        "sum(n_tokens) OVER (PARTITION BY queue, lane, slice ORDER BY draw, doc_id)"
    )
    return derive(
        sliced.join(slice_offsets, keys), position=f"before + {running_sum} - n_tokens"
    )


def _candidate_windows(
    lane: Lane, first: np.ndarray, n_tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document, window) pairs that may overlap. There are never more pairs than tokens."""
    first_window = lane.window_of(first)
    docs = np.arange(len(first))
    n_windows = lane.window_of(first + n_tokens - 1) - first_window + 1
    if n_windows.sum() <= n_tokens.sum():
        return np.repeat(docs, n_windows), concat_ranges(first_window, n_windows)
    doc_idx = np.repeat(docs, n_tokens)
    window = lane.window_of(concat_ranges(first, n_tokens))
    run_starts = np.union1d(run_bounds(doc_idx), run_bounds(window))[:-1]
    return doc_idx[run_starts], window[run_starts]


def _split_into_pieces(
    queued_docs: DataFrame, plan: Mixture, id_type: str
) -> DataFrame:
    # Safe to broadcast: at most two cycles per queue for any corpus, under 20 MB for MAX_QUEUES.
    broadcast_plan = queued_docs.sparkSession.sparkContext.broadcast(tuple(plan))

    def split_partition(batches: Batches) -> Iterator[Columns]:
        mixture = Mixture(*broadcast_plan.value)
        for batch in slice_batches(batches, "ids", max_bytes=8 << 20):
            queues = batch["queue"].to_numpy()
            lanes = batch["lane"].to_numpy()
            for run_start, run_end in pairwise(
                np.union1d(run_bounds(queues), run_bounds(lanes))
            ):
                docs, forks = (
                    batch[run_start:run_end],
                    batch["forks"][run_start].as_py() or [],
                )
                path = [
                    (fork["n_left"], fork["n_right"], fork["is_right"])
                    for fork in forks
                ]
                lane = Lane(mixture, queues[run_start], path)
                doc_starts = docs["position"].to_numpy()
                n_tokens = docs["n_tokens"].to_numpy()
                doc_idx, window = _candidate_windows(lane, doc_starts, n_tokens)
                share_start, share_end, offset = lane.share_of(window)
                start = np.maximum(share_start, doc_starts[doc_idx])
                length = np.minimum(share_end, (doc_starts + n_tokens)[doc_idx]) - start
                non_empty = length > 0
                ids = from_binary_column(docs["ids"], id_type)[0].astype(
                    ID_TYPE, copy=False
                )
                yield {
                    "doc_id": docs["doc_id"].take(doc_idx[non_empty]),
                    "source": docs["source"].take(doc_idx[non_empty]),
                    "start": (start - doc_starts[doc_idx])[non_empty],
                    "length": length[non_empty],
                    "doc_tokens": n_tokens[doc_idx[non_empty]],
                    "sequence_id": window[non_empty],
                    "offset": (offset + start - share_start)[non_empty],
                    "ids": to_binary_column(ids, bounds_from_sizes(length[non_empty])),
                }

    input_df = queued_docs.select(
        "doc_id", "source", "queue", "lane", "forks", "position", "n_tokens", "ids"
    )
    return map_tasks(input_df, _PIECES_SCHEMA, split_partition)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split all documents into pieces that fill sequences of ``window`` tokens without gaps.

    A piece has doc_id, source, start and length (within the document's doc_tokens ids, which end
    with ``end_id``), sequence_id, offset (within the sequence) and ids (little-endian uint32). Only
    the last sequence may be short.

    ``weights`` are the target token shares per source; plan size is quadratic in their number. Each
    sequence matches them to within two tokens until a source is exhausted, after which the other
    shares grow. Unlisted and null sources share a queue that is scheduled last. By default every
    sequence follows the corpus distribution, and the shared queue holds the null source and any
    sources beyond the ``MAX_QUEUES`` largest. Each source in the shared queue gets its proportional
    share of that queue in every sequence, to within one token per fork of its ``Lane``.

    A null or empty text becomes the single token ``end_id``, and a long text spans multiple
    sequences. Rows with a null doc_id are dropped, the rest are deduplicated by doc_id, and other
    columns are ignored. Empty input gives empty output. The result does not depend on the input's
    order or partitioning.
    """
    if window < 1:
        raise ValueError("A sequence must hold at least one token")
    if weights is not None and min(weights.values(), default=0) < 0:
        raise ValueError("No weight may be below zero")
    id_type = narrowest_id_type(tokenizer_file, end_id)
    tokens = tokenize(deduplicate_by_id(docs), tokenizer_file, end_id, id_type)
    tokens, get_metrics = observe_metrics(tokens, n="sum(n_tokens)")
    tokens = scratch_table(tokens, compression="zstd")
    sources, sizes = _plan_queues(tokens, get_metrics()["n"] or 0, weights)
    shares = sizes if weights is None else [*map(weights.get, sources), 0]
    plan = Mixture.plan(sizes, np.array(shares, float), window)
    return _split_into_pieces(
        _assign_queue_positions(tokens, sources, sizes, seed), plan, id_type
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Build one row per sequence: sequence_id, n_tokens, binary ids, and piece doc_ids and offsets.

    A short sequence is padded to ``window`` ids, unless its length is a power of two.
    """
    parts_expr = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    sequences = aggregate(
        pieces, ["sequence_id"], n_tokens="sum(length)", parts=parts_expr
    )
    n_padding = f"IF(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    padding = (
        f"unhex(repeat('{np.array(pad_id, ID_TYPE).tobytes().hex()}', {n_padding}))"
    )
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        ids=f"concat(aggregate(parts.ids, X'', (head, part) -> concat(head, part)), {padding})",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )
