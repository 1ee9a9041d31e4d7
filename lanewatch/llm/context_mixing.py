"""Score texts by their code length in bits, using online logistic context mixing.

Each text is coded bit by bit as UTF-8, with A to Z lower-cased and an end marker appended. As in
the PAQ compressors (Mahoney, "Adaptive Weighing of Context Models", 2005), there are three layers:

1. Five predictors look up how often 0 and 1 followed their context in the training corpus. The
   contexts are the last one to four bytes and the current word prefix, each with its own counts.
2. A mixer sums their log odds using one of four weight sets. A gate selects the set based on which
   of the two longest contexts are confident.
3. A refiner passes the mixed log odds through an adaptive, piecewise linear map.

The mixer and refiner learn online. They are reset for every text, and take a gradient step after
coding each ``BYTES_PER_STEP`` bytes, so no score depends on any other scored text.

The counts grow with the corpus. See ``context_counts`` for how they are stored and for the
definitions of keys and votes (quantized per-bit log odds).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lanewatch.llm.arrays import GOLDEN_GAMMA, bounds_from_sizes, run_bounds, mix64
from lanewatch.llm.context_counts import (
    LOG_ODDS_UNIT,
    Arrays,
    ContextCounts,
    look_up,
    sum_by_key,
    unpack_column,
)
from lanewatch.llm.tasks import (
    Batches,
    Columns,
    map_tasks,
    slice_batches,
    iter_group_batches,
)
from lanewatch.llm.text import PREFIX_BYTE_MASKS, SPACE, as_bytes, sliding_uint64_view
from lanewatch.operators.frames import aggregate, derive, project

ORDERS = (1, 2, 3, 4)
N_PREDICTORS = len(ORDERS) + 1
N_GATES = 4

# Breakpoints of the refiner's piecewise linear map, in log odds. The map is flat beyond the last.
KNOTS = (2.0, 5.0, 20.0)

# This byte never occurs in valid UTF-8.
END_MARK = 0xFF

# Counts are partitioned and texts are hashed into blocks: one of each per this many bytes of text.
BYTES_PER_GROUP = 2 << 20
MIN_GROUPS = 1024

BYTES_PER_STEP = 128
CONFIDENT_LOG_ODDS = 2.0
INITIAL_WEIGHTS = (0.15, 0.15, 0.2, 0.25, 0.3)
INITIAL_SLOPES = (0.0, 0.0, 1.0)
MIXER_RATE = 0.08
REFINER_RATE = 0.03
GRADIENT_FLOOR = 30.0

# Texts of similar length are batched together; a large slice has enough texts of every length.
_TEXTS_AT_ONCE = 64
_BYTES_PER_SLICE = 8 << 20
_BYTES_COUNTED_AT_ONCE = 1 << 21
_BYTES_PER_RUN = 1 << 14
_BYTES_LOOKED_AHEAD = 1 << 18
_BYTES_PER_ROW = 64

# Salts make the same context hash differently for each predictor.
_SALTS = mix64(np.arange(1, N_PREDICTORS + 1, dtype=np.uint64))

# Lookup table of the odds against a bit, for log odds from -30 to 30. Faster than calling exp.
_STEPS_PER_LOG_ODDS = 256
_EVEN_ODDS_INDEX = 30 * _STEPS_PER_LOG_ODDS
_ODDS_AGAINST = np.float32(np.exp(np.linspace(30, -30, 2 * _EVEN_ODDS_INDEX + 1)))


@dataclass(frozen=True)
class _Tape:
    """A byte buffer of concatenated texts, each padded on both sides with end markers."""

    data: np.ndarray
    starts: np.ndarray
    n_symbols: np.ndarray
    # Length of the current word prefix, including its leading space, capped at eight bytes.
    word_reach: np.ndarray
    is_coded: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tape":
        encoded_texts = as_bytes(texts)
        marker = bytes([END_MARK])
        padded = (
            (marker * 8).join([b"", *encoded_texts, marker * BYTES_PER_STEP]).lower()
        )
        data = np.frombuffer(padded, np.uint8)
        sizes = np.array([len(text) for text in encoded_texts])
        is_word_byte = data > SPACE
        in_same_word = np.ones(len(data), bool)
        prefix_lengths = np.ones(len(data), np.uint8)
        for lag in range(1, 8):
            in_same_word[lag:] &= is_word_byte[:-lag]
            prefix_lengths += in_same_word
        starts = bounds_from_sizes(sizes + 8)[:-1]
        is_coded = np.zeros(len(data) - 8, bool)
        for start, size in zip(starts.tolist(), sizes.tolist()):
            is_coded[start : start + size + 1] = True
        return cls(data, starts, sizes + 1, prefix_lengths, is_coded)

    @property
    def columns(self) -> list[np.ndarray]:
        """Each byte, its eight preceding bytes as a uint64, and its word prefix length.

        The padding before the first text is skipped.
        """
        return [self.data[8:], sliding_uint64_view(self.data)[:-1], self.word_reach[8:]]

    def coded_runs(self) -> Iterator[list[np.ndarray]]:
        """Yield ``columns`` in chunks of bounded size, filtered to the coded bytes."""
        columns, is_coded = self.columns, self.is_coded
        for start in range(0, len(is_coded), _BYTES_COUNTED_AT_ONCE):
            chunk = slice(start, start + _BYTES_COUNTED_AT_ONCE)
            yield [column[chunk][is_coded[chunk]] for column in columns]


def _context_keys(
    predictor: int, symbols: np.ndarray, history: np.ndarray, reach: np.ndarray
) -> np.ndarray:
    """Compute the key of each byte from its context for the given predictor."""
    keys = history >> 64 - 8 * [*ORDERS, reach][predictor]
    keys += _SALTS[predictor]
    keys *= GOLDEN_GAMMA
    keys.view(np.uint8)[..., ::8] = symbols
    return keys


def _count_contexts(buffer: _Tape) -> Iterator[Arrays]:
    """Yield keys and counts for all coded bytes, aggregating each order from the next higher one."""
    max_order_mask = ~PREFIX_BYTE_MASKS[8 - max(ORDERS)]
    for symbols, history, prefix_lengths in buffer.coded_runs():
        ngrams, counts = np.unique(
            history & max_order_mask | symbols, return_counts=True
        )
        for predictor, order in reversed([*enumerate(ORDERS)]):
            if order < max(ORDERS):
                ngrams, counts = sum_by_key(
                    ngrams & (~PREFIX_BYTE_MASKS[8 - order] | 0xFF), counts
                )
            yield _context_keys(
                predictor, ngrams.astype(np.uint8), ngrams, prefix_lengths
            ), counts
        yield np.unique(
            _context_keys(len(ORDERS), symbols, history, prefix_lengths),
            return_counts=True,
        )


def _rare_keys(buffer: _Tape, frequent_table: np.ndarray) -> Iterator[Arrays]:
    """Yield the keys missing from ``frequent_table`` with their text indices, deduplicated."""
    columns = buffer.columns
    for predictor in range(N_PREDICTORS):
        rare_keys, positions = [], []
        for start in range(0, len(buffer.is_coded), _BYTES_PER_RUN):
            chunk = slice(start, start + _BYTES_PER_RUN)
            keys = _context_keys(predictor, *(column[chunk] for column in columns))
            misses = np.flatnonzero(
                look_up(frequent_table, keys)[1] & buffer.is_coded[chunk]
            )
            rare_keys.append(keys[misses])
            positions.append(start + misses)
        keys = np.concatenate(rare_keys)
        text_indices = (
            np.searchsorted(buffer.starts, np.concatenate(positions), "right") - 1
        )
        is_first = ~pd.Index(keys ^ mix64(text_indices.view(np.uint64))).duplicated()
        yield keys[is_first], text_indices[is_first]


class _Mixers:
    """Mixer and refiner state for a batch of texts, ordered by descending length."""

    def __init__(self, n_texts: int):
        self._weights = np.tile(np.float32(INITIAL_WEIGHTS), (n_texts, N_GATES, 1))
        self._slopes = np.tile(np.float32(INITIAL_SLOPES), (n_texts, 1))
        self._weight_squares = np.full_like(self._weights, GRADIENT_FLOOR)
        self._slope_squares = np.full_like(self._slopes, GRADIENT_FLOOR)

    def code(self, votes: np.ndarray) -> np.ndarray:
        """Return each text's code length in bits for one step, and update the mixer and refiner.

        ``votes`` is indexed by predictor, text and bit.
        """
        n_texts = votes.shape[1]
        scale = np.float32(LOG_ODDS_UNIT)
        is_confident = (np.abs(votes[-2:]) >= round(CONFIDENT_LOG_ODDS / scale)).view(
            np.int8
        )
        gate = is_confident[0] + 2 * is_confident[1]
        gate_mask = (gate[:, None] == np.arange(N_GATES, dtype=np.int8)[:, None]).view(
            np.int8
        )
        gate_mask = gate_mask.astype(np.float32)
        inputs = votes.swapaxes(0, 1).astype(np.float32, "C")
        mixed = np.einsum(
            "tgb,tgb->tb", (self._weights[:n_texts] * scale) @ inputs, gate_mask
        )

        ramps = np.empty((len(KNOTS), *mixed.shape), np.float32)
        for ramp, knot in zip(ramps, KNOTS):
            mixed.clip(-knot, knot, out=ramp)
        refined = np.einsum(
            "tk,ktb->tb", self._slopes[:n_texts] * _STEPS_PER_LOG_ODDS, ramps
        )
        np.rint(refined, out=refined)
        refined += _EVEN_ODDS_INDEX
        error = _ODDS_AGAINST.take(refined.astype(np.intp), mode="clip")
        inverse_prob = error + 1
        error /= inverse_prob

        gate_mask *= error[:, None]
        weight_gradient = np.vecdot(gate_mask[:, :, None], inputs[:, None]) * scale
        slope_gradient = np.vecdot(error[:, None], ramps.swapaxes(0, 1))
        self._step(self._weights, self._weight_squares, weight_gradient, MIXER_RATE)
        self._step(self._slopes, self._slope_squares, slope_gradient, REFINER_RATE)
        # Take one logarithm per eight bits; a product of eight terms cannot overflow a double.
        return np.log2(
            inverse_prob.reshape(n_texts, 8, -1).prod(axis=1, dtype=float)
        ).sum(axis=1)

    @staticmethod
    def _step(
        params: np.ndarray,
        sum_squares: np.ndarray,
        gradient: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply an AdaGrad update in place. Its step size stays bounded on any text."""
        sum_squares[: len(gradient)] += gradient**2
        params[: len(gradient)] += (
            learning_rate * gradient / np.sqrt(sum_squares[: len(gradient)])
        )


def _iter_votes(
    buffer: _Tape,
    step_offsets: list[np.ndarray],
    frequent_table: np.ndarray,
    rare_votes: pd.Series,
) -> Iterator[np.ndarray]:
    """Yield the votes at each step's buffer offsets, indexed by predictor, text and byte.

    Lookups are batched across steps, one predictor at a time, to keep its common keys in CPU cache.
    """
    windows = [sliding_window_view(column, BYTES_PER_STEP) for column in buffer.columns]
    bounds = bounds_from_sizes([*map(len, step_offsets)])
    chunk_size = _BYTES_PER_RUN // BYTES_PER_STEP
    for first_step, end_step in pairwise(
        run_bounds(bounds[:-1] * BYTES_PER_STEP // _BYTES_LOOKED_AHEAD)
    ):
        offsets = np.concatenate(step_offsets[first_step:end_step])
        is_coded = sliding_window_view(buffer.is_coded, BYTES_PER_STEP)[offsets]
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(offsets), chunk_size)
        ]
        columns = [[column[offsets[chunk]] for column in windows] for chunk in chunks]
        votes = np.empty((N_PREDICTORS, len(offsets), BYTES_PER_STEP), np.uint64)
        miss_positions, rare_keys = [], []
        for predictor in range(N_PREDICTORS):
            for chunk, chunk_columns in zip(chunks, columns):
                keys = _context_keys(predictor, *chunk_columns)
                votes[predictor, chunk], is_miss = look_up(frequent_table, keys)
                misses = np.flatnonzero(is_miss & is_coded[chunk])
                miss_positions.append(
                    misses + (predictor * len(offsets) + chunk.start) * BYTES_PER_STEP
                )
                rare_keys.append(keys.take(misses))
        rare_indices = rare_votes.index.get_indexer(np.concatenate(rare_keys))
        if (rare_indices < 0).any():
            raise RuntimeError(
                "The documents changed between two reads; score a written table"
            )
        votes.put(np.concatenate(miss_positions), rare_votes.to_numpy()[rare_indices])
        yield from np.split(
            votes, bounds[first_step + 1 : end_step] - bounds[first_step], axis=1
        )


def _total_bits(
    texts: pa.Array, frequent_table: np.ndarray, rare_votes: pd.Series
) -> np.ndarray:
    """Return each text's code length in bits.

    ``rare_votes`` maps the keys missing from ``frequent_table`` to their votes.
    """
    buffer = _Tape.of(texts)
    bits = np.zeros(len(texts))
    longest_first = np.argsort(-buffer.n_symbols)
    for batch_start in range(0, len(texts), _TEXTS_AT_ONCE):
        text_indices = longest_first[batch_start : batch_start + _TEXTS_AT_ONCE]
        starts, sizes = buffer.starts[text_indices], buffer.n_symbols[text_indices]
        text_offsets = range(0, sizes[0], BYTES_PER_STEP)
        step_offsets = [starts[sizes > offset] + offset for offset in text_offsets]
        mixers, batch_bits, sizes = (
            _Mixers(len(text_indices)),
            np.zeros(len(text_indices)),
            sizes.tolist(),
        )
        for offset, votes in zip(
            text_offsets, _iter_votes(buffer, step_offsets, frequent_table, rare_votes)
        ):
            n_texts = len(sizes)
            # Zero the votes past a text's end so that padding has no gradient. Each padding bit
            # then adds exactly one bit to the code length, which is subtracted here.
            while sizes and (n_remaining := sizes[-1] - offset) <= BYTES_PER_STEP:
                sizes.pop()
                votes[:, len(sizes), n_remaining:] = 0
                batch_bits[len(sizes)] -= 8 * (BYTES_PER_STEP - n_remaining)
            batch_bits[:n_texts] += mixers.code(
                votes.view(np.int8).reshape(N_PREDICTORS, n_texts, -1)
            )
        bits[text_indices] = batch_bits
    return np.maximum(bits, 0)


def _compute_group_count(docs: DataFrame) -> int:
    size_expr = f"sum(coalesce(octet_length(string(text)), 0) + {_BYTES_PER_ROW}L)"
    return max(
        (aggregate(docs, n=size_expr).first().n or 0) // BYTES_PER_GROUP, MIN_GROUPS
    )


def _slice_on_block_boundaries(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into large batches without splitting any block."""
    blocks, n_bytes = [], 0
    for block in iter_group_batches(batches, ["block"]):
        blocks.append(block)
        n_bytes += block["doc"].nbytes + block["keys"].nbytes // 8
        if n_bytes >= _BYTES_PER_SLICE:
            merged = pa.concat_batches(blocks)
            blocks = []
            n_bytes = 0
            yield merged
    if blocks:
        yield pa.concat_batches(blocks)


@dataclass(frozen=True)
class ContextMixer:
    """A trained context mixing model, holding the counts of every context in the training texts."""

    _counts: ContextCounts

    @classmethod
    def fit(cls, docs: DataFrame, table_bits: int = 22) -> "ContextMixer":
        """Count the contexts of every byte in the ``text`` column, treating null as empty.

        Frequent keys are broadcast in at most ``2 ** table_bits`` slots of 16 bytes. This affects
        performance only, not scores. A model fitted on no rows scores exactly eight bits per byte.
        """
        if table_bits < 1:
            raise ValueError("table_bits must be at least 1")

        def count_keys(batches: Batches) -> Iterator[Arrays]:
            for batch in slice_batches(batches, max_bytes=_BYTES_PER_SLICE):
                yield from _count_contexts(_Tape.of(batch["text"]))

        texts = project(docs, text="string(text)")
        return cls(
            ContextCounts.of(texts, count_keys, _compute_group_count(texts), table_bits)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add bits, n_bytes (including the end marker), bits_per_byte and log10_probability columns.

        Existing columns with those names are replaced. A null or empty text is scored as just the
        end marker, long texts are not truncated, and identical texts get the same score. Empty
        input gives empty output. ``docs`` is read three times, and shuffled once to co-locate each
        row with the votes of its rare keys.
        """
        broadcast_table = self._counts.frequent

        def get_requests(batches: Batches) -> Iterator[Arrays]:
            for batch in slice_batches(batches):
                blocks = batch["block"].to_numpy().astype("<i4")
                for keys, text_indices in _rare_keys(
                    _Tape.of(batch["text"]), broadcast_table.value
                ):
                    yield keys, blocks[text_indices]

        def score_batches(batches: Batches) -> Iterator[Columns]:
            for batch in _slice_on_block_boundaries(batches):
                keys, first_indices = np.unique(
                    unpack_column(batch, "keys"), return_index=True
                )
                rare_votes = pd.Series(
                    unpack_column(batch, "votes")[first_indices], keys
                )
                rows = batch["doc"].drop_null()
                yield {
                    "doc": rows,
                    "bits": _total_bits(
                        rows.field("text"), broadcast_table.value, rare_votes
                    ),
                }

        # Include the id in the hash so that heavily duplicated texts do not skew a single block.
        hash_columns = "doc_id, text" if "doc_id" in docs.columns else "text"
        block_expr = f"pmod(xxhash64({hash_columns}), {_compute_group_count(docs)})"
        votes_df = self._counts.answers(
            project(docs, "text", block=block_expr), get_requests
        )
        input_df = docs.drop("bits")
        combined_df = project(input_df, block=block_expr, doc="struct(*)").unionByName(
            votes_df, True
        )
        sorted_df = combined_df.repartition("block").sortWithinPartitions("block")
        scored_df = map_tasks(
            sorted_df,
            f"doc struct<{input_df.schema.toDDL()}>, bits double",
            score_batches,
        )
        with_size_df = derive(
            scored_df.select("doc.*", "bits"),
            n_bytes="coalesce(octet_length(text), 0) + 1L",
        )
        return derive(
            with_size_df,
            bits_per_byte="bits / n_bytes",
            log10_probability="-bits * log10(2)",
        )
