"""A per-task cache from words to token ids, with constant-time lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lanewatch.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_from_sizes,
    from_binary_column,
    concat_ranges,
    mix64,
)
from lanewatch.llm.text import PREFIX_BYTE_MASKS, sliding_uint64_view

# A key packs the word's bytes and length into three 64-bit integers. Longer words are not cached.
_MAX_WORD_BYTES = 23
_MAX_IDS_PER_SLOT = 16


def _build_cache_keys(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the three parts of each word's key, and a mask of the words too long to cache."""
    data, offsets = from_binary_column(words, "u1")
    windows = sliding_uint64_view(np.pad(data, (0, _MAX_WORD_BYTES + 1)))
    lengths = np.diff(offsets)
    keys = [windows[offsets[:-1]] & PREFIX_BYTE_MASKS.take(lengths, mode="clip")]
    keys += [np.zeros(len(words), np.uint64), lengths.view(np.uint64) << 56]
    for key, part_offset in zip(keys[1:], (8, 16)):
        long_indices = np.flatnonzero(lengths > part_offset)
        byte_masks = PREFIX_BYTE_MASKS.take(
            lengths[long_indices] - part_offset, mode="clip"
        )
        key[long_indices] |= windows[offsets[long_indices] + part_offset] & byte_masks
    return keys, lengths > _MAX_WORD_BYTES


class WordCache:
    """A direct-mapped cache. Collisions evict the old entry, and lookups compare the whole word."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], id_type: str, n_slots: int
    ):
        """``encode`` maps distinct words to their token ids, as packed bytes of ``id_type``."""
        self._encode, self._id_type = encode, id_type
        # Each slot holds a key, then the offset and count of its token ids in 32 bits each.
        self._slots = np.zeros(n_slots, "V32")
        self._ids, self._n_ids = np.zeros(0, id_type), 0

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and the per-word offsets."""
        if self._n_ids > _MAX_IDS_PER_SLOT * len(self._slots):
            self._slots, self._n_ids = np.zeros_like(self._slots), 0
        keys, is_too_long = _build_cache_keys(words)
        hashes = mix64((keys[2] * GOLDEN_GAMMA + keys[1]) * GOLDEN_GAMMA + keys[0])
        slots = ((hashes >> 32) * len(self._slots) >> 32).view(np.int64)
        *cached_keys, spans = self._slots.take(slots).view(np.uint64).reshape(-1, 4).T
        misses = np.flatnonzero(
            np.any([is_too_long, *map(np.not_equal, cached_keys, keys)], axis=0)
        )

        uncached_words = words.take(misses).dictionary_encode()
        spans[misses] = self._add(uncached_words.dictionary)[
            uncached_words.indices.to_numpy()
        ]
        cacheable = misses[~is_too_long[misses]]
        entries = np.stack([part[cacheable] for part in (*keys, spans)], axis=1)
        self._slots[slots[cacheable]] = entries.ravel().view("V32")

        starts = (spans >> 32).view(np.int64)
        sizes = (spans & 0xFFFFFFFF).view(np.int64)
        return self._ids.take(concat_ranges(starts, sizes)), bounds_from_sizes(sizes)

    def _add(self, words: pa.Array) -> np.ndarray:
        ids, offsets = from_binary_column(self._encode(words), self._id_type)
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.pad(self._ids[:start], (0, len(ids) + start // 2))
        self._ids[start : self._n_ids] = ids
        return ((start + offsets[:-1]) << 32 | np.diff(offsets)).view(np.uint64)
