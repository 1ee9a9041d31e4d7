"""Flat array representations of text batches: bytes, words, and 64-bit word and shingle hashes.

All operations work on UTF-8 bytes, lowercase only A to Z, and treat null text as empty.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lanewatch.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_from_sizes,
    list_sums,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")

# Word separators. NOT_ALPHANUMERIC is every ASCII character except letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = NOT_ALPHANUMERIC + string.digits.encode()

# PREFIX_BYTE_MASKS[n] selects the first n bytes of a little-endian uint64.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text, without UTF-8 validation."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is bytes i to i + 7 as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts.

    ``data`` holds the lowercased texts with separators replaced by spaces, padded with one space
    before each text and eight after the last. Text i spans words ``bounds[i]`` to
    ``bounds[i + 1] - 1``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        parts = as_bytes(texts)
        data = np.frombuffer(
            b" ".join([b"", *parts, b" " * 7]).translate(table), np.uint8
        )
        in_word = data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        text_starts = bounds_from_sizes([len(part) + 1 for part in parts])
        return cls(
            data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def passage(self, first: int, last: int) -> bytes:
        """Return words ``first`` to ``last`` (inclusive) of the batch, joined by single spaces."""
        span = self.data[self.starts[first] : self.starts[last] + self.lengths[last]]
        return b" ".join(span.tobytes().split())

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a uint64, zero-padding shorter words."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.heads() + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_idx = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offset = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = self._read(
            self.starts[word_idx] + offset, self.lengths[word_idx] - offset
        )
        tail_blocks = mix64(tail_blocks + offset.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += list_sums(
            tail_blocks, bounds_from_sizes(n_tail_blocks), np.uint64
        )
        return mix64(hashes)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sliding_uint64_view(self.data)[starts] & PREFIX_BYTE_MASKS.take(
            lengths, mode="clip"
        )


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` words. The caller must handle text boundaries."""
    n_shingles = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_shingles]
    return mix64(hashes)
