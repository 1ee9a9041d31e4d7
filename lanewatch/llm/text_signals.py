"""Document-level text quality signals for any language that separates words with spaces."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lanewatch.llm.arrays import list_sums, owners, run_bounds
from lanewatch.llm.text import NOT_ALPHANUMERIC, Words, as_bytes, shingle_hashes

# Each class yields one signal: the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\r\n",
    "stops": b".,;:?",
    "exclamations": b"!",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
REPETITION_SHINGLE_SIZES = (1, 2, 5)

SIGNALS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "stutter",
    *(
        f"{name}_{size}"
        for size in REPETITION_SHINGLE_SIZES
        for name in ("repeated", "commonest")
    ),
)


def _byte_signals(texts: pa.Array) -> list[np.ndarray]:
    counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(freqs * np.log2(freqs + (counts == 0))).sum(axis=1)
    return [
        *(
            freqs[:, list(byte_class)].sum(axis=1)
            for byte_class in BYTE_CLASSES.values()
        ),
        entropy,
    ]


def _repetition_ratios(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Return each text's duplicate shingle ratios: overall, and for its most frequent shingle."""
    shingles = shingle_hashes(hashes, size)
    ratios = np.zeros((2, len(bounds) - 1))
    for text_idx, (start, end) in enumerate(pairwise(bounds.tolist())):
        if (n := end - start - size + 1) > 1:
            runs = run_bounds(np.sort(shingles[start : start + n]))
            ratios[:, text_idx] = (n - len(runs) + 1) / n, (
                (runs[1:] - runs[:-1]).max() - 1
            ) / n
    return ratios


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text. Null or empty texts get all zeros."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    text_idx = owners(words.bounds)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return list_sums(values, words.bounds) / np.maximum(words.counts, 1)

    return np.column_stack(
        [
            *_byte_signals(texts),
            np.log1p(words.counts),
            np.log1p(mean_per_text(words.lengths)),
            mean_per_text(words.lengths <= 3),
            mean_per_text(words.lengths >= 16),
            mean_per_text(repeats_previous),
            *(
                ratio
                for size in REPETITION_SHINGLE_SIZES
                for ratio in _repetition_ratios(hashes, words.bounds, size)
            ),
        ]
    )
