"""MinHash signatures over word shingles, and document comparison within a bounded cell."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from lanewatch.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    to_list_column,
    from_binary_column,
    mix64,
)
from lanewatch.llm.tasks import Columns
from lanewatch.llm.text import Words, shingle_hashes

# Maximum false negative rate for a pair exactly at the threshold. Applies separately to LSH
# banding and to the signature check.
MAX_MISS_RATE = 5e-6

_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class MinHash:
    """Hash functions with LSH banding and a signature check tuned to a similarity threshold."""

    shingle_words: int
    threshold: Fraction
    multipliers: np.ndarray
    addends: np.ndarray
    rows_per_band: int
    min_agreement: int

    @classmethod
    def of(
        cls, shingle_words: int, threshold: float, n_hashes: int, seed: int
    ) -> "MinHash":
        """Create a hasher with the longest bands and strictest check within ``MAX_MISS_RATE``."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )
        band_sizes = [
            size
            for size in range(1, n_hashes + 1)
            if (1 - threshold**size) ** (n_hashes // size) <= MAX_MISS_RATE
        ]
        if not band_sizes:
            raise ValueError(
                f"{n_hashes} hashes are too few for a threshold of {threshold}"
            )
        jaccard = Fraction(threshold).limit_denominator(10_000)
        binomial_cdf = accumulate(
            math.comb(n_hashes, n) * jaccard**n * (1 - jaccard) ** (n_hashes - n)
            for n in range(n_hashes + 1)
        )
        min_agreement = next(
            n for n, prob in enumerate(binomial_cdf) if prob > MAX_MISS_RATE
        )
        coeffs = np.random.default_rng(seed).integers(
            1 << 32, size=(2, n_hashes), dtype=np.uint32
        )
        return cls(
            shingle_words,
            jaccard,
            coeffs[0] | 1,
            coeffs[1],
            max(band_sizes),
            min_agreement,
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = Words.of(texts)
        hashes, size = words.hashes(), self.shingle_words
        shingles = shingle_hashes(hashes, size)
        return [
            (
                distinct(shingles[start : end - size + 1])
                if end - start >= size
                else shingle_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's minimum under each hash function ``a * x + b`` mod 2^32, with a odd."""
        min_hashes = np.full(len(self.multipliers), 0xFFFFFFFF, np.uint32)
        keys = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashed = keys[start : start + _SHINGLES_PER_BATCH] * self.multipliers
            hashed += self.addends
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        return min_hashes

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Compute each document's shingle count, set digest, band keys and 8-bit MinHash values."""
        sets = self.shingle_sets(docs["text"])
        signatures = np.stack([self.signature(shingles) for shingles in sets])
        n_bands = signatures.shape[1] // self.rows_per_band
        band_keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows_per_band):
            band_keys = mix64(
                band_keys + signatures[:, row * n_bands : (row + 1) * n_bands]
            )
        return {
            "doc_id": docs["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [blake2b(shingles, digest_size=16).digest() for shingles in sets],
            "buckets": to_list_column(
                band_keys.ravel().view(np.int64), np.arange(len(sets) + 1) * n_bands
            ),
            "signature": [
                min_hashes.tobytes() for min_hashes in signatures.astype(np.uint8)
            ],
        }

    def screen(self, cell: pa.RecordBatch) -> np.ndarray:
        """Return a mask of documents that pass the signature check against another component."""
        has_candidate = np.zeros(len(cell), bool)
        for probe, candidates in self._likely_partners(
            cell, cell["component"].to_numpy()
        ):
            has_candidate[probe] = has_candidate[candidates] = True
        return has_candidate

    def link(self, cell: pa.RecordBatch) -> Columns:
        """Merge a cell's components using candidate pairs verified by exact Jaccard similarity.

        Already connected pairs are skipped, so n near-duplicates cost about n comparisons.
        """
        old_labels = cell["component"].to_numpy()
        labels = old_labels.copy()
        shingles, bounds = from_binary_column(cell["shingles"], "<u8")
        encoded = pa.array(shingles).dictionary_encode()
        sets = np.split(encoded.indices.to_numpy().astype(np.intp), bounds[1:-1])
        last_probe_by_shingle = np.full(len(encoded.dictionary), -1, np.int32)
        numerator, denominator = self.threshold.as_integer_ratio()
        for probe, candidates in self._likely_partners(cell, labels):
            last_probe_by_shingle[sets[probe]] = probe
            for candidate in candidates.tolist():
                if labels[candidate] == labels[probe]:
                    continue
                n_intersection = np.count_nonzero(
                    last_probe_by_shingle[sets[candidate]] == probe
                )
                n_union = len(sets[probe]) + len(sets[candidate]) - n_intersection
                if n_intersection * denominator >= n_union * numerator:
                    min_label, max_label = sorted((labels[probe], labels[candidate]))
                    labels[labels == max_label] = min_label
        merged, first_indices = np.unique(
            old_labels[labels != old_labels], return_index=True
        )
        return {
            "node": merged,
            "component": labels[labels != old_labels][first_indices],
        }

    def _likely_partners(
        self, cell: pa.RecordBatch, components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with probed documents in other components with similar signatures."""
        signatures = from_binary_column(cell["signature"], "u1")[0].reshape(
            len(cell), -1
        )
        is_probed = np.array(cell["is_probed"].to_pylist())
        for probe in np.flatnonzero(cell["probes"].to_pylist()):
            is_probed[probe] = False
            targets = np.flatnonzero(is_probed & (components != components[probe]))
            agreement = (signatures[targets] == signatures[probe]).sum(
                axis=1, dtype=np.int32
            )
            if len(candidates := targets[agreement >= self.min_agreement]):
                yield probe, candidates
