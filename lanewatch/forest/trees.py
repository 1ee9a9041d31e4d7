"""NumPy implementation of isolation trees (Liu, Ting and Zhou, ICDM 2008), run inside Spark tasks.

Spark handles sampling, grouping and distributed scoring; this module only processes one bundle of
small samples or one Arrow batch at a time.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1
EULER_GAMMA = 0.5772156649

# Trees are grown and scored in bundles, sized so a bundle's lookup tables fit in the CPU cache.
TREES_PER_BUNDLE = 25
_ROWS_PER_BATCH = 1024
_WORD_BITS = 64


class Nodes(NamedTuple):
    """Tree nodes in columnar form, with one array per column of the node table."""

    tree_id: np.ndarray
    node_no: np.ndarray
    node_depth: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Nodes":
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def take(self, selection: np.ndarray) -> "Nodes":
        return Nodes(*(column[selection] for column in self))


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow feature columns into a (rows, features) matrix."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of further splits needed to isolate one of ``n_rows`` rows."""
    n_clamped = np.maximum(n_rows, 2).astype(np.float64)
    estimate = (
        2 * (np.log(n_clamped - 1) + EULER_GAMMA) - 2 * (n_clamped - 1) / n_clamped
    )
    return np.where(n_rows > 2, estimate, n_rows - 1.0)


def grow_trees(
    samples: np.ndarray, rng: np.random.Generator
) -> tuple[Nodes, np.ndarray]:
    """Grow one tree per sample of a (trees, rows, features) array, breadth-first.

    Returns the nodes, with zero-based tree ids, and the row indices into the concatenated
    samples, ordered by leaf.
    """
    n_trees, sample_size, n_features = samples.shape
    values = samples.reshape(-1, n_features)
    max_depth = math.ceil(math.log2(sample_size))
    slots_per_tree = 2 << max_depth

    row_indices = np.arange(len(values))
    row_slots = row_indices // sample_size * slots_per_tree + 1
    levels, leaf_rows = [], []
    for depth in range(max_depth + 1):
        slots, starts, sizes = np.unique(
            row_slots, return_index=True, return_counts=True
        )
        lows = np.minimum.reduceat(values[row_indices], starts)
        highs = np.maximum.reduceat(values[row_indices], starts)
        is_splittable = lows < highs
        is_split = is_splittable.any(axis=1) & (depth < max_depth)

        feature = np.where(is_splittable, rng.random(is_splittable.shape), -1).argmax(
            axis=1
        )
        low, high = (bound[np.arange(len(slots)), feature] for bound in (lows, highs))
        fraction = rng.random(len(slots))
        threshold = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        levels.append(
            Nodes(
                *np.divmod(slots, slots_per_tree),
                node_depth=np.full(len(slots), depth),
                feature_no=np.where(is_split, feature, LEAF),
                threshold=np.where(is_split, threshold, 0.0),
                n_rows=sizes,
            )
        )

        is_active = is_split.repeat(sizes)
        goes_right = values[row_indices, feature.repeat(sizes)] > threshold.repeat(
            sizes
        )
        leaf_rows.append(row_indices[~is_active])
        row_slots = (row_slots + row_slots % slots_per_tree + goes_right)[is_active]
        sort_order = np.argsort(row_slots, kind="stable")
        row_indices = row_indices[is_active][sort_order]
        row_slots = row_slots[sort_order]
    return Nodes(*map(np.concatenate, zip(*levels))), np.concatenate(leaf_rows)


def _compute_leaf_bounds(
    nodes: Nodes, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (low, high] range of values that reach each leaf, per feature.

    ``nodes`` must be sorted by tree and node, with tree ids small enough to shift left by 32 bits.
    """
    slots = (nodes.tree_id << 32) + nodes.node_no
    parents = np.searchsorted(slots, (nodes.tree_id << 32) + nodes.node_no // 2)
    low = np.full((len(slots), n_features), -np.inf)
    high = np.full((len(slots), n_features), np.inf)
    for depth in range(1, nodes.node_depth.max() + 1):
        level = np.flatnonzero(nodes.node_depth == depth)
        low[level], high[level] = low[parents[level]], high[parents[level]]
        is_right = nodes.node_no[level] % 2 == 1
        for bound, mask, tighten in (
            (low, is_right, np.maximum),
            (high, ~is_right, np.minimum),
        ):
            parent = parents[level[mask]]
            bound_idx = level[mask], nodes.feature_no[parent]
            bound[bound_idx] = tighten(bound[bound_idx], nodes.threshold[parent])
    is_leaf = nodes.feature_no == LEAF
    return low[is_leaf], high[is_leaf]


class _LeafFinder:
    """Finds a row's leaf in every tree of a bundle at once, without traversing the trees.

    Each leaf maps to one bit. Each feature's thresholds divide its values into bins, and a bitset
    per bin records the reachable leaves. Intersecting a row's bitsets yields exactly one set bit
    per tree (see Lucchese et al., "QuickScorer", SIGIR 2015).
    """

    def __init__(self, nodes: Nodes, units_per_step: int) -> None:
        leaves = nodes.take(nodes.feature_no == LEAF)
        idx_in_tree = np.arange(len(leaves.tree_id)) - leaves.tree_id.searchsorted(
            leaves.tree_id
        )
        bit = idx_in_tree % _WORD_BITS
        word = np.cumsum(bit == 0) - 1
        mask = np.uint64(1) << bit.astype(np.uint64)
        n_words = word[-1] + 1

        self._reachable = []
        lows, highs = _compute_leaf_bounds(
            nodes, n_features=max(nodes.feature_no.max() + 1, 1)
        )
        for feature, (low, high) in enumerate(zip(lows.T, highs.T)):
            edges = np.unique(nodes.threshold[nodes.feature_no == feature])
            start_bin = edges.searchsorted(low, side="right")
            stop_bin = np.maximum(edges.searchsorted(high) + 1, start_bin)
            toggles = np.zeros((len(edges) + 2, n_words), np.uint64)
            np.bitwise_xor.at(toggles, (start_bin, word), mask)
            np.bitwise_xor.at(toggles, (stop_bin, word), mask)
            self._reachable.append((edges, np.bitwise_xor.accumulate(toggles)))

        # A word with no set bits maps to a trailing sentinel entry, which is always 0.
        self._word_starts = np.arange(n_words) * (_WORD_BITS + 1)
        self._path_lengths = np.zeros(n_words * (_WORD_BITS + 1), np.int64)
        adjustments = np.rint(
            expected_path_length(leaves.n_rows) * units_per_step
        ).astype(np.int64)
        scaled_depths = leaves.node_depth.astype(np.int64) * units_per_step
        self._path_lengths[self._word_starts[word] + bit] = scaled_depths + adjustments

    def add_path_lengths(
        self, columns: list[tuple[np.ndarray, np.ndarray]], totals: np.ndarray
    ) -> None:
        """Add path lengths to ``totals`` in place. Columns are (unique values, inverse indices)."""
        lookups = [
            (reachable, edges.searchsorted(uniques)[inverse])
            for (edges, reachable), (uniques, inverse) in zip(self._reachable, columns)
        ]
        for start in range(0, len(totals), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            bitsets = (
                reachable.take(bins[batch], axis=0) for reachable, bins in lookups
            )
            words = next(bitsets)
            for bitset in bitsets:
                words &= bitset
            words -= np.uint64(1)
            leaf_indices = np.bitwise_count(words) + self._word_starts
            totals[batch] += self._path_lengths.take(leaf_indices).sum(axis=1)


class Forest:
    """A fitted forest that scores feature matrices. Lookup tables are built lazily on first use."""

    def __init__(self, nodes: Nodes) -> None:
        nodes = nodes.take(np.lexsort((nodes.node_no, nodes.tree_id)))
        tree_ids, tree_indices = np.unique(nodes.tree_id, return_inverse=True)
        self.nodes = nodes._replace(tree_id=tree_indices)
        self.n_trees = len(tree_ids)
        self.usual_path = float(expected_path_length(nodes.n_rows.max(initial=1)))
        # Sum path lengths as fixed-point integers so the same leaves give bit-identical scores.
        self._units_per_step = 1 << (56 - self.n_trees.bit_length())

    def part(self, start: int, stop: int) -> "Forest":
        """Return a forest of the trees at positions [``start``, ``stop``), ordered by tree id."""
        return Forest(
            self.nodes.take((start <= self.nodes.tree_id) & (self.nodes.tree_id < stop))
        )

    @cached_property
    def _finders(self) -> list[_LeafFinder]:
        bundle_ids = self.nodes.tree_id // TREES_PER_BUNDLE
        return [
            _LeafFinder(self.nodes.take(bundle_ids == bundle_id), self._units_per_step)
            for bundle_id in np.unique(bundle_ids)
        ]

    def mean_paths(self, values: np.ndarray) -> np.ndarray:
        """Return each row's mean path length across the trees. Anomalies have shorter paths."""
        columns = [np.unique(column, return_inverse=True) for column in values.T]
        totals = np.zeros(len(values), np.int64)
        for finder in self._finders:
            finder.add_path_lengths(columns, totals)
        return totals / (self.n_trees * self._units_per_step)

    def raw_scores(self, values: np.ndarray) -> np.ndarray:
        """Score rows from -1 to 0; lower is more anomalous. A forest fit on one row gives -0.5."""
        if not self.usual_path:
            return np.full(len(values), -0.5)
        return -np.exp2(-self.mean_paths(values) / self.usual_path)
