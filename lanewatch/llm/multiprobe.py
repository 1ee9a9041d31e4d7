"""LSH tables based on Gaussian (2-stable) projections, and their multi-probe sequence.

The tables follow Datar et al. (2004) and the probe sequence Lv et al., "Multi-Probe LSH" (2007).
A table quantizes each projection into fixed-width slots; a bucket is one slot per projection. A
point near a query is most likely in the query's own bucket, or just across the slot boundaries
closest to the query.
"""

import heapq
from dataclasses import dataclass

import numpy as np


def generate_perturbations(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return the best perturbation sets, in order, as 0/1 masks of slot boundaries to cross.

    The first set is empty. Boundaries are indexed by distance from the query, so boundary j and the
    j-th from the end belong to the same slot and are never both crossed. A set's cost is the sum of
    its boundaries' expected squared distances; a higher cost means a lower success probability.
    """
    rank = np.arange(1, n_hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (n_hashes + 1) + near_costs)[::-1]]
    ).tolist()
    last_boundary = len(costs) - 1

    perturbations = [()]
    heap = [(costs[0], (0,))] if n_hashes else []
    while heap and len(perturbations) < n_probes:
        cost, boundaries = heapq.heappop(heap)
        if all(last_boundary - boundary not in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
        if (farthest := boundaries[-1]) < last_boundary:
            expand_cost = cost + costs[farthest + 1]
            heapq.heappush(heap, (expand_cost, (*boundaries, farthest + 1)))
            heapq.heappush(
                heap, (expand_cost - costs[farthest], (*boundaries[:-1], farthest + 1))
            )
    masks = np.zeros((len(perturbations), len(costs)), np.int64)
    for mask, boundaries in zip(masks, perturbations):
        mask[list(boundaries)] = 1
    return masks


@dataclass(frozen=True)
class HashTables:
    """Multi-probe LSH tables.

    A bucket key is linear in its slots, so crossing a boundary adds or subtracts a constant.
    """

    directions: np.ndarray
    shifts: np.ndarray
    slot_keys: np.ndarray
    table_keys: np.ndarray
    crossed: np.ndarray

    @classmethod
    def draw(
        cls,
        n_dims: int,
        n_tables: int,
        n_hashes: int,
        width: float,
        n_probes: int,
        seed: int,
    ) -> "HashTables":
        """Generate random tables. With no hashes a table has one bucket, so the search is exact."""
        rng = np.random.default_rng(seed)
        keys = rng.integers(1 << 63, size=(n_tables, n_hashes + 1))
        return cls(
            rng.standard_normal((n_dims, n_tables * n_hashes)) / width,
            rng.random((n_tables, n_hashes)),
            keys[:, 1:],
            keys[:, 0],
            generate_perturbations(n_hashes, n_probes),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys, indexed by point and table."""
        return self._locate(points)[0]

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, indexed by point and table, most likely first."""
        keys, fractions = self._locate(points)
        order = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        near_deltas = np.where(fractions < 0.5, -self.slot_keys, self.slot_keys)
        deltas = np.take_along_axis(near_deltas, order, axis=2)
        return (
            keys[..., None]
            + np.concatenate([deltas, -deltas[..., ::-1]], axis=2) @ self.crossed.T
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coords = (points @ self.directions).reshape(
            len(points), *self.shifts.shape
        ) + self.shifts
        slots = np.floor(coords)
        keys = (slots.astype(np.int64) * self.slot_keys).sum(axis=2) + self.table_keys
        return keys, coords - slots
