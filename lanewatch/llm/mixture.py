"""Deficit round-robin scheduling that allocates each window's tokens across queues.

Each window credits every queue with its quantum, its share of the window. Queues spend their credit
in order, in whole tokens, and the remainder (the deficit) carries over to the next window. Quanta
are multiples of ``1 / CYCLE_WINDOWS`` tokens, so all deficits return to zero after that many
windows and the schedule repeats. The plan therefore stays small for any number of windows: one
repeated cycle and one partial cycle per exhausted queue. Any task can look up the scheduler state
at a given window, regardless of which partitions hold the earlier windows.
"""

from typing import NamedTuple

import numpy as np

from lanewatch.llm.arrays import bounds_from_sizes

CYCLE_WINDOWS = 128


def _compute_quanta(
    weights: np.ndarray, is_active: np.ndarray, window: int
) -> np.ndarray:
    """Return each active queue's tokens per cycle.

    Zero-weight queues get a share only when no other queue is active.
    """
    shares = (
        weights * is_active if weights[is_active].any() else is_active.astype(float)
    )
    ends = np.cumsum(shares)
    return np.diff(
        np.rint(ends / ends[-1] * window * CYCLE_WINDOWS).astype(np.int64), prepend=0
    )


def _allocate_in_order(requested: np.ndarray, capacity: int) -> np.ndarray:
    """Allocate the requested tokens in queue order, up to a total of ``capacity``."""
    return np.diff(np.minimum(np.cumsum(requested), capacity), prepend=0)


def _schedule_cycle(
    quanta: np.ndarray, remaining: np.ndarray, window: int
) -> np.ndarray:
    """Return one cycle's token counts by window and queue, stopping once a queue is exhausted."""
    deficits = np.zeros_like(quanta)
    remaining = remaining.copy()
    allocs = []
    n_active = np.count_nonzero(remaining)
    while len(allocs) < CYCLE_WINDOWS and np.count_nonzero(remaining) == n_active:
        deficits += quanta
        alloc = _allocate_in_order(np.maximum(deficits // CYCLE_WINDOWS, 0), window)
        # Rounding down leaves a few tokens. Advance them to the queues with the largest deficits.
        alloc[
            np.argsort(alloc * CYCLE_WINDOWS - deficits, kind="stable")[
                : window - alloc.sum()
            ]
        ] += 1
        alloc = np.minimum(alloc, remaining)
        for can_backfill in (quanta > 0, quanta == 0):
            alloc += _allocate_in_order(
                (remaining - alloc) * can_backfill, window - alloc.sum()
            )
        deficits -= alloc * CYCLE_WINDOWS
        remaining -= alloc
        allocs.append(alloc)
    return np.array(allocs)


def _mul_div(values: np.ndarray, multiplier: int, divisor: int) -> np.ndarray:
    """Compute ``values * multiplier // divisor`` without overflowing the intermediate product."""
    fits = int(np.abs(values).max(initial=0)) * multiplier < 1 << 63
    return ((values if fits else values.astype(object)) * multiplier // divisor).astype(
        np.int64
    )


class Mixture(NamedTuple):
    """A schedule of phases that each repeat one cycle. A *turn* is one window of a cycle."""

    # Per phase: its first window, and each queue's cumulative token count before it.
    first_windows: np.ndarray
    served_before: np.ndarray
    # The bounds of each phase's turns, and each queue's cumulative token count before each turn.
    turn_bounds: np.ndarray
    taken_before: np.ndarray
    # Each queue's start offset within the window, by turn.
    offsets: np.ndarray

    @classmethod
    def plan(cls, n_tokens: np.ndarray, weights: np.ndarray, window: int) -> "Mixture":
        """Schedule all ``n_tokens`` of each queue. Every window but the last is full.

        When a queue is exhausted, the others backfill that window and split its share from then on.
        """
        remaining = n_tokens.astype(np.int64)
        cycles, n_windows, served = [], [], []
        while remaining.any():
            cycle = _schedule_cycle(
                _compute_quanta(weights, remaining > 0, window), remaining, window
            )
            cycle_tokens = cycle.sum(axis=0)
            n_repeats = (
                remaining[cycle_tokens > 0] // cycle_tokens[cycle_tokens > 0]
            ).min()
            cycles.append(cycle)
            n_windows.append(n_repeats * len(cycle))
            served.append(n_tokens - remaining)
            remaining = remaining - n_repeats * cycle_tokens
        allocs = np.concatenate([np.zeros((1, len(remaining)), np.int64), *cycles])
        return cls(
            bounds_from_sizes(n_windows)[:-1],
            np.array(served),
            bounds_from_sizes([len(cycle) for cycle in cycles]),
            np.cumsum(allocs, axis=0),
            (np.cumsum(allocs, axis=1) - allocs)[1:],
        )

    def window_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Map token positions in the queue to window indices."""
        served = self.served_before[:, queue]
        taken = self.taken_before[:, queue]
        phase = np.searchsorted(served, positions, "right") - 1
        start = self.turn_bounds[phase]
        end = self.turn_bounds[phase + 1]
        n_cycles, remainder = np.divmod(
            positions - served[phase], taken[end] - taken[start]
        )
        turn = np.searchsorted(taken, taken[start] + remainder, "right") - 1
        return self.first_windows[phase] + n_cycles * (end - start) + turn - start

    def share_of(self, queue: int, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the queue's token range per window as (start, end, offset in the window)."""
        served = self.served_before[:, queue]
        taken = self.taken_before[:, queue]
        phase = np.searchsorted(self.first_windows, windows, "right") - 1
        start = self.turn_bounds[phase]
        end = self.turn_bounds[phase + 1]
        n_cycles, remainder = np.divmod(
            windows - self.first_windows[phase], end - start
        )
        base = served[phase] + n_cycles * (taken[end] - taken[start]) - taken[start]
        turn = start + remainder
        return base + taken[turn], base + taken[turn + 1], self.offsets[turn, queue]


class Lane(NamedTuple):
    """One source's portion of a queue, which any number of sources may share.

    A shared queue is a binary tree with one source per leaf. Each fork interleaves its two subtrees
    in proportion to their token counts, so neither deficit ever reaches a whole token.
    """

    mixture: Mixture
    queue: int
    # Root-to-leaf path: left and right token counts, and whether the source is on the right.
    forks: list[tuple[int, int, bool]]

    def window_of(self, positions: np.ndarray) -> np.ndarray:
        """Map token positions in the source to window indices."""
        for n_left, n_right, is_right in reversed(self.forks):
            if is_right:
                positions = _mul_div(positions, n_left + n_right, n_right)
            else:
                positions = -_mul_div(-positions - 1, n_left + n_right, n_left) - 1
        return self.mixture.window_of(self.queue, positions)

    def share_of(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the source's token range per window as (start, end, offset in the window)."""
        start, end, offset = self.mixture.share_of(self.queue, windows)
        for n_left, n_right, is_right in self.forks:
            left_start, left_end = (
                _mul_div(pos, n_left, n_left + n_right) for pos in (start, end)
            )
            if is_right:
                start, end, offset = (
                    start - left_start,
                    end - left_end,
                    offset + left_end - left_start,
                )
            else:
                start, end = left_start, left_end
        return start, end, offset
