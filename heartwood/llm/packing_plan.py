"""Bin-pack segment lengths into sequences, using exact fits first and best-fit decreasing for the remainder.

Planning uses only the histogram of segment lengths. Each pattern is repeated as often as the counts allow, so the cost
depends on the capacity and is nearly independent of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of segments per combination in the subset-sum table.
MAX_INDEXED_SEGMENTS = 3


class PackingPattern(NamedTuple):
    """The segment ``lengths`` in one sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


class _SegmentPool:
    """Unassigned segments, with a subset-sum table counting the singles, pairs and triples for each total length."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self._ways = np.zeros((MAX_INDEXED_SEGMENTS + 1, capacity + 1), dtype=np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add segments, or remove them if ``count`` is negative."""
        old_copies, new_copies = (
            min(self.counts[length] + delta, MAX_INDEXED_SEGMENTS)
            for delta in (0, count)
        )
        self.counts[length] += count
        if old_copies != new_copies:
            sizes = range(1, MAX_INDEXED_SEGMENTS + 1)
            self._update_ways(length, old_copies, sizes, -1)
            self._update_ways(length, new_copies, sizes[::-1], 1)

    def _update_ways(self, length: int, copies: int, sizes: range, sign: int) -> None:
        """Add or remove combinations containing ``length``. ``sizes`` must be ordered so the rows read exclude it."""
        for size in sizes:
            for n_used in range(1, min(size, copies) + 1):
                self._ways[size, n_used * length :] += (
                    sign * self._ways[size - n_used, : -n_used * length]
                )

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max(max_length, 0) + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove and return the fewest segments (at most three) that fill ``gap`` exactly, or None if none do."""
        for size in np.flatnonzero(self._ways[:, gap]):
            return self._take(gap, size)
        return None

    def _take(self, gap: int, size: int) -> list[int] | None:
        """Remove the combination that maximizes the minimum length, since short segments are easier to pack later."""
        if size == 0:
            return []
        candidates = np.arange(gap // size, 0, -1)
        for length in candidates[
            (self.counts[candidates] > 0) & (self._ways[size - 1, gap - candidates] > 0)
        ].tolist():
            self.add(length, -1)
            if self._ways[size - 1, gap - length]:
                return [*self._take(gap - length, size - 1), length]
            self.add(length, 1)
        return None

    def take_full_sequence(self, first_length: int, capacity: int) -> list[int] | None:
        """Remove and return segments that fill a sequence exactly, starting with ``first_length``, or None on failure.

        If three segments cannot fill the remaining gap, long segments are added to reduce it.
        """
        selected, length = [], first_length
        while length:
            self.add(length, -1)
            selected.append(length)
            gap = capacity - sum(selected)
            if (complement := self.take_complement(gap)) is not None:
                return selected + complement
            length = self.longest(gap // 2)
        for length in selected:
            self.add(length, 1)
        return None


def _pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack segments using best-fit decreasing. Identical sequences are processed as a group."""
    bins = [(capacity, (), sum(counts.values()))]
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            gap, lengths, repeats = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(gap // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            insort(
                bins,
                (
                    gap - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_sequences,
                ),
            )
            if n_sequences < repeats:
                insort(bins, (gap, lengths, repeats - n_sequences))
            remaining -= n_sequences * per_sequence
    return [PackingPattern(lengths, repeats) for _, lengths, repeats in bins if lengths]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every segment exactly once, given the count of each length from 1 to ``capacity``."""
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens.")
    pool = _SegmentPool(counts, capacity)
    patterns = []
    residuals = {}
    while first_length := pool.longest(capacity):
        lengths = pool.take_full_sequence(first_length, capacity)
        if lengths is None:
            residuals[first_length] = int(pool.counts[first_length])
            pool.add(first_length, -residuals[first_length])
            continue
        pattern_counts = Counter(lengths)
        extra_repeats = int(
            min(
                pool.counts[length] // copies
                for length, copies in pattern_counts.items()
            )
        )
        for length, copies in pattern_counts.items():
            pool.add(length, -extra_repeats * copies)
        patterns.append(PackingPattern(tuple(lengths), extra_repeats + 1))
    return patterns + _pack_best_fit(residuals, capacity)
