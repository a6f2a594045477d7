"""Compute a bin-packing plan from a histogram of piece lengths.

Sequences with the same layout are handled as one range, so run time and plan size depend on the sequence capacity
rather than the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns pieces of one length, ranked `first_rank` to `end_rank` (exclusive), to consecutive sequences.

    Starting at `first_sequence`, each sequence receives `per_sequence` pieces, beginning at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack `counts[length]` pieces of each length: large ones by greedy pairing, the rest by best-fit decreasing."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    planner = _PackingPlanner(counts, capacity)
    planner.match(
        sorted(length for length in counts if 3 * length > capacity and counts[length])
    )
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts, self.capacity = counts, capacity
        self.left = dict(counts)
        self.n_sequences = 0
        self.ranges: list[_SequenceRange] = []
        self.placements: list[Placement] = []

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest one that still fits.

        These lengths exceed a third of the capacity, so at most two such pieces fit in a sequence.
        """
        while lengths:
            longest = lengths[-1]
            candidates = lengths if self.left[longest] > 1 else lengths[:-1]
            n_fitting = bisect_right(candidates, self.capacity - longest)
            pair = [longest, candidates[n_fitting - 1]] if n_fitting else [longest]
            sequences = self._open(
                min(self.left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                sequences = self._put(sequences, length, 1)
            insort(self.ranges, sequences)
            for length in set(pair):
                if not self.left[length]:
                    del lengths[bisect_left(lengths, length)]

    def best_fit(self, length: int) -> None:
        """Assign each piece of `length` to the sequence where it leaves the least free space.

        A sequence remains the best fit for as long as another piece fits, so pieces are assigned in bulk.
        """
        while n_remaining := self.left[length]:
            best_idx = bisect_left(self.ranges, (length,))
            if best_idx < len(self.ranges):
                free_space, first_sequence, n_sequences = self.ranges.pop(best_idx)
            else:
                free_space, first_sequence, n_sequences = self._open(
                    max(n_remaining // (self.capacity // length), 1)
                )
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_sequences, n_remaining // per_sequence)
            insort(
                self.ranges,
                self._put(
                    _SequenceRange(free_space, first_sequence, n_used),
                    length,
                    per_sequence,
                ),
            )
            if n_used < n_sequences:
                insort(
                    self.ranges,
                    _SequenceRange(
                        free_space, first_sequence + n_used, n_sequences - n_used
                    ),
                )

    def _open(self, size: int) -> _SequenceRange:
        self.n_sequences += size
        return _SequenceRange(self.capacity, self.n_sequences - size, size)

    def _put(
        self, sequences: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        rank = self.counts[length] - self.left[length]
        n_pieces = sequences.size * per_sequence
        offset = self.capacity - sequences.room
        self.placements.append(
            Placement(
                length, rank, rank + n_pieces, per_sequence, sequences.first, offset
            )
        )
        self.left[length] -= n_pieces
        return sequences._replace(room=sequences.room - length * per_sequence)
