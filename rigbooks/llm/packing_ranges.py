"""Range partition boundaries for the pieces and gaps in one packing round.

Boundaries are computed from the number of pieces and gaps of each size, so the cost depends on the
sequence capacity and the number of ranges, but not on the size of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np

RETIRED = -1


class PackingRanges:
    """Partitions pending pieces into equal-count ranges, longest first, and allocates gaps to them.

    Rows of the same size map to a unit interval, ordered by a hash: pieces from ``size`` to
    ``size + 1`` and gaps from ``-size`` to ``-size + 1``. An interval can be split at any point, so
    a heavily skewed size is spread across many ranges.

    From the longest pieces to the shortest, each size is allocated the tightest gaps left over by
    longer pieces. If none remain, its range may open new sequences, as long as the total stays
    within the lower bound for any packing. The remaining pieces are deferred to a later round.
    """

    def __init__(
        self,
        pieces: Mapping[int, int],
        gaps: Mapping[int, int],
        capacity: int,
        num_ranges: int,
    ):
        self._pieces = pieces
        self._gaps = gaps
        self._capacity = capacity
        self.count = num_ranges
        self._pieces_per_range = math.ceil(sum(pieces.values()) / num_ranges)
        self._cuts: dict[float, int] = {}
        self._openings: dict[int, float] = defaultdict(float)
        self._keep_in_reserve(self._deal())
        self._bounds = np.array(sorted(self._cuts))
        self._numbers = np.array(
            [self._cuts[bound] for bound in self._bounds], np.int32
        )

    def of(
        self, sizes: np.ndarray, is_gap: np.ndarray, hash_fractions: np.ndarray
    ) -> np.ndarray:
        """Return each row's range id, or ``RETIRED`` for a gap that no pending piece will need."""
        positions = np.where(is_gap, -sizes, sizes) + hash_fractions
        return self._numbers[np.searchsorted(self._bounds, positions, "right") - 1]

    def openings(self, range_id: int) -> float:
        """Return how many new sequences a range can fill and so may open (no limit if only one)."""
        return math.inf if self.count == 1 else math.floor(self._openings[range_id])

    def _needed_sequences(self, sizes: list[int]) -> int:
        """Return a lower bound on new sequences: pieces of size >= n need gaps of size >= n."""
        deficits = [
            size * (self._pieces.get(size, 0) - self._gaps.get(size, 0))
            for size in sizes
        ]
        return math.ceil(max(np.cumsum(deficits).max(), 0) / self._capacity)

    def _parts(
        self, start_rank: float, end_rank: float
    ) -> list[tuple[int, float, float]]:
        """Split a rank interval by range, returning (range id, offset in the interval, length)."""
        range_size, parts = self._pieces_per_range, []
        for range_id in range(
            int(start_rank // range_size),
            min(math.ceil(end_rank / range_size), self.count),
        ):
            start = max(start_rank, range_id * range_size)
            parts.append(
                (
                    range_id,
                    start - start_rank,
                    min(end_rank, (range_id + 1) * range_size) - start,
                )
            )
        return parts

    def _cut(self, interval_start: int, fraction: float, range_id: int) -> None:
        if interval_start + fraction < interval_start + 1:
            self._cuts[interval_start + fraction] = range_id

    def _deal(self) -> dict[int, float]:
        """Assign pieces and gaps to ranges. Return the spare gap counts by size, largest first."""
        sizes = sorted({*self._pieces, *self._gaps}, reverse=True)
        sequence_budget = self._needed_sequences(sizes)
        spare_gaps = {}
        end_rank = 0
        for size in sizes:
            if size in self._gaps:
                spare_gaps[size] = self._gaps[size]
            unassigned = self._pieces.get(size, 0)
            end_rank += unassigned
            for range_id, offset, _ in (
                self._parts(end_rank - unassigned, end_rank) if unassigned else ()
            ):
                self._cut(size, offset / unassigned, range_id)
            while unassigned > 0 and spare_gaps:
                gap_size, available = spare_gaps.popitem()
                per_gap = gap_size // size
                total = self._gaps[gap_size]
                assigned = min(unassigned, available * per_gap)
                for range_id, offset, _ in self._parts(
                    end_rank - unassigned, end_rank - unassigned + assigned
                ):
                    self._cut(
                        -gap_size,
                        (total - available + offset / per_gap) / total,
                        range_id,
                    )
                unassigned -= assigned
                if assigned < available * per_gap:
                    spare_gaps[gap_size] = available - assigned / per_gap
            per_sequence = self._capacity // size
            overflow = (
                unassigned
                if per_sequence == 1
                else min(unassigned, sequence_budget * per_sequence)
            )
            if overflow > 0:
                for range_id, _, num_pieces in self._parts(
                    end_rank - unassigned, end_rank - unassigned + overflow
                ):
                    self._openings[range_id] += num_pieces / per_sequence
                sequence_budget -= overflow / per_sequence
        # Guarantee progress: the longest piece is always placed, however the gaps are distributed.
        self._openings[0] = max(self._openings[0], 1)
        return spare_gaps

    def _keep_in_reserve(self, spare_gaps: dict[int, float]) -> None:
        """Allocate the largest spare gaps, one per pending piece, and mark the rest ``RETIRED``."""
        rank = 0.0
        num_pending = sum(self._pieces.values())
        for gap_size, available in spare_gaps.items():
            total = self._gaps[gap_size]
            reserved = min(available, num_pending - rank)
            for range_id, offset, _ in self._parts(rank, rank + reserved):
                self._cut(
                    -gap_size,
                    (total - available + offset) / total,
                    self.count - 1 - range_id,
                )
            self._cut(-gap_size, (total - available + reserved) / total, RETIRED)
            rank += reserved
