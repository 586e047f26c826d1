"""Online bin packing using the Sum-of-Squares algorithm (Csirik et al., JACM 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_INFEASIBLE_COST = np.iinfo(np.int64).max


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    document: int
    start: int
    length: int


class Packer:
    """Packs fixed-size windows, tracking the number of partially filled ones per fill level."""

    def __init__(self, size: int) -> None:
        self.windows: list[list[Piece]] = []
        self.counts = np.zeros(size + 1, np.int64)
        self._size = size
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def place(self, piece: Piece) -> None:
        """Place a piece to minimise the sum of squared counts; ties go to the fullest window."""
        level = self._best_level(piece.length)
        if level:
            window = self._at_level[level].pop()
            self.counts[level] -= 1
        else:
            self.windows.append(window := [])
        window.append(piece)
        if level + piece.length < self._size:
            self._at_level[level + piece.length].append(window)
            self.counts[level + piece.length] += 1

    def _best_level(self, length: int) -> int:
        # Incrementing a count n adds 2n + 1 to the sum, and decrementing it subtracts 2n - 1.
        # Empty and full windows are not counted.
        source_counts = self.counts[1 : self._size - length + 1]
        costs = 2 * self.counts[length:] + 1
        costs[-1] = 0
        costs[1:] = np.where(
            source_counts > 0, costs[1:] - 2 * source_counts + 1, _INFEASIBLE_COST
        )
        return len(costs) - 1 - int(costs[::-1].argmin())


def pack(lengths: Iterable[int], size: int, tolerated_gap: int) -> list[list[Piece]]:
    """Pack documents in input order, splitting oversized ones at multiples of the window size."""
    packer = Packer(size)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, size):
            packer.place(Piece(doc_index, start, min(size, length - start)))
    _fill_gaps(packer.windows, size, tolerated_gap)
    return [window for window in packer.windows if window]


def _fill_gaps(windows: list[list[Piece]], size: int, tolerated_gap: int) -> None:
    """After packing, fill gaps over ``tolerated_gap`` with tokens from the emptiest windows."""

    def get_gap(window: list[Piece]) -> int:
        return size - sum(piece.length for piece in window)

    underfilled = deque(
        sorted((w for w in windows if get_gap(w) > tolerated_gap), key=get_gap)
    )
    while underfilled:
        window = underfilled.popleft()
        gap = get_gap(window)
        while underfilled and gap > tolerated_gap:
            source_window = underfilled[-1]
            doc_index, start, length = source_window.pop()
            remainder = max(length - gap, 0)
            window.append(Piece(doc_index, start + remainder, length - remainder))
            gap -= length - remainder
            if remainder:
                source_window.append(Piece(doc_index, start, remainder))
            if not source_window:
                underfilled.pop()
