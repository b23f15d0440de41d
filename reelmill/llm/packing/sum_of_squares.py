"""The sum-of-squares algorithm for online bin packing (Csirik et al., 2006).

A histogram counts the partially filled windows (bins) by fill level, in tokens. Each piece is
placed to minimize the sum of the squared counts. This keeps many different gap sizes available, so
a later piece is likely to fill one exactly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A document slice of ``length`` tokens from ``start``, placed at ``offset`` in a window."""

    document: int
    start: int
    length: int
    window: int
    offset: int


def place(lengths: Sequence[int], capacity: int, min_gap: int) -> Iterator[Piece]:
    """Assign documents, in input order, to windows numbered from 0.

    Documents longer than ``capacity`` are split. In addition, no new window is opened once the
    remaining tokens fit into existing gaps of at least ``min_gap``; the last documents are split to
    fill those gaps.
    """
    counts = np.zeros(capacity + 1, np.int64)
    gaps = capacity - np.arange(capacity + 1)
    usable_gaps = np.where(gaps >= min_gap, gaps, 0)
    windows_by_level = defaultdict(list)
    window_ids = count()
    remaining = sum(lengths)
    for doc_index, length in enumerate(lengths):
        start = 0
        while start < length:
            size = min(length - start, capacity)
            level = choose_fill_level(counts, size)
            if level == 0 and remaining <= counts @ usable_gaps:
                level = int(np.argmax(counts > 0))
                size = min(size, capacity - level)
            window = windows_by_level[level].pop() if level else next(window_ids)
            counts[level] -= level > 0
            if level + size < capacity:
                windows_by_level[level + size].append(window)
                counts[level + size] += 1
            yield Piece(doc_index, start, size, window, level)
            start, remaining = start + size, remaining - size


def choose_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level of the best window for a piece, or 0 to open a new window.

    Ties go to the fullest window. ``counts`` has an entry per level from empty to full; those two
    levels are excluded from the sum of squares.
    """
    capacity = len(counts) - 1
    levels = np.append(np.flatnonzero(counts[: capacity - size + 1] > 0)[::-1], 0)
    source_delta = np.where(levels > 0, 1 - 2 * counts[levels], 0)
    target_delta = np.where(levels + size < capacity, 1 + 2 * counts[levels + size], 0)
    return int(levels[np.argmin(source_delta + target_delta)])
