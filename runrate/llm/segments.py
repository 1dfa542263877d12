"""Find the maximal scoring segments of a sequence."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range ``[first, stop)`` and the sum of its scores."""

    first: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    first: int
    stop: int
    total_before: float
    total_after: float
    nearest_lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. No segment
    has a prefix or suffix that sums to zero.
    """
    totals = np.concatenate([[0], np.cumsum(scores, dtype=np.float64)])
    positive = np.flatnonzero(scores > 0)
    stack: list[_Candidate] = []
    for index, before, after in zip(
        positive.tolist(), totals[positive], totals[positive + 1]
    ):
        start, lower = index, len(stack) - 1
        while True:
            # Follow the links to skip candidates already scanned, which keeps the runtime linear.
            while lower >= 0 and stack[lower].total_before >= before:
                lower = stack[lower].nearest_lower
            if lower < 0 or stack[lower].total_after >= after:
                break
            merged = stack[lower]
            del stack[lower:]
            start, before, lower = (
                merged.first,
                merged.total_before,
                merged.nearest_lower,
            )
        stack.append(_Candidate(start, index + 1, before, after, lower))
    return [
        Segment(start, stop, float(after - before))
        for start, stop, before, after, _ in stack
    ]
