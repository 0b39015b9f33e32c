"""Sets of fingerprints as points in a tree of boxes, to find those that overlap enough with a given one.

Fingerprints are dealt into groups; how many a set has in each group is its point.  Two sets share
at most the sum of the smaller counts of each group.  The same sum with the upper corner of a box
bounds what a set shares with any set in the box, so whole branches are passed over.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
BRANCHES = 16


def counts(found: np.ndarray) -> np.ndarray:
    """How many fingerprints fall in each group."""
    return np.bincount((found % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def packed_order(points: np.ndarray) -> np.ndarray:
    """An order in which neighbours are close: halves by the widest coordinate, down to one box."""
    order, waiting = np.arange(len(points)), [(0, len(points))]
    while waiting:
        start, end = waiting.pop()
        if end - start > BRANCHES:
            part = order[start:end]
            widest = np.ptp(points[part], axis=0).argmax()
            order[start:end] = part[np.argsort(points[part, widest], kind="stable")]
            middle = start + (end - start) // 2 // BRANCHES * BRANCHES if end - start > 2 * BRANCHES else start + BRANCHES
            waiting += [(start, middle), (middle, end)]
    return order


class SetTree:
    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(found) for found in sets], np.int64)
        points = np.stack([counts(found) for found in sets])
        self.order = packed_order(np.column_stack([self.sizes, points]))
        #: From single sets up to the root: upper corners, least sizes.
        self.levels = [(points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(least), BRANCHES)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def needed(self, size: int, others: np.ndarray) -> np.ndarray:
        """The least overlap at which sets of these sizes are similar enough."""
        return -(-self.percent * (size + others) // (100 + self.percent))

    def similar(self, found: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Numbers of the sets that are similar enough to ``found``, of those that ``among`` marks."""
        point, near = counts(found), np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            near = near[np.minimum(corners[near], point).sum(1) >= self.needed(len(found), least[near])]
            if depth:
                near = (near[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
                near = near[near < len(self.levels[depth - 1][1])]
        near = self.order[near]
        near = near[among[near]]
        if not len(near):
            return near
        members = np.concatenate([self.sets[i] for i in near])
        at = np.minimum(np.searchsorted(found, members), len(found) - 1)
        ends = np.concatenate([[0], np.cumsum(self.sizes[near])[:-1]])
        shared = np.add.reduceat(found[at] == members, ends, dtype=np.int64)
        return near[shared >= self.needed(len(found), self.sizes[near])]
