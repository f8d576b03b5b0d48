"""An R-tree over count vectors, joined with points by a bound on set overlap.

A set's elements are hashed into groups; the numbers of elements in each group are the
set's point.  Two sets share at most the sum of their coordinates' minima, and a set
shares at most that sum with the upper corner of a box with any set whose point lies in
the box.  Boxes that can't reach the overlap a pair needs are left out whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 16
STEP = 1 << 12  # pairs of a point and a box that are compared at a time


@dataclass
class Level:
    upper: np.ndarray  # the boxes' upper corners
    smallest: np.ndarray  # the size of the smallest set below each box


def build(points: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """The order in which points are packed into leaves, and the levels from points to root."""
    order = np.lexsort((points[:, 0], points.sum(axis=1)))
    level = Level(points[order], points[order].sum(axis=1))
    levels = [level]
    while len(level.upper) > FANOUT:
        starts = np.arange(0, len(level.upper), FANOUT)
        level = Level(np.maximum.reduceat(level.upper, starts), np.minimum.reduceat(level.smallest, starts))
        levels.append(level)
    return order, levels


def overlap_join(queries: np.ndarray, points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all (query, point) pairs whose sets may have a Jaccard index of ``percent`` or more."""
    order, levels = build(points)
    sizes = queries.sum(axis=1)
    query = np.repeat(np.arange(len(queries)), len(levels[-1].upper))
    node = np.tile(np.arange(len(levels[-1].upper)), len(queries))
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        hit = np.zeros(len(query), bool)
        for start in range(0, len(query), STEP):
            q, n = query[start:start + STEP], node[start:start + STEP]
            shared = np.minimum(queries[q], level.upper[n]).sum(axis=1)
            hit[start:start + len(q)] = (100 + percent) * shared >= percent * (sizes[q] + level.smallest[n])
        query, node = query[hit], node[hit]
        if depth:
            below = len(levels[depth - 1].upper)
            query = np.repeat(query, FANOUT)
            node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            query, node = query[node < below], node[node < below]
    return query, order[node]
