"""Cover trees of small blocks of points, for nearest-neighbour assignment of whole subtrees.

Points join the tree farthest first, each below the nearest point already in it, so the
points near the top are spread over the block and distances halve on the way down.  The
points of a subtree lie next to each other, and among the children of a point those
whose subtrees stay closest come first.  If a point's nearest code is nearer than every
other by more than twice the distance that its first children's subtrees keep to, then all
of those share its code, and one difference of running sums adds them to it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class CoverTree(NamedTuple):
    """A tree over the rows of a block, in subtree order; every array has one entry per point."""
    rows: np.ndarray
    """Position of the point in the block."""
    parent: np.ndarray
    level: np.ndarray
    stop: np.ndarray
    """End of the point's subtree."""
    reach: np.ndarray
    """Largest squared distance from the point's parent to a point of its subtree."""


def build_tree(points: np.ndarray) -> CoverTree:
    """The cover tree of ``points``, whole numbers as doubles with squared distances below 2^53."""
    n = len(points)
    length = (points * points).sum(axis=1)
    between = length[:, None] + length - 2 * (points @ points.T)
    parent = _join_farthest_first(between)

    level, size, reach = np.zeros(n, np.int64), np.ones(n, np.int64), np.zeros(n)
    below = np.arange(1, n)
    child, above = below, parent[below]
    while len(below):
        np.maximum.at(reach, child, between[above, below])
        np.add.at(size, above, 1)
        level[below] += 1
        on = above != 0
        below, child = below[on], above[on]
        above = parent[child]

    order = np.lexsort((reach, parent))
    order = order[order != 0]
    before = np.cumsum(size[order]) - size[order]
    first = np.r_[True, np.diff(parent[order]) != 0][: len(order)]
    before -= np.repeat(before[first], np.diff(np.r_[np.flatnonzero(first), len(order)]))
    start = np.zeros(n, np.int64)
    start[order] = before + 1
    by_level = np.argsort(level, kind="stable")
    for some in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1)[1:]:
        start[some] += start[parent[some]]
    rows = np.argsort(start)
    return CoverTree(rows, start[parent[rows]], level[rows], (start + size)[rows], reach[rows])


def _join_farthest_first(between: np.ndarray) -> np.ndarray:
    """The parent of every point; point 0 is the root and its own parent."""
    nearest, distance = np.zeros(len(between), np.int64), between[0].copy()
    parent = nearest.copy()
    joined = np.zeros(len(between), bool)
    joined[0] = True
    while True:
        point = distance.argmax()
        if distance[point] <= 0:
            break
        parent[point] = nearest[point]
        joined[point] = True
        nearest[between[point] < distance] = point
        np.minimum(distance, between[point], out=distance)
    return np.where(joined, parent, nearest)


def assign(tree: CoverTree, points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of ``codes`` to every point; of equally near ones the first.

    ``points`` are in the tree's order.  Returns the code of each stretch of points that was
    settled at once, and where the stretches start and stop.
    """
    n = len(points)
    code, margin, stop = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int64)
    compared = np.zeros(n, bool)
    length = (codes * codes).sum(axis=1)
    by_level = np.argsort(tree.level, kind="stable")
    for some in np.split(by_level, np.flatnonzero(np.diff(tree.level[by_level])) + 1):
        above = tree.parent[some]
        if tree.level[some[0]]:
            some, above = some[compared[above]], above[compared[above]]
            settled = margin[above] > 2 * np.sqrt(tree.reach[some]) * (1 + 1e-9)
            np.maximum.at(stop, above[settled], tree.stop[some[settled]])
            some = some[~settled]
        if not len(some):
            break
        here = points[some]
        distance = length - 2 * (here @ codes.T)
        best = distance.argmin(axis=1)
        each = np.arange(len(some))
        own = (here * here).sum(axis=1)
        nearest = np.sqrt(distance[each, best] + own)
        distance[each, best] = np.inf
        second = np.sqrt(distance.min(axis=1) + own)
        code[some], compared[some], stop[some] = best, True, some + 1
        margin[some] = (second - nearest) - 1e-9 * np.where(np.isinf(second), 0, second)
    starts = np.flatnonzero(compared)
    return code[starts], starts, stop[starts]
