"""Cover trees that find the highest inner products inside score windows, exactly.

Vectors get one more component that brings all of them to the length of the
longest. A query, with a zero there, keeps its inner products, and rows near
one another have similar ones: within a distance r of a node's centre c, the
product with q is q.c give or take r times the length of q.

Level by level, the centres of a node's children are rows of it that lie
farther apart than half its radius and cover all of its rows within that. A
search takes the node with the highest bound first, skips nodes whose bounds
miss every window that is still open, and scores the rows of a leaf exactly. A
window rises as it fills, to the score that a row must reach.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

#: Nodes of no more rows are leaves. A child of fewer than the second number is not worth a node of its own.
LEAF_ROWS, CHILD_ROWS = 64, 8
#: Room for the rounding of distances and bounds, as a share of the largest score.
ROUNDING = 1e-6
#: Rows that compete for a centre at a time while a node is divided.
CENTRES = 256


@dataclass
class Node:
    """Rows of the tree around a centre: those in its children, and those listed that belong to none."""

    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


class CoverTree:
    """A tree over the rows of a matrix. Scores come from ``exact``, bounds from floating point with room for rounding."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        points = vectors.astype(np.float64)
        lengths = (points**2).sum(1)
        self._points = np.column_stack((points, np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))))
        self._scale = float(np.sqrt(lengths.max(initial=0)))
        rows = np.arange(len(vectors))
        self.root = self._grow(rows, self._distances(rows, rows[:1])[:, 0]) if len(rows) else Node(0.0, rows)

    def _distances(self, rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        products = self._points[rows] @ self._points[centres].T
        return np.sqrt(np.maximum(2 * (self._scale**2 - products), 0))

    def _grow(self, rows: np.ndarray, distances: np.ndarray) -> Node:
        """The node of ``rows``, given their distances to its centre."""
        radius = float(distances.max())
        if len(rows) <= LEAF_ROWS or radius <= ROUNDING * self._scale:
            return Node(radius, rows)
        loose, children, centres = [], [], []
        for centre, members, apart in self._cover(rows, radius / 2):
            if len(members) < CHILD_ROWS:
                loose.append(members)
            else:
                children.append(self._grow(members, apart))
                centres.append(centre)
        own = np.concatenate(loose) if loose else rows[:0]
        return Node(radius, own, children, self._points[centres], np.array([child.radius for child in children]))

    def _cover(self, rows: np.ndarray, radius: float):
        """Centres more than ``radius`` apart, each with the rows it covers and their distances to it."""
        while len(rows):
            tried = rows[:CENTRES]
            apart = self._distances(tried, tried) > radius
            chosen: list[int] = []
            open_rows = np.ones(len(tried), bool)
            for i in range(len(tried)):
                if open_rows[i]:
                    chosen.append(i)
                    open_rows &= apart[i]
            distances = self._distances(rows, tried[chosen])
            distances[chosen, range(len(chosen))] = 0  # a centre covers itself, however distances are rounded
            nearest = distances.argmin(1)
            nearest[chosen] = range(len(chosen))
            least = distances[np.arange(len(rows)), nearest]
            covered = least <= radius
            order = np.flatnonzero(covered)[np.argsort(nearest[covered], kind="stable")]
            ends = np.searchsorted(nearest[order], np.arange(len(chosen) + 1))
            for place, i in enumerate(chosen):
                members = order[ends[place] : ends[place + 1]]
                yield tried[i], rows[members], least[members]
            rows = rows[~covered]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of integer vectors."""
        if float(np.abs(query).max()) * self._scale * len(query) < 2.0**53:  # exact as doubles
            return (self._points[rows, :-1] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ query.astype(np.int64)

    def search(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, ids: np.ndarray, allowed: np.ndarray):
        """For each window ``low`` to ``high`` the ``most`` highest scoring rows in it, ties to smaller ids.

        Returns a list per window of rows and scores. Only ``allowed`` rows count.
        """
        low = np.where(low > high, np.iinfo(np.int64).max, low)
        point = np.append(query.astype(np.float64), 0.0)
        length = float(np.sqrt((point**2).sum()))
        room = ROUNDING * length * self._scale
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in low]
        heap: list[tuple[float, int, Node]] = [(-np.inf, 0, self.root)]
        pushed = 1
        while heap:
            bound, _, node = heapq.heappop(heap)
            if -bound < low.min():
                break
            rows = node.rows[allowed[node.rows]]
            if len(rows):
                scores = self.scores(query, rows)
                for window, (least, highest) in enumerate(zip(low, high)):
                    inside = np.flatnonzero((scores >= least) & (scores <= highest))
                    if not len(inside):
                        continue
                    if len(inside) > most:
                        reach = scores[inside]
                        inside = inside[reach >= np.partition(reach, -most)[-most]]
                    found = np.concatenate((best[window][0], rows[inside]))
                    reached = np.concatenate((best[window][1], scores[inside]))
                    order = np.lexsort((ids[found], -reached))[:most]
                    best[window] = found[order], reached[order]
                    if len(order) == most:
                        low[window] = reached[order[-1]]
            if node.children:
                middle, reach = node.centres @ point, node.radii * length + room
                upper, lower = middle + reach, middle - reach
                open_windows = (upper[:, None] >= low) & (lower[:, None] <= high)
                for child in np.flatnonzero(open_windows.any(1)):
                    heapq.heappush(heap, (-float(upper[child]), pushed, node.children[child]))
                    pushed += 1
        return best
