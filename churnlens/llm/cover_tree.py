"""A cover tree over vectors that finds the largest inner products inside given windows."""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass, field

import numpy as np

# A node with so few vectors isn't split.
SMALL = 256
# Balls that one node looks for; vectors that these don't gather stay with the node itself.
CHILDREN = 32
# Vectors compared with the queries at once.
SLICE = 2048


@dataclass
class Node:
    """A ball around ``centre`` that covers its own ``members`` and all its children."""
    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list["Node"] = field(default_factory=list)


class CoverTree:
    """Vectors in balls, each level with half the radius of the one above.

    Each vector gets one more component, which makes all of them equally long.  The nearer one is to a
    query then, the larger its inner product with it, so a ball's radius bounds the products inside.
    Vectors spread too evenly for smaller balls to gather them stay in a node's own members, so that
    building takes a bounded number of distances for each vector and level.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        squares = np.zeros(len(ids))
        for at in range(0, len(ids), SLICE):
            squares[at:at + SLICE] = (self.vectors[at:at + SLICE].astype(float) ** 2).sum(axis=1)
        self.longest = squares.max(initial=0.0)
        self.extra = np.sqrt(self.longest - squares)
        self.root = self._node(0, np.arange(len(ids))) if len(ids) else None

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        """Distances of members from one of the vectors, with the added component."""
        to = np.empty(len(members))
        for at in range(0, len(members), SLICE):
            some = members[at:at + SLICE]
            apart = self.vectors[some].astype(float) - self.vectors[centre]
            to[at:at + SLICE] = (apart ** 2).sum(axis=1) + (self.extra[some] - self.extra[centre]) ** 2
        return np.sqrt(to)

    def _node(self, centre: int, members: np.ndarray) -> Node:
        to = self._distances(centre, members)
        node = Node(np.append(self.vectors[centre].astype(float), self.extra[centre]),
                    to.max(), members)
        if len(members) <= SMALL or not node.radius:
            return node
        left, lone = members, []
        for _ in range(CHILDREN):
            if not len(left):
                break
            near = self._distances(left[0], left) <= node.radius / 2
            if near.sum() > 1:
                node.children.append(self._node(left[0], left[near]))
            else:
                lone.append(left[:1])
            left = left[~near]
        node.members = np.sort(np.concatenate([*lone, left]))
        return node

    def search(self, queries: np.ndarray, labels: np.ndarray, own: np.ndarray, same_label: bool,
               low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` largest products of each query in each of its windows, equal ones by id.

        ``low`` and ``high`` have a row for each query and a column for each window.  Only vectors with
        the query's label count, or only those with others; one with the id ``own`` never does.  Gives
        arrays (query, window, id, product).  The ball with the largest possible product comes first,
        and balls that can't hold a better one inside a window are passed over.
        """
        found = [np.empty((0, 4), np.int64)]
        if self.root is None or not len(queries):
            return tuple(found[0].T)
        queries = queries.astype(float)
        squares = (queries ** 2).sum(axis=1) + self.longest
        # The least product that still counts.
        least = low.astype(float)
        best = found[0]
        turn = itertools.count()

        def bounds(node: Node) -> tuple[np.ndarray, np.ndarray]:
            to = np.sqrt(np.maximum(squares - 2 * (queries @ node.centre[:-1]), 0))
            # One more each way covers what rounding can do.
            return ((squares - np.maximum(to - node.radius, 0) ** 2) / 2 + 1,
                    (squares - (to + node.radius) ** 2) / 2 - 1)

        def pushed(node: Node) -> tuple:
            most, fewest = bounds(node)
            return -most.max(), next(turn), node, most, fewest

        heap = [pushed(self.root)]
        while heap:
            _, _, node, most, fewest = heapq.heappop(heap)
            wanted = (most[:, None] >= least) & (fewest[:, None] <= high)
            asked = np.flatnonzero(wanted.any(axis=1))
            if not len(asked):
                continue
            for at in range(0, len(node.members), SLICE):
                some = node.members[at:at + SLICE]
                products = queries[asked] @ self.vectors[some].T.astype(float)
                counts = (self.labels[some] == labels[asked, None]) == same_label
                counts &= self.ids[some] != own[asked, None]
                products[~counts] = -np.inf
                new = []
                for window in np.flatnonzero(wanted.any(axis=0)):
                    inside = np.where(products <= high[asked, window, None], products, -np.inf)
                    bar = least[asked, window]
                    if len(some) > k:
                        bar = np.maximum(bar, np.partition(inside, -k, axis=1)[:, -k])
                    q, v = np.nonzero((inside >= bar[:, None]) & np.isfinite(inside))
                    new.append(np.column_stack([asked[q], np.full(len(q), window), self.ids[some[v]],
                                                inside[q, v].astype(np.int64)]))
                if sum(map(len, new)):
                    best = np.concatenate([best, *new])
                    best = best[np.lexsort((best[:, 2], -best[:, 3], best[:, 1], best[:, 0]))]
                    first = np.flatnonzero(np.append(True, (best[1:, :2] != best[:-1, :2]).any(axis=1)))
                    place = np.arange(len(best)) - np.repeat(first, np.diff(np.append(first, len(best))))
                    best = best[place < k]
                    last = best[place[place < k] == k - 1]
                    least[last[:, 0], last[:, 1]] = last[:, 3]
            for child in node.children:
                heapq.heappush(heap, pushed(child))
        return tuple(best.T)
