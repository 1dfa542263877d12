"""A KD-tree for maximum inner product search over one shard of vectors."""

import heapq
from itertools import count

import numpy as np


class KdTree:
    """A KD-tree node with a tight bounding box, split at the median of its widest axis."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.max_square = _squared_norms(points).max()
        self.min_id = ids.min()
        self.children: list[KdTree] = []
        if len(ids) <= leaf_size:
            self.ids, self.points = ids, points
            return
        # Break ties by id so that even identical points split into halves.
        order = np.lexsort((ids, points[:, np.argmax(self.high - self.low)]))
        for half in np.array_split(order, 2):
            self.children.append(KdTree(ids[half], points[half], leaf_size))

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in this node.

        Takes the tighter of two bounds: the score of the bounding box's best corner, and a bound
        derived from the query-to-box distance using 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
        """
        corner_bound = (
            np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        )
        sq_dist = _squared_norms(queries - np.clip(queries, self.low, self.high))
        return np.minimum(
            corner_bound, (_squared_norms(queries) + self.max_square - sq_dist) / 2
        )


class BlockSearch:
    """The running top-k ``scores`` and ``ids`` for a block of queries, sorted best first.

    Every entry is initialised to the query's threshold: its kth best result from other shards.
    Only results that outrank it are kept, and nodes that cannot contain one are pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._floor = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self._floor)
        self.pairs_scored = 0

    def found(self) -> np.ndarray:
        """Return a mask of the top-k entries that outrank the initial threshold."""
        return _ranks_higher(self.scores, self.ids, *self._floor)

    def traverse(self, tree: KdTree) -> None:
        """Search best-first, visiting each node only for queries whose top k it could improve."""
        frontier, tiebreaker = [], count()

        def push_node(node: KdTree, rows: np.ndarray) -> None:
            bounds = node.ceilings(self._queries[rows])
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), node, rows, bounds)
            )

        push_node(tree, np.arange(len(self._queries)))
        while frontier:
            *_, node, rows, bounds = heapq.heappop(frontier)
            rows = rows[
                _ranks_higher(
                    bounds, node.min_id, self.scores[rows, -1], self.ids[rows, -1]
                )
            ]
            if not len(rows):
                continue
            for child in node.children:
                push_node(child, rows)
            if not node.children:
                self._scan(node, rows)

    def _scan(self, leaf: KdTree, rows: np.ndarray) -> None:
        scores = self._queries[rows] @ leaf.points.T
        scores[self._query_ids[rows, None] == leaf.ids] = -np.inf
        self.pairs_scored += scores.size
        may_improve = scores.max(axis=1) >= self.scores[rows, -1]
        rows = rows[may_improve]
        scores = scores[may_improve]
        ids = np.where(scores > -np.inf, leaf.ids, np.iinfo(np.int64).max)
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], ids])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[rows] = np.take_along_axis(ids, top_indices, axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
