"""A ball tree for exact maximum inner-product search.

For a query q, the score of any vector within radius r of centre c is at most dot(q, c) + r|q|. See
Ram and Gray, "Maximum inner-product search using cone trees" (KDD 2012).
"""

import heapq
from dataclasses import dataclass

import numpy as np

# Pad bounds by this fraction of the maximum possible score to allow for rounding errors.
_BOUND_TOLERANCE = 1e-9

_INT64 = np.iinfo(np.int64)


@dataclass
class Ball:
    """A tree node covering the vectors at ``rows``. It is either a leaf or has two children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any vector in this node."""
        padded_radius = self.radius + _BOUND_TOLERANCE * (
            self.radius + np.linalg.norm(self.centre)
        )
        return queries @ self.centre + padded_radius * norms


class BallTree:
    """A balanced tree over the rows of a matrix of 64-bit integers or doubles."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = 256):
        self.scored_pairs = 0
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._root = self._enclose(np.arange(len(vectors)))

    def search(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top ``k`` rows by branch and bound, breaking ties by lower row index.

        ``min_scores`` holds k-th best scores from other searches; lower scores are skipped.
        ``excluded`` holds a half-open range of rows to ignore for each query. Queries traverse the
        tree as a batch, visiting the node with the highest bound first. A node is pruned for a
        query if its bound is below that query's k-th best score. Returns the query indices, row
        indices and scores of the matches.
        """
        top_k = _TopKAccumulator(k, min_scores, self._vectors.dtype)
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        heap, push_count = [], 0
        nodes = (self._root,)
        active = np.arange(len(queries))
        while True:
            for node in nodes:
                bounds = node.upper_bounds(float_queries[active], norms[active])
                push_count += 1
                heapq.heappush(heap, (-bounds.max(), push_count, node, active, bounds))
            if not heap:
                return top_k.matches()
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[~(bounds < top_k.kth[active])]
            nodes = node.halves if len(active) else ()
            if len(active) and not node.halves:
                scores = inner_products(queries[active], self._vectors[node.rows])
                self.scored_pairs += scores.size
                active_idx, leaf_idx = np.nonzero(scores >= top_k.kth[active, None])
                query = active[active_idx]
                row = node.rows[leaf_idx]
                allowed = (row < excluded[query, 0]) | (row >= excluded[query, 1])
                top_k.offer(
                    query[allowed], row[allowed], scores[active_idx, leaf_idx][allowed]
                )

    def _enclose(self, rows: np.ndarray) -> Ball:
        points = self._vectors[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > self._leaf_size:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_rows = rows[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(map(self._enclose, np.array_split(sorted_rows, 2)))
        return Ball(rows, centre, distances.max(), children)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all query-vector inner products. Integer results are exact within the int64 range."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if queries.dtype.kind == "f":
        return left @ right.T
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return exact.clip(_INT64.min, _INT64.max).astype(np.int64)


class _TopKAccumulator:
    """Tracks each query's current top-k rows and the minimum score for new candidates."""

    def __init__(self, k: int, min_scores: np.ndarray, score_type: np.dtype):
        self.kth = min_scores.astype(float)
        self._k = k
        self._rows = np.full((len(min_scores), k), -1)
        self._scores = np.zeros((len(min_scores), k), score_type)

    def offer(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        existing = self.matches(np.unique(query))
        query, row, score = map(np.concatenate, zip(existing, (query, row, score)))
        order = np.lexsort((-row, score, -query))[::-1]
        rank = np.arange(len(order)) - query[order].searchsorted(query[order])
        top_idx = order[rank < self._k]
        kth_idx = order[rank == self._k - 1]
        slots = query[top_idx], rank[rank < self._k]
        self._rows[slots], self._scores[slots] = row[top_idx], score[top_idx]
        self.kth[query[kth_idx]] = score[kth_idx]

    def matches(self, queries: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        queries = np.arange(len(self.kth)) if queries is None else queries
        query_pos, rank = np.nonzero(self._rows[queries] >= 0)
        query = queries[query_pos]
        return query, self._rows[query, rank], self._scores[query, rank]
