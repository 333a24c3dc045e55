"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, VISAPP 2009)."""

import heapq
from dataclasses import dataclass

import numpy as np

from dishledger.llm.words import concat_ranges

_EXACT_PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class _Branch:
    centres: np.ndarray
    children: list["_Branch | int"]


class KMeansTree:
    """A k-means tree with leaves numbered depth-first from 0, so leaves with nearby ids are spatially close."""

    def __init__(
        self,
        sample: np.ndarray,
        branching: int,
        leaf_rows: int,
        seed: int,
        iterations: int = 12,
    ):
        rng = np.random.default_rng(seed)
        self.leaves = 0

        def build_subtree(points: np.ndarray, depth: int) -> _Branch | int:
            if len(points) > leaf_rows and depth < 64:
                centres = _fit_kmeans(points, branching, iterations, rng)
                non_empty, labels = np.unique(
                    _assign_clusters(points, centres), return_inverse=True
                )
                if len(non_empty) > 1:
                    return _Branch(
                        centres[non_empty],
                        [
                            build_subtree(points[labels == i], depth + 1)
                            for i in range(len(non_empty))
                        ],
                    )
            self.leaves += 1
            return self.leaves - 1

        self._root = build_subtree(sample, 0)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by following the nearest centre at every level."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = _assign_clusters(points[indices], node.centres)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(
        self, query: np.ndarray, leaf_sizes: np.ndarray, min_leaves: int, min_rows: int
    ) -> list[int]:
        """Return non-empty leaves in best-bin-first order until both `min_leaves` and `min_rows` are reached.

        Each descent follows the nearest centres and pushes the other branches onto a priority queue,
        keyed by the distance to their centres. The next descent starts from the nearest queued branch.
        """
        heap = [(0.0, 0, self._root)]
        visited = []
        num_rows = 0
        tie_breaker = 1
        while heap and (len(visited) < min_leaves or num_rows < min_rows):
            node = heapq.heappop(heap)[2]
            while not isinstance(node, int):
                distances = np.square(node.centres - query).sum(axis=1).tolist()
                nearest, *siblings = sorted(
                    zip(
                        distances,
                        range(tie_breaker, tie_breaker + len(distances)),
                        node.children,
                    )
                )
                for entry in siblings:
                    heapq.heappush(heap, entry)
                node = nearest[2]
                tie_breaker = tie_breaker + len(distances)
            if leaf_sizes[node]:
                visited.append(node)
                num_rows += leaf_sizes[node]
        return visited


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.permutation(points)[:num_clusters]
    for _ in range(iterations):
        membership = (
            _assign_clusters(points, centres) == np.arange(len(centres))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centres = (
            membership.astype(float) @ points / membership.sum(axis=1, keepdims=True)
        )
    return centres


def find_nearest_allowed(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's `k` nearest allowed points as (query indices, point indices, distances).

    A matrix product selects the candidates, with a tolerance for rounding error. Their exact distances
    are then computed from the coordinate differences. Ties are broken by the smaller id.
    """
    squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
        axis=1
    )
    approx_sq_dist = squared_norms - 2 * queries @ points.T
    tolerance = 1e-10 * squared_norms
    kth = min(k, len(points)) - 1
    upper_bound = np.partition(
        np.where(allowed, approx_sq_dist + tolerance, np.inf), kth, axis=1
    )[:, kth, None]
    query_idx, point_idx = np.nonzero(
        allowed & ~(approx_sq_dist - tolerance > upper_bound)
    )
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _EXACT_PAIR_BATCH_SIZE):
        batch = slice(start, start + _EXACT_PAIR_BATCH_SIZE)
        distances[batch] = np.sqrt(
            np.square(queries[query_idx[batch]] - points[point_idx[batch]]).sum(axis=1)
        )
    top_k = np.lexsort((ids[point_idx], distances, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]
    return query_idx[top_k], point_idx[top_k], distances[top_k]
