"""A paged M-tree for best-first maximum inner product search over one task's partition of the vectors.

Based on Ciaccia, Patella and Zezula, "M-tree: an efficient access method for similarity search in metric spaces"
(1997). The inner product is not a metric, so each vector is augmented with one component that raises its norm to the
maximum norm. Queries are augmented with a zero, so a larger inner product means a smaller Euclidean distance.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import run_start_mask

LEAF_ENTRIES = 256
FANOUT = 32

_ROUNDING_TOLERANCE = 1e-6
"""Bounds are widened by this fraction of the vector norm so that rounding errors never prune a true result."""


class Page(NamedTuple):
    """A tree node. Each entry holds a point and its distance to the page's routing point.

    Internal entries also have a child page and a covering radius for that subtree. Leaf entries have neither.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _cluster_points(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster equal-norm points around sampled pivots. Split evenly if the result is skewed, e.g. by duplicates."""
    similarities = (
        points @ points[rng.choice(len(points), num_clusters, replace=False)].T
    )
    labels = similarities.argmax(axis=1)
    if np.bincount(labels).max() > 0.9 * len(points):
        return np.array_split(
            np.argsort(similarities[:, 0], kind="stable"), num_clusters
        )
    return [np.flatnonzero(labels == label) for label in np.unique(labels)]


def build_pages(
    ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
) -> Iterator[Page]:
    """Bulk-load a tree and yield its pages breadth-first from the root. Pages are numbered in that order."""
    squared_norms = _squares(vectors)
    extra_components = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, extra_components])
    rng = np.random.default_rng(0)

    def compute_distances(rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.sqrt(_squares(points[rows] - points[pivot]))

    queue = deque([(np.arange(len(ids)), None)])
    next_page_id = 1
    while queue:
        rows, parent = queue.popleft()
        clusters = []
        if len(rows) > leaf_entries:
            num_clusters = min(
                FANOUT, len(rows), 3 * len(rows) // (2 * leaf_entries) + 1
            )
            clusters = [
                rows[cluster]
                for cluster in _cluster_points(points[rows], num_clusters, rng)
            ]
            rows = np.array(
                [
                    cluster[(points[cluster] @ points[cluster].mean(axis=0)).argmax()]
                    for cluster in clusters
                ]
            )
            queue.extend(zip(clusters, rows))
        yield Page(
            ids[rows],
            vectors[rows],
            extra_components[rows],
            np.zeros(len(rows)) if parent is None else compute_distances(rows, parent),
            np.array(
                [
                    compute_distances(cluster, pivot).max()
                    for cluster, pivot in zip(clusters, rows)
                ],
                np.float64,
            ),
            np.arange(next_page_id, next_page_id + len(clusters)),
        )
        next_page_id += len(clusters)


class BestFirstSearch:
    """A best-first tree traversal for a batch of queries. Each page read is shared by all queries that need it.

    After construction, `scores` and `ids` hold each query's sorted top `k`, with `filled` marking the valid slots.
    Self-matches are excluded. `computed` counts the inner products that the stored bounds could not prune.
    """

    def __init__(
        self,
        pages: Sequence[Page],
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        k: int,
    ):
        self._queries = queries
        self._own_ids = query_ids
        self._k = k
        self._as_floats = queries.astype(np.float64)
        self._squares = (
            _squares(queries) + _squares(pages[0].vectors[:1]) + pages[0].lifts[0] ** 2
        )
        self._is_exact_in_floats = (
            queries.dtype.kind == "f" or self._squares.max() < 2**53
        )
        self._nothing = (
            -np.inf if queries.dtype.kind == "f" else -np.iinfo(np.int64).max
        )
        self._reach = np.full(len(queries), np.inf)
        self.scores = np.full((len(queries), k), self._nothing, queries.dtype)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._walk(pages)

    @property
    def filled(self) -> np.ndarray:
        return self.scores != self._nothing

    def _walk(self, pages: Sequence[Page]) -> None:
        all_queries = np.arange(len(self._queries))
        queue = [(0.0, 0, np.inf, all_queries, np.zeros(len(all_queries)))]
        while queue:
            _, page_id, radius, active_queries, dist_to_parent = heapq.heappop(queue)
            page = pages[page_id]
            in_range = dist_to_parent - radius <= self._reach[active_queries]
            active_queries = active_queries[in_range]
            dist_to_parent = dist_to_parent[in_range]

            # By the triangle inequality, the two parent distances give a lower bound without computing the distance.
            min_dist = np.abs(dist_to_parent[:, None] - page.parent_distances)
            is_candidate = (
                min_dist - page.radii if len(page.children) else min_dist
            ) <= self._reach[active_queries, None]
            active_queries = active_queries[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            scores = self._products(active_queries, page.vectors[entries])
            if not len(page.children):
                self._offer(active_queries, page.ids[entries], scores)
                continue
            for entry, dist_to_entry in zip(
                entries, self._distances(active_queries, scores.T)
            ):
                lower_bounds = dist_to_entry - page.radii[entry]
                if (overlaps := lower_bounds <= self._reach[active_queries]).any():
                    child = (
                        page.children[entry],
                        page.radii[entry],
                        active_queries[overlaps],
                        dist_to_entry[overlaps],
                    )
                    heapq.heappush(queue, (lower_bounds[overlaps].min(), *child))

    def _products(self, active_queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.computed += len(active_queries) * len(vectors)
        if self._is_exact_in_floats:
            return self._as_floats[active_queries] @ vectors.T.astype(np.float64)
        return self._queries[active_queries] @ vectors.T

    def _distances(self, active_queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[active_queries] - 2.0 * scores, 0))

    def _offer(
        self, active_queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a leaf's scores into the top-k results and shrink the search radius of each updated query."""
        rows, columns = np.nonzero(
            scores >= self.scores[active_queries, -1:].astype(scores.dtype)
        )
        queries = active_queries[rows]
        ids = ids[columns]
        scores = scores[rows, columns].astype(self.scores.dtype)
        is_better = (scores > self.scores[queries, -1]) | (ids < self.ids[queries, -1])
        if self._own_ids is not None:
            is_better &= ids != self._own_ids[queries]
        updated_queries = queries[is_better][run_start_mask(queries[is_better])]
        queries = np.concatenate(
            [queries[is_better], np.repeat(updated_queries, self._k)]
        )
        scores = np.concatenate(
            [scores[is_better], self.scores[updated_queries].ravel()]
        )
        ids = np.concatenate([ids[is_better], self.ids[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, queries))
        top_k = order[
            np.flatnonzero(run_start_mask(queries[order]))[:, None] + np.arange(self._k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
        margin = _ROUNDING_TOLERANCE * np.sqrt(self._squares[updated_queries])
        self._reach[updated_queries] = (
            self._distances(updated_queries, self.scores[updated_queries, -1]) + margin
        )
