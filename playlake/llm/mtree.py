"""M-tree nodes (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

The inner product is not a metric, so each vector x is augmented with the coordinate
sqrt(M^2 - |x|^2), where M is the largest norm. This puts all vectors on one sphere. With the query
scaled onto that sphere too, a smaller Euclidean distance means a larger inner product, and the
tree is built on those distances.

Each page entry stores its distance to the parent routing object (router), and internal entries also
store their subtree's covering radius. By the triangle inequality,
|d(query, router) - d(entry, router)| - radius is a lower bound on the distance from the query to
anything in the subtree, available without computing the entry's own distance. Distances are used
only for pruning, with a rounding tolerance; ranking uses exact scores.
"""

from collections.abc import Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Scores that overflow int64 are clamped to plus or minus this value for ranking.
OVERFLOW_SCORE = np.iinfo(np.int64).max

# Rounding tolerance on the unit sphere. Distances near 0 lose half of their significant digits.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """The entries of one node. Leaf pages store the indexed vectors and have no `children`."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class Root(NamedTuple):
    """The root node over all shards: unit-sphere `routers`, their covering `radii`, and scale M."""

    routers: np.ndarray
    radii: np.ndarray
    scale: float

    @classmethod
    def spanning(cls, sample: np.ndarray, max_entries: int, scale: float) -> "Root":
        """Select routers from the sample by farthest-first traversal to keep radii small."""
        points = _project_to_unit_sphere(sample, scale)
        selected = [0]
        max_cosines = points @ points[0]
        while len(selected) < max_entries and max_cosines.min() < 1 - _TOLERANCE:
            selected.append(max_cosines.argmin())
            max_cosines = np.maximum(max_cosines, points @ points[selected[-1]])
        return cls(points[selected], np.zeros(len(selected)), scale)

    @property
    def width(self) -> int:
        return self.routers.shape[1] - 1

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to the nearest router for each stored vector."""
        cosines = _project_to_unit_sphere(vectors, self.scale) @ self.routers.T
        return cosines.argmax(axis=1), _chord_distances(cosines.max(axis=1))

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the nearest router for each query."""
        return (queries @ self.routers[:, :-1].T).argmax(axis=1)

    def admits(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return a query-by-entry mask of the subtrees that could reach each minimum score."""
        norms = np.linalg.norm(queries, axis=1)
        router_distances = _chord_distances(
            queries @ self.routers[:, :-1].T / np.maximum(norms, 1)[:, None]
        )
        return (
            router_distances - self.radii
            <= _search_radius(min_scores, norms, self.scale)[:, None]
        )


class SearchResult(NamedTuple):
    """Top ids and scores per query, padded with NO_SCORE, and the count of inner products computed."""

    ids: np.ndarray
    scores: np.ndarray
    products: int


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, capacity: int
) -> tuple[list[Page], float]:
    """Bulk-load one or more integer vectors and return the pages (root last) and the scale M."""
    scale = float(np.linalg.norm(vectors, axis=1).max()) or 1.0
    points = _project_to_unit_sphere(vectors, scale)
    pages = []

    def build_subtree(rows: np.ndarray, rows_per_entry: int) -> tuple[int, float, int]:
        """Append the subtree's pages and return its router, covering radius and page index."""
        router = rows[np.argmax(points[rows] @ points[rows].mean(axis=0))]
        if rows_per_entry == 1:
            entries = rows
            radii = np.zeros(len(rows))
            children = np.empty(0, np.int64)
        else:
            groups = _partition(points, rows, -(-len(rows) // rows_per_entry))
            subtrees = [
                build_subtree(group, rows_per_entry // capacity) for group in groups
            ]
            entries, radii, children = map(np.array, zip(*subtrees))
        parent_distances = np.linalg.norm(points[entries] - points[router], axis=1)
        pages.append(
            Page(ids[entries], vectors[entries], parent_distances, radii, children)
        )
        return (
            router,
            np.linalg.norm(points[rows] - points[router], axis=1).max(),
            len(pages) - 1,
        )

    rows_per_entry = 1
    while rows_per_entry * capacity < len(ids):
        rows_per_entry *= capacity
    build_subtree(np.arange(len(ids)), rows_per_entry)
    return pages, scale


def search_tree(
    pages: Sequence[Page],
    scale: float,
    queries: np.ndarray,
    k: int,
    excluded_ids: np.ndarray | None,
    min_scores: np.ndarray | int = NO_SCORE,
) -> SearchResult:
    """Return the top-k inner products for each query, breaking ties by smaller id.

    Queries traverse the tree as a batch. Pages are visited best-first by lower bound, and only for
    queries whose current k-th best score does not prune them. `excluded_ids` holds each query's own
    id to prevent self-matches. `min_scores` holds k-th best scores from other trees; results below
    them may be omitted.
    """
    norms = np.linalg.norm(queries, axis=1)
    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), NO_SCORE)
    min_scores = np.full(len(queries), min_scores)
    search_radii = _search_radius(min_scores, norms, scale)
    num_products = 0
    # float64 multiplication is faster, and is exact as long as every sum stays below 2^53.
    score_bound = scale * norms.max(initial=0)
    dtype = (
        np.float64
        if score_bound < 2.0**52
        else np.int64 if score_bound < 2.0**62 else object
    )
    queries = queries.astype(dtype)

    query_indices = np.arange(len(queries))
    queue = [(0.0, len(pages) - 1, query_indices, np.zeros(len(queries)), None)]
    while queue:
        _, page_index, active, lower_bounds, router_distances = heappop(queue)
        page = pages[page_index]
        is_candidate = np.repeat(
            (lower_bounds <= search_radii[active])[:, None], len(page.ids), axis=1
        )
        if router_distances is not None:
            entry_bounds = (
                abs(router_distances[:, None] - page.parent_distances) - page.radii
            )
            is_candidate &= entry_bounds <= search_radii[active, None]
        active = active[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        if not len(entries):
            continue
        scores = queries[active] @ page.vectors[entries].T.astype(dtype)
        num_products += scores.size

        if len(page.children):
            distances = _chord_distances(
                scores.astype(float) / (scale * np.maximum(norms[active, None], 1))
            )
            for entry, entry_distances in zip(entries, distances.T):
                lower_bounds = entry_distances - page.radii[entry]
                heappush(
                    queue,
                    (
                        lower_bounds.min(),
                        page.children[entry],
                        active,
                        lower_bounds,
                        entry_distances,
                    ),
                )
            continue

        scores = (
            scores.clip(-OVERFLOW_SCORE, OVERFLOW_SCORE) if dtype is object else scores
        ).astype(np.int64)
        ids = np.broadcast_to(page.ids[entries], scores.shape)
        if excluded_ids is not None:
            scores[ids == excluded_ids[active, None]] = NO_SCORE
        can_improve = scores.max(axis=1) >= min_scores[active]
        active = active[can_improve]
        ids = np.hstack([top_ids[active], ids[can_improve]])
        scores = np.hstack([top_scores[active], scores[can_improve]])
        order = np.lexsort((ids, ~scores))[:, :k]
        top_ids[active] = np.take_along_axis(ids, order, axis=1)
        top_scores[active] = np.take_along_axis(scores, order, axis=1)
        min_scores[active] = np.maximum(min_scores[active], top_scores[active, -1])
        search_radii[active] = _search_radius(min_scores[active], norms[active], scale)
    return SearchResult(top_ids, top_scores, num_products)


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _search_radius(
    min_scores: np.ndarray, norms: np.ndarray, scale: float
) -> np.ndarray:
    """Convert each query's minimum score to a maximum distance, which is infinite for zero queries."""
    distances = (
        _chord_distances(min_scores / (scale * np.maximum(norms, 1))) + _TOLERANCE
    )
    return np.where((min_scores != NO_SCORE) & (norms > 0), distances, np.inf)


def _project_to_unit_sphere(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Scale the vectors and append a coordinate so that they lie on the unit sphere."""
    scaled = vectors / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _partition(
    points: np.ndarray, rows: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Recursively bisect rows between distant pivots into balanced groups, even if points are equal."""
    if num_parts == 1:
        return [rows]
    subset = points[rows]
    pivot_a = subset[np.argmin(subset @ subset.mean(axis=0))]
    pivot_b = subset[np.argmin(subset @ pivot_a)]
    rows = rows[np.argsort(subset @ (pivot_a - pivot_b), kind="stable")]
    left_parts = num_parts // 2
    split = len(rows) * left_parts // num_parts
    return _partition(points, rows[:split], left_parts) + _partition(
        points, rows[split:], num_parts - left_parts
    )
