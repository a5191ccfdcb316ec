"""Ball index over clustered vectors. Each ball bounds a query's inner product with its members."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, xxhash64

from playlake.sources.scratch import materialize

# The ball count scales with the vector count, up to a cap. Only the centroids are fitted on a
# sample; every vector is assigned to a ball, and each radius covers all of that ball's vectors.
_VECTORS_PER_BALL = 24
_MAX_BALLS = 1024
_SAMPLE_VECTORS = 16_384
_KMEANS_ITERATIONS = 4

_ROUNDING_TOLERANCE = 1e-9

# Number of queries scored against all balls at once, regardless of the Arrow batch size.
_QUERY_BATCH_SIZE = 256


class BallIndex(NamedTuple):
    """The centroid, radius and vector count of each ball."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def first(self, query_col: str, k_col: str) -> Column:
        """Select the top balls by centroid score until they contain at least `k_col` vectors."""

        @arrow_udf("array<int>")
        def select_balls(queries: pa.Array, k: pa.Array) -> pa.Array:
            return _select_balls_in_chunks(self._first, queries, k)

        return select_balls(query_col, k_col)

    def further(self, query_col: str, k_col: str, min_score_col: str) -> Column:
        """Select the balls outside `first` whose score upper bound is at least `min_score_col`."""

        @arrow_udf("array<int>")
        def select_balls(
            queries: pa.Array, k: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            return _select_balls_in_chunks(self._further, queries, k, min_scores)

        return select_balls(query_col, k_col, min_score_col)

    def _further(
        self, queries: np.ndarray, k: pa.Array, min_scores: pa.Array
    ) -> np.ndarray:
        radii = self.radii + _ROUNDING_TOLERANCE * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        upper_bounds = queries @ self.centres.T + np.outer(
            np.linalg.norm(queries, axis=1), radii
        )
        return (upper_bounds >= min_scores.to_numpy()[:, None]) & ~self._first(
            queries, k
        )

    def _first(self, queries: np.ndarray, k: pa.Array) -> np.ndarray:
        # Sum one dimension at a time so that a query's scores do not depend on its batch.
        scores = sum(map(np.outer, queries.T, self.centres.T))
        order = np.argsort(-scores, axis=1, kind="stable")
        mask = np.zeros(scores.shape, bool)
        n_preceding = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        np.put_along_axis(mask, order, n_preceding < k.to_numpy()[:, None], axis=1)
        return mask


def build_ball_index(
    df: DataFrame, key_col: str, vector_col: str
) -> tuple[DataFrame, BallIndex]:
    """Return `df` materialized with each row's `ball` ID, and the index. `df` must not be empty."""
    sample = (
        df.orderBy(xxhash64(key_col), key_col)
        .limit(_SAMPLE_VECTORS)
        .toArrow()[vector_col]
    )
    n_balls = min(df.count() // _VECTORS_PER_BALL + 1, _MAX_BALLS)
    centroids = _fit_centroids(_to_matrix(sample.combine_chunks()), n_balls)

    @arrow_udf("ball int, distance double")
    def assign(vectors: pa.Array) -> pa.Array:
        vectors = _to_matrix(vectors)
        balls = _nearest_centroids(vectors, centroids)
        distances = np.linalg.norm(vectors - centroids[balls], axis=1)
        return pa.StructArray.from_arrays(
            [balls.astype(np.int32), distances], ["ball", "distance"]
        )

    assigned = materialize(
        df.withColumn("place", assign(vector_col)).select(*df.columns, "place.*")
    )
    radii = np.zeros(len(centroids))
    sizes = np.zeros(len(centroids), np.int64)
    for ball, radius, size in (
        assigned.groupBy("ball").agg(F.max("distance"), count("*")).collect()
    ):
        radii[ball], sizes[ball] = radius, size
    return assigned, BallIndex(centroids, radii, sizes)


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run k-means with farthest-first initialization, which keeps the ball radii small."""
    seeds = []
    distances = np.full(len(sample), np.inf)
    while len(seeds) < n_clusters and distances.max() > 0:
        seeds.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(sample - sample[seeds[-1]], axis=1)
        )
    centroids = sample[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        _, balls = np.unique(_nearest_centroids(sample, centroids), return_inverse=True)
        centroids = np.transpose(
            [np.bincount(balls, dim) / np.bincount(balls) for dim in sample.T]
        )
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate(
        [(x @ centroids.T - half_sq_norms).argmax(axis=1) for x in chunks]
    )


def _select_balls_in_chunks(
    mask_fn: Callable, queries: pa.Array, *columns: pa.Array
) -> pa.Array:
    """Apply `mask_fn` to chunks of `queries` and `columns`, returning each query's selected balls."""
    starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    chunks = (
        [c.slice(start, _QUERY_BATCH_SIZE) for c in (queries, *columns)]
        for start in starts
    )
    return pa.concat_arrays(
        [_mask_to_indices(mask_fn(_to_matrix(q), *args)) for q, *args in chunks]
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _mask_to_indices(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true entries in each row."""
    offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))
