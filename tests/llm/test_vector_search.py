"""Tests for exact top-k vector search, checked against a brute-force reference."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlake.llm import queries
from playlake.llm.mtree import build_tree, search_tree
from playlake.llm.vector_search import (
    TOP_INNER_PRODUCTS_SQL,
    build_index,
    quantize,
    top_inner_products,
)
from playlake.session import create_local_df
from tests.llm.corpus import run_sql_on_table, with_clashing_columns
from tests.support import assert_same_rows, rows


def brute_force_top_k(
    vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids.tolist():
        scored = [
            (-score, i)
            for i, score in enumerate((vectors @ vectors[query_id]).tolist())
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        ]
    return results


def run_search(vectors: np.ndarray, query_ids: np.ndarray, k: int, capacity: int):
    tree = build_tree(np.arange(len(vectors)), vectors, capacity)
    ids, scores, num_products = search_tree(*tree, vectors[query_ids], k, query_ids)
    indices = np.ndindex(ids.shape)
    return [
        (query_ids[q], rank + 1, ids[q, rank], scores[q, rank]) for q, rank in indices
    ], num_products


def test_query_matches_reference_sql(spark, tables):
    expected = run_sql_on_table(tables, "embeddings", TOP_INNER_PRODUCTS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, tables), expected)


@pytest.mark.parametrize(
    ("width", "size"), [(1, 3), (2, 2), (3, 100), (4, 2**29), (64, 60)]
)
def test_tree_search_matches_brute_force_with_ties_and_large_scores(width, size):
    vectors = np.random.default_rng(width).integers(-size, size + 1, (700, width))
    vectors[::3], vectors[10] = vectors[0], 0
    query_ids = np.arange(0, 700, 10)
    assert run_search(vectors, query_ids, 5, capacity=4)[0] == brute_force_top_k(
        vectors, query_ids, 5
    )
    for single_query in query_ids[:12, None]:
        assert run_search(vectors, single_query, 5, capacity=4)[0] == brute_force_top_k(
            vectors, single_query, 5
        )


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids.repeat(200, axis=0) + rng.normal(0, 10, (8000, 16))).astype(
        np.int64
    )
    actual, num_products = run_search(vectors, np.array([17]), 5, capacity=16)
    assert (
        actual == brute_force_top_k(vectors, np.array([17]), 5) and num_products < 1600
    )


def test_sharding_and_query_blocking_do_not_change_results(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (300, 3))
    df = create_local_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    index = build_index(df, shard_rows=50, page_entries=4)
    result_df = top_inner_products(index, df, 3, block_rows=100)
    assert rows(result_df) == brute_force_top_k(vectors, np.arange(300), 3)


def test_queries_prune_shards_outside_their_cluster(spark):
    rng = np.random.default_rng(3)
    centroids = 1000 * np.eye(12)[rng.integers(0, 12, 1200)]
    vectors = (centroids + rng.normal(0, 10, centroids.shape)).astype(np.int64)
    vectors[::3] = vectors[0]
    df = create_local_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    index = build_index(df, shard_rows=100)
    query_ids = np.arange(0, 1200, 20)
    actual = rows(top_inner_products(index, df.filter("vec_id % 20 = 0"), 5))
    assert actual == brute_force_top_k(vectors, query_ids, 5)
    score_thresholds = np.array([score for _, rank, _, score in actual if rank == 5])
    assert index.root.admits(vectors[query_ids], score_thresholds).mean() < 0.2
    leaves_df = index.pages.filter("size(children) = 0")
    shard_sizes_df = leaves_df.groupBy("entry", "shard").agg(F.sum(F.size("ids")))
    assert max(size for *_, size in rows(shard_sizes_df)) < 130


def test_handles_edge_case_rows(spark):
    records = [
        *((1, [1.0, -0.001]), (1, [1.0, -0.001]), (2, [0.5]), (3, [])),
        (4, [0.0, 1.0] + [0.0] * 9000),
        *(
            (None, [1.0]),
            (5, None),
            (6, [None]),
            (7, [float("nan")]),
            (8, [float("-inf")]),
        ),
        *((9, [1e30]), (10, [1e8])),
    ]
    df = with_clashing_columns(
        create_local_df(spark, records, "vec_id long, floats array<double>")
    )
    df = df.withColumn("vector", quantize(col("floats")))
    index = build_index(df)
    assert rows(top_inner_products(index, df.filter("vec_id NOT IN (2, 4)"), 5)) == [
        *((1, 1, 10, 65536 * 10**8), (1, 2, 2, 32768), (1, 3, 3, 0), (1, 4, 4, -256)),
        *((3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 4, 0), (3, 4, 10, 0)),
        *(
            (10, 1, 1, 65536 * 10**8),
            (10, 2, 2, 32768 * 10**8),
            (10, 3, 3, 0),
            (10, 4, 4, 0),
        ),
    ]
    including_self_df = top_inner_products(
        index, df.filter("vec_id = 1"), 2, exclude_own_id=False
    )
    assert rows(including_self_df) == [(1, 1, 10, 65536 * 10**8), (1, 2, 1, 65537)]
    assert top_inner_products(index, df.limit(0), 5).collect() == []
    assert top_inner_products(build_index(df.limit(0)), df, 5).collect() == []


def test_overflow_raises_only_for_scores_in_top_k(spark):
    records = [(1, [2**40, 1]), (2, [-(2**40), 0]), (3, [2**22, 3]), (4, [2**22, 2])]
    df = create_local_df(spark, records, "vec_id long, vector array<long>")
    index = build_index(df)
    query_df = df.filter("vec_id = 1")
    assert rows(top_inner_products(index, query_df, 2)) == [
        (1, 1, 3, 2**62 + 3),
        (1, 2, 4, 2**62 + 2),
    ]
    with pytest.raises(PySparkException, match="overflows"):
        top_inner_products(index, query_df, 3).collect()
