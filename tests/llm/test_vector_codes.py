"""Tests for product quantization with distance bounds, checked against naive Lloyd's k-means."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import PythonException

from playlake.llm import queries
from playlake.llm.drake_bounds import (
    Bounds,
    estimate_num_bounds,
    reassign,
    exhaustive_search,
)
from playlake.llm.vector_codes import (
    PRODUCT_CODES_SQL,
    compress_vectors,
    encode_vectors,
    decode_vectors,
    with_group_error,
)
from playlake.session import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    run_sql_on_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_explain_output, rows


def table(spark, records, num_partitions: int = 2):
    return create_local_df(
        spark, records, "vec_id bigint, vector array<bigint>"
    ).repartition(num_partitions)


def reference_quantize(
    vectors, num_subspaces: int, num_centroids: int, iterations: int, dtype=np.int64
):
    """Return the codes, squared errors and codebooks. Vectors must be sorted by ID."""
    subvectors = np.array(vectors, dtype).reshape(len(vectors), num_subspaces, -1)
    codebooks = subvectors[:num_centroids].swapaxes(0, 1).copy()
    for remaining in range(iterations, -1, -1):
        squared_distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = squared_distances.argmin(axis=2)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            members = subvectors[codes[:, subspace] == centroid, subspace]
            if remaining and len(members):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return codes.tolist(), squared_distances.min(axis=2).sum(axis=1).tolist(), codebooks


def test_query_matches_reference_quantization(spark, tables):
    input_rows = rows(
        queries.read_table(spark, tables, "embeddings"), "vec_id", "label", "embedding"
    )
    ids, labels, vectors = zip(
        *(
            (vec_id, label, [math.floor(256 * x) for x in vector])
            for vec_id, label, vector in input_rows
            if vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        )
    )
    codes, errors, codebooks = reference_quantize(vectors, 16, 64, 2)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    result = queries.compressed_embeddings(spark, tables).toArrow()
    assert_same_rows(result, run_sql_on_table(tables, "embeddings", PRODUCT_CODES_SQL))
    assert rows(result) == [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in zip(ids, labels, codes, errors)
    ]


@pytest.mark.parametrize("spread", [3, 200, 10**6])
@pytest.mark.parametrize("tracked", [0, 3, 11])
def test_stored_bounds_stay_valid_across_centroid_updates_and_ties(spread, tracked):
    rng = np.random.default_rng(spread)
    subvectors, codebook = (
        rng.integers(-spread, spread, (size, 2)) for size in (500, 12)
    )
    bounds = exhaustive_search(subvectors, codebook, tracked)
    for _ in range(12):
        step = rng.integers(-1, 2, codebook.shape) * rng.integers(0, spread // 10 + 2)
        stored_bounds = Bounds(bounds.entries, bounds.stored_limits())
        previous_codebook = codebook
        codebook = codebook + step * (rng.random((12, 1)) < 0.4)
        bounds, _ = reassign(subvectors, previous_codebook, codebook, stored_bounds)
        squared_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        assert np.array_equal(bounds.entries[:, 0], squared_distances.argmin(axis=1))


def test_bounds_prune_most_searches_and_fewer_are_tracked_as_clusters_converge(spark):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (32, 8))
    vectors = (
        centroids[np.arange(2000) % 32] + rng.integers(-40, 40, (2000, 8))
    ).tolist()
    result = compress_vectors(
        table(spark, list(enumerate(vectors)), 3), 2, 32, 3, tracked=8
    )
    *expected, codebooks = reference_quantize(vectors, 2, 32, 3)
    assert rows(result.rows, "vec_id", "code", "error") == list(
        zip(range(2000), *expected)
    )
    assert np.array_equal(result.codebooks, codebooks)
    assert [sum(depths) for depths in result.depths] == [4000] * 3
    assert len(result.depths[0]) == 10 and len(result.depths[-1]) == 4
    assert result.depths[-1][0] > 3600 and result.depths[-1][-1] < 40


def test_estimates_num_bounds_from_search_depths():
    assert estimate_num_bounds([50, 30, 19, 1, 0, 7], fewest=1) == 2
    assert estimate_num_bounds([100, 0, 0, 0, 0, 0], fewest=1) == 1
    assert estimate_num_bounds([0, 0, 0, 0, 9, 90], fewest=1) == 4


def test_handles_edge_case_rows(spark):
    records = [
        (1, None),
        (2, [1, None]),
        (3, []),
        (4, [7]),
        (5, [-3, 0, 9]),
        (5, [-3, 0, 9]),
    ]
    records += [(6, [2, 2, 2]), (6, [1, 1, 1]), (None, [-8, 1, 1])]
    input_df = with_clashing_columns(table(spark, records)).selectExpr(
        "*", "'own' AS code", "1 entries"
    )
    padded = [[0] * 4, [7, 0, 0, 0], *[[-3, 0, 9, 0]] * 2, [1, 1, 1, 0], [2, 2, 2, 0]]
    padded.append([-8, 1, 1, 0])
    for num_centroids in (5, 64):
        result = compress_vectors(input_df, 2, num_centroids)
        *expected, codebooks = reference_quantize(padded, 2, num_centroids, 2)
        *rows_with_id, null_id_row = zip([3, 4, 5, 5, 6, 6, None], *expected)
        assert rows(result.rows, "vec_id", "code", "error") == [
            null_id_row,
            *sorted(rows_with_id),
        ]
        assert np.array_equal(result.codebooks, codebooks)
    assert result.rows.columns == [*input_df.columns, "error"]
    assert set(rows(result.rows, "entries", *CONFLICTING_COLUMNS)) == {
        (1, *(f"own {c}" for c in CONFLICTING_COLUMNS))
    }


def test_input_without_valid_vectors_returns_no_codes(spark):
    result = compress_vectors(table(spark, [(1, None)]))
    assert rows(with_group_error(result.rows, "vec_id", "total")) == []
    assert result.codebooks.size == 0


def test_large_components_stay_exact_until_squared_error_overflows(spark):
    vectors = [
        [2**62, 0],
        [2**62 + 10, 0],
        [0, 0],
        [2**62 + 6, 1],
        [2**62 + 4, 1],
        [-(2**31), 5],
    ]
    input_df = table(spark, list(enumerate(vectors)))
    expected = zip(range(6), *reference_quantize(vectors, 1, 3, 2, object)[:2])
    assert rows(
        compress_vectors(input_df, 1, 3).rows, "vec_id", "code", "error"
    ) == list(expected)
    with pytest.raises(PythonException, match="Overflow"):
        compress_vectors(input_df, 1, 1)


def test_encode_decode_matches_reference_codes_and_reconstruction_error(spark):
    vectors = np.random.default_rng(2).integers(-4, 4, (2500, 6)).tolist()
    codes, errors, codebooks = reference_quantize(vectors, 3, 9, 2)
    encoded_df = encode_vectors(table(spark, list(enumerate(vectors)), 1), codebooks)
    decoded_df = decode_vectors(encoded_df, codebooks)
    _, actual_codes, reconstructed = zip(
        *rows(decoded_df, "vec_id", "code", "restored")
    )
    assert list(actual_codes) == codes
    assert ((np.array(reconstructed) - vectors) ** 2).sum(axis=1).tolist() == errors
    assert "from_json" not in get_explain_output(decoded_df)


def test_encode_decode_handles_edge_case_rows(spark):
    codebooks = np.array([[[0, 0], [4, 4]], [[9, 9], [1, 0]]])
    vectors = [None, [1, None], [1] * 5, [], [5, 5, 1], [2, 2, 9, 9], [2, 2, 9, 9]]
    input_df = with_clashing_columns(table(spark, list(enumerate(vectors)))).selectExpr(
        "*", "0 code"
    )
    decoded_df = decode_vectors(encode_vectors(input_df, codebooks), codebooks)
    assert decoded_df.columns == [*input_df.columns, "restored"]
    assert [row[1:] for row in rows(decoded_df, "vec_id", "code", "restored")] == [
        *[(None, None)] * 3,
        ([0, 1], [0, 0, 1, 0]),
        ([1, 1], [4, 4, 1, 0]),
        *[([0, 0], [0, 0, 9, 9])] * 2,
    ]
    assert set(rows(encode_vectors(input_df, codebooks[:, :0]), "code")) == {(None,)}
    assert (
        rows(decode_vectors(encode_vectors(input_df.limit(0), codebooks), codebooks))
        == []
    )
    invalid_codes = [
        (code,) for code in ([], [0], [0, 2], [-1, 0], [0, None], [0, 0, 0])
    ]
    invalid_df = decode_vectors(
        create_local_df(spark, invalid_codes, "code array<int>"), codebooks
    )
    assert rows(invalid_df, "restored") == [(None,)] * 6


def test_sums_errors_by_group_with_nulls_as_one_group(spark):
    errors_df = create_local_df(
        spark, [(None, 1), (None, 2), (7, 4), (8, 0)], "group int, error bigint"
    )
    result_df = with_group_error(errors_df, "group", "total")
    assert rows(result_df) == [(None, 1, 3), (None, 2, 3), (7, 4, 4), (8, 0, 0)]
