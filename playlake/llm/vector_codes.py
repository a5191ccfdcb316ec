"""Product quantization: compress a vector by mapping each subvector to its nearest centroid.

Codebooks are trained on all vectors with Lloyd's algorithm in exact integer arithmetic, so results
do not depend on partitioning. Each iteration is one pass that rewrites every vector with its
subvectors' distance bounds (see `drake_bounds`), plus one aggregation whose result is no larger
than the codebooks. Vectors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playlake.functions.lists import collection_literal
from playlake.llm.drake_bounds import (
    BOUND_DTYPE,
    Bounds,
    estimate_num_bounds,
    reassign,
    exhaustive_search,
    squared_distances,
)
from playlake.llm.text import lengths_to_offsets, row_as_struct
from playlake.llm.word_cache import buffers, pieces
from playlake.skew import skew_join
from playlake.sources.scratch import release_materialized, materialize

_BATCH_ROWS = 2048
_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "code": pa.list_(pa.int32()),
        "error": pa.int64(),
        "depths": pa.list_(pa.int32()),
        "entries": pa.binary(),
        "limits": pa.binary(),
    }
)

# Quantize the embeddings using Lloyd's algorithm with exhaustive search. Each recursive step
# computes the next codebooks from the previous ones.
_NEAREST_ENTRIES_SQL = """
    SELECT vec_id, part, min([distance, entry])[1] AS error, min([distance, entry])[2] AS entry
    FROM (SELECT vec_id, part, entry, sum((x - centre) * (x - centre))::BIGINT AS distance
        FROM cells JOIN {codebooks} USING (place) GROUP BY ALL)
    GROUP BY ALL"""
PRODUCT_CODES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), cells AS (
    SELECT vec_id, place, place // (len(vector) // 16) AS part, vector[place + 1] AS x
    FROM (SELECT *, unnest(range(len(vector))) AS place FROM usable)
), codebooks(moves, place, entry, centre) AS (
    SELECT 0, place, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, x
    FROM cells QUALIFY entry < 64
    UNION ALL
    SELECT moves + 1, place, entry, coalesce(mean, centre)
    FROM codebooks LEFT JOIN (
        SELECT place, entry, floor(sum(x) / count(*))::BIGINT AS mean
        FROM cells JOIN ({_NEAREST_ENTRIES_SQL.format(codebooks="codebooks")}) USING (vec_id, part)
        GROUP BY ALL
    ) USING (place, entry)
    WHERE moves < 2
), trained AS (
    SELECT place, entry, centre FROM codebooks WHERE moves = 2
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(error)::BIGINT AS error
    FROM ({_NEAREST_ENTRIES_SQL.format(codebooks="trained")})
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place))
        FROM trained JOIN (SELECT DISTINCT place, part FROM cells) USING (place)
       ) AS codebooks_sha256
FROM coded JOIN usable USING (vec_id)
"""


@dataclass(frozen=True)
class VectorCodes:
    """The result of `compress_vectors`.

    Attributes:
        rows: The valid input rows with `code` (one centroid index per subvector) and `error` (the
            squared reconstruction error).
        codebooks: Integer array indexed by subvector, centroid and dimension.
        depths: For each assignment after the first, a histogram of subvector search depths (see
            `drake_bounds.reassign`). Its length reflects how many bounds were tracked.
    """

    rows: DataFrame
    codebooks: np.ndarray
    depths: list[list[int]]


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    tracked: int | None = None,
) -> VectorCodes:
    """Split integer vectors into `parts` equal subvectors, train their codebooks and encode them.

    Codebooks are initialized from up to `entries` vectors with the smallest ids. Each iteration
    assigns every subvector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to its floored mean. A final assignment produces the codes. Each
    subvector starts with `tracked` lower bounds (default `entries // 8`), reduced once fewer are
    sufficient. The number of bounds affects only performance.

    Rows with a null vector or component are dropped. Short and empty vectors are zero-padded to the
    maximum length, and all vectors to a multiple of `parts`. Duplicate rows are kept. Equal ids are
    ordered by vector, and null ids sort last. Other columns are preserved, except that `code` and
    `error` are overwritten. If no rows are valid, the output and codebooks are empty. Raises an
    exception if the reconstruction error overflows 64 bits.
    """
    valid_vectors = vectors.select(
        row_as_struct(),
        col(id_column).alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    ).where("NOT exists(vector, x -> x IS NULL)")
    max_dim = valid_vectors.agg(F.max(size("vector"))).first()[0] or 1
    subvector_dim = -(-max_dim // parts)
    padding = array_repeat(lit(0).cast("long"), parts * subvector_dim - size("vector"))
    valid_vectors = valid_vectors.withColumn("vector", concat("vector", padding))

    seeds = (
        valid_vectors.select("id", "vector")
        .orderBy(asc_nulls_last("id"), "vector")
        .take(entries)
    )
    codebooks = np.array([seed.vector for seed in seeds], np.int64)
    codebooks = codebooks.reshape(len(seeds), parts, subvector_dim).swapaxes(0, 1)
    tracked = max(min(entries // 8 if tracked is None else tracked, len(seeds) - 1), 0)
    min_bounds, depths = -(-tracked // 4), []

    state = _materialize_assignments(valid_vectors.drop("id"), None, codebooks, tracked)
    for _ in range(rounds if seeds else 0):
        prev_codebooks = codebooks
        codebooks = _update_centroids(state, codebooks)
        prev_state = state
        state = _materialize_assignments(state, prev_codebooks, codebooks, tracked)
        release_materialized(prev_state)
        depth_counts = dict(
            state.select(explode("depths")).groupBy("col").count().collect()
        )
        depths.append([depth_counts.get(depth, 0) for depth in range(tracked + 2)])
        tracked = estimate_num_bounds(depths[-1], min_bounds)
    encoded_row = (
        col("row").withField("code", col("code")).withField("error", col("error"))
    )
    return VectorCodes(
        state.select(encoded_row.alias("row")).select("row.*"), codebooks, depths
    )


def encode_vectors(
    vectors: DataFrame,
    codebooks: np.ndarray,
    *,
    vector_column: str = "vector",
    code_column: str = "code",
) -> DataFrame:
    """Encode vectors into `code_column` using trained codebooks, for batch or streaming input.

    Ties are broken by lowest index, and short and empty vectors are zero-padded. The code is null
    if the vector is null, contains a null or exceeds the trained dimension, or if the codebooks are
    empty. All rows (including duplicates) and other columns are preserved. Empty input produces
    empty output.
    """
    parts, entries, subvector_dim = codebooks.shape
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("array<int>")
    def find_nearest_centroids(padded: pa.Array) -> pa.Array:
        subvectors = padded.flatten().to_numpy().reshape(-1, parts, subvector_dim)
        codes = np.empty((len(subvectors), parts), np.int32)
        for start in range(0, len(subvectors), _BATCH_ROWS):
            row_slice = slice(start, start + _BATCH_ROWS)
            for part, codebook in enumerate(codebooks_bc.value):
                codes[row_slice, part] = exhaustive_search(
                    subvectors[row_slice, part], codebook, 0
                ).entries[:, 0]
        offsets = pa.array(
            lengths_to_offsets(np.asarray(padded.is_valid())) * parts, pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, codes.ravel(), mask=padded.is_null())

    vector = col(vector_column).cast("array<long>")
    pad_length = parts * subvector_dim - array_size(vector)
    is_valid = ~exists(vector, isnull) & (pad_length >= 0) & lit(entries > 0)
    padded = concat(vector, array_repeat(lit(0).cast("long"), pad_length))
    return vectors.withColumn(
        code_column, find_nearest_centroids(when(is_valid, padded))
    )


def decode_vectors(
    encoded: DataFrame,
    codebooks: np.ndarray,
    *,
    code_column: str = "code",
    vector_column: str = "restored",
) -> DataFrame:
    """Add `vector_column` by concatenating each code's centroids, using only built-in functions.

    The vector is null unless the code has exactly one valid centroid index per subvector. All rows
    (including duplicates) and other columns are preserved. Empty input produces empty output.
    """
    codebooks_lit = collection_literal(codebooks.tolist(), "array<array<array<long>>>")
    code = col(code_column)
    centroids = transform(
        code, lambda entry, part: get(get(codebooks_lit, part), entry)
    )
    has_valid_length = array_size(code) == len(codebooks)
    return encoded.withColumn(vector_column, when(has_valid_length, flatten(centroids)))


def with_group_error(
    encoded: DataFrame, group_column: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the total `error` per `group_column`; null keys form one group."""
    # Wrap the join key in a struct for null-safe equality.
    keyed = encoded.select(
        row_as_struct(), struct(group_column).alias("group"), "error"
    )
    totals = keyed.groupBy("group").agg(F.sum("error").alias("total"))
    row_with_total = col("row").withField(output_column, col("total")).alias("row")
    return skew_join(keyed, totals, "group").select(row_with_total).select("row.*")


def _materialize_assignments(
    state: DataFrame,
    prev_codebooks: np.ndarray | None,
    codebooks: np.ndarray,
    tracked: int,
) -> DataFrame:
    """Materialize vectors with their assignments. With `prev_codebooks`, `state` must have bounds."""
    codebooks_bc = state.sparkSession.sparkContext.broadcast(
        (prev_codebooks, codebooks)
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield _assign_batch(
                    batch.slice(start, _BATCH_ROWS), *codebooks_bc.value, tracked
                )

    schema = StructType(
        [*state.select("row", "vector").schema, *from_arrow_schema(_ASSIGNMENT_SCHEMA)]
    )
    return materialize(state.drop("code", "error", "depths").mapInArrow(assign, schema))


def _assign_batch(
    batch: pa.RecordBatch,
    prev_codebooks: np.ndarray | None,
    codebooks: np.ndarray,
    tracked: int,
) -> pa.RecordBatch:
    num_rows, (parts, entries, _) = len(batch), codebooks.shape
    index_dtype = np.min_scalar_type(entries - 1)

    def split_parts(values: np.ndarray) -> np.ndarray:
        return values.reshape(num_rows, parts, -1).swapaxes(0, 1)

    def to_binary_array(part_arrays: list[np.ndarray]) -> pa.Array:
        values = np.stack(part_arrays, axis=1).ravel()
        return pieces(values, np.arange(num_rows + 1) * (len(values) // num_rows)).cast(
            pa.binary()
        )

    def to_list_array(part_arrays: list[np.ndarray]) -> pa.Array:
        values = np.stack(part_arrays, axis=1).astype(np.int32).ravel()
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * parts, values
        )

    vectors = batch["vector"].flatten().to_numpy()
    if prev_codebooks is None:
        bounds = [
            exhaustive_search(*args, tracked)
            for args in zip(split_parts(vectors), codebooks)
        ]
        depths = np.full((parts, num_rows), tracked + 1)
    else:
        stored_bounds = (
            buffers(batch["entries"], index_dtype)[0],
            buffers(batch["limits"], BOUND_DTYPE)[0],
        )
        prev_bounds = (
            Bounds(*fields).narrowed(tracked)
            for fields in zip(*map(split_parts, stored_bounds))
        )
        bounds, depths = zip(
            *map(reassign, split_parts(vectors), prev_codebooks, codebooks, prev_bounds)
        )
    codes = [part_bounds.entries[:, 0] for part_bounds in bounds]
    reconstructed = np.hstack(
        [codebook[indices] for codebook, indices in zip(codebooks, codes)]
    )
    columns = [
        to_list_array(codes),
        pa.array(
            squared_distances(vectors.reshape(num_rows, -1), reconstructed), pa.int64()
        ),
        to_list_array(depths),
        to_binary_array(
            [part_bounds.entries.astype(index_dtype) for part_bounds in bounds]
        ),
        to_binary_array([part_bounds.stored_limits() for part_bounds in bounds]),
    ]
    names = ["row", "vector", *_ASSIGNMENT_SCHEMA.names]
    return pa.record_batch([batch["row"], batch["vector"], *columns], names)


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return the codebooks with each non-empty cluster's centroid set to its floored mean."""
    subvector_dim = codebooks.shape[2]
    centroids = codebooks.copy()
    sums = (
        state.selectExpr("code", "posexplode(vector) AS (place, x)")
        .groupBy("place", expr(f"code[place DIV {subvector_dim:d}]"))
        .agg(expr("sum(CAST(x AS decimal(28, 0)))"), F.count("*"))
    )
    for dim, entry, total, count in sums.collect():
        centroids[dim // subvector_dim, entry, dim % subvector_dim] = (
            int(total) // count
        )
    return centroids
