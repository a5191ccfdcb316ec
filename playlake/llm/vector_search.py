"""Exact top-k search by integer inner product, over a table of M-tree pages.

The tree's root has a bounded number of entries and travels with the job. Every vector lies below
the entry with the nearest router. An entry's vectors are cut into shards of bounded size by a hash
of their ids, so equal vectors never pile up, and each shard is a subtree of pages.

The search is best first. A query visits one shard of its nearest entry, and takes the k-th score
found there as its floor. It then goes only to the entries whose covering radii leave room for that
score. Queries reach a shard in blocks of bounded size, and each shard returns k results at most.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playlake.functions.lists import collection_literal
from playlake.llm.mtree import (
    NO_SCORE,
    OVERFLOW_SCORE,
    Page,
    Root,
    build_tree,
    search_tree,
)
from playlake.skew import spread, top_n_per_key
from playlake.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

_BATCH_ROWS = 1024
_SQUARED_NORM_SQL = "aggregate(vector, 0D, (total, x) -> total + pow(x, 2))"
_COGROUP_KEYS = ("entry", "shard", "block")

_PAGES_SCHEMA = pa.schema(
    {
        "entry": pa.int64(),
        "shard": pa.int64(),
        "page": pa.int64(),
        "scale": pa.float64(),
        "ids": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "parent_distances": pa.list_(pa.float64()),
        "radii": pa.list_(pa.float64()),
        "children": pa.list_(pa.int64()),
    }
)

TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


@dataclass(frozen=True)
class VectorIndex:
    """The `root`, the number of `shards` below each of its entries, and all their `pages`."""

    root: Root
    shards: list[int]
    pages: DataFrame


def quantize(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) of each component, or null where that is no 64-bit integer."""
    scaled = transform(vector, lambda x: x.cast("double") * steps)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 16_384,
    page_entries: int = 32,
    root_entries: int = 1024,
    sample_rows: int = 16_384,
) -> VectorIndex:
    """Index every usable integer vector. The root's routers are chosen among `sample_rows` of them.

    A row takes no part if its id, its vector or a component is null. Short and empty vectors are
    padded with zeros. Of rows that share an id, that with the greatest vector counts. Other columns
    are ignored.
    """
    if page_entries < 2:
        raise ValueError("A page must hold two entries at least.")

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        pages, scale = build_tree(
            shard["id"].to_numpy(), _to_padded_matrix(shard["vector"]), page_entries
        )
        columns = [[part.ravel() for part in field] for field in zip(*pages)]
        heads = [[shard[name][0].as_py()] * len(pages) for name in ("entry", "shard")]
        heads += [np.arange(len(pages)), [scale] * len(pages)]
        return pa.table([*heads, *columns], schema=_PAGES_SCHEMA)

    rows, found = materialize_with_metrics(
        _select_valid_vectors(vectors, id_column, vector_column),
        vectors="count(*)",
        width="coalesce(max(size(vector)), 0)",
        square=f"greatest(max({_SQUARED_NORM_SQL}), 1)",
    )
    drawn = rows.orderBy(xxhash64("id")).limit(sample_rows).toArrow()["vector"]
    sample = (
        _to_padded_matrix(drawn, found["width"]) if len(drawn) else np.zeros((1, 0))
    )
    entries = min(root_entries, 2 * found["vectors"] // shard_rows + 1)
    root = Root.spanning(sample, entries, sqrt(found["square"]))

    fields = "entry long, distance double"
    placed = _materialize_with_fields(
        rows, root, fields, lambda matrix, _: root.place(matrix)
    )
    shards = [1] * len(root.radii)
    radii = root.radii.copy()
    extents = placed.groupBy("entry").agg(count("*"), F.max("distance"))
    for entry, size, radius in extents.collect():
        shards[entry], radii[entry] = -(-size // shard_rows), radius
    dealt = spread(
        placed.withColumn("shard", _hash_bucket(shards, "shard")), "entry", "shard"
    )
    subtrees = dealt.groupBy("entry", "shard")
    pages = materialize(subtrees.applyInArrow(build, from_arrow_schema(_PAGES_SCHEMA)))
    release_materialized(rows, placed)
    return VectorIndex(root._replace(radii=radii), shards, pages)


def top_inner_products(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Each query's k highest scores, or all if fewer: `query_id`, `rank`, `vec_id` and `score`.

    Ties go to the smaller id. Queries are usable by the rules of `build_index`; an unusable one
    gives no rows, and so does an empty index. Scores are exact at any size, and an error is raised
    only if one that belongs in the result does not fit 64 bits.
    """
    root = index.root

    def search(pages: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(pages, block, k, exclude_own_id)

    def ask(visits: DataFrame) -> DataFrame:
        sides = _replicate_pages_by_block(index, visits, block_rows)
        trees, blocks = (
            spread(side, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS) for side in sides
        )
        return trees.cogroup(blocks).applyInArrow(
            search, "id long, vec_id long, score long"
        )

    def ranked(answers: DataFrame) -> DataFrame:
        return top_n_per_key(answers, ["id"], [desc("score"), "vec_id"], k)

    def admitted(matrix: np.ndarray, rows: pa.RecordBatch) -> list:
        return [
            list(map(np.flatnonzero, root.admits(matrix, rows["floor"].to_numpy())))
        ]

    usable = _select_valid_vectors(queries, id_column, vector_column)
    homed = _materialize_with_fields(
        usable, root, "entry long", lambda matrix, _: [root.nearest(matrix)]
    )
    homes = homed.withColumn("shard", _hash_bucket(index.shards, "shard"))
    nearby = materialize(ranked(ask(homes.withColumn("floor", lit(NO_SCORE)))))

    floors = nearby.where(col("rank") == k).selectExpr("id", "score AS floor")
    bounded = homes.join(floors, "id", "left").fillna({"floor": NO_SCORE})
    bounded = bounded.selectExpr("id", "vector", "floor", "array(entry, shard) AS home")
    further = (
        _materialize_with_fields(bounded, root, "entries array<long>", admitted)
        .selectExpr("* EXCEPT (entries)", "explode(entries) AS entry")
        .withColumn(
            "shard", explode(sequence(lit(0), _lookup_by_entry(index.shards) - 1))
        )
        .where("array(entry, shard) != home")
    )
    release_materialized(homed)
    best = ranked(nearby.drop("rank").unionByName(ask(further.drop("home"))))
    score = f"IF(abs(score) = {OVERFLOW_SCORE}L, raise_error('A score overflows 64 bits.'), score) score"
    return best.selectExpr("id AS query_id", "rank", "vec_id", score)


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    usable = rows.where("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    return usable.groupBy("id").agg(F.max("vector").alias("vector"))


def _materialize_with_fields(
    rows: DataFrame, root: Root, fields: str, columns: Callable
) -> DataFrame:
    """A written copy of the rows with more `fields`, made by `columns(matrix, batch)`."""
    schema = StructType([*rows.schema, *StructType.fromDDL(fields)])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pa.table(batch).to_batches(_BATCH_ROWS):
                added = columns(_to_padded_matrix(some["vector"], root.width), some)
                yield pa.record_batch([*some.columns, *added], schema.names)

    return materialize(rows.mapInArrow(extend, schema))


def _replicate_pages_by_block(
    index: VectorIndex, visits: DataFrame, block_rows: int
) -> list[DataFrame]:
    """The pages once for each `block` of their entry's visitors, and each visit's block."""
    blocks = [0] * len(index.shards)
    visitors = visits.groupBy("entry", "shard").count()
    for entry, most in visitors.groupBy("entry").max("count").collect():
        blocks[entry] = -(-most // block_rows)
    visited = index.pages.where(_lookup_by_entry(blocks) > 0)
    return [
        visited.withColumn(
            "block", explode(sequence(lit(0), _lookup_by_entry(blocks) - 1))
        ),
        visits.withColumn("block", _hash_bucket(blocks, "block")),
    ]


def _lookup_by_entry(numbers: list[int]) -> Column:
    return collection_literal(numbers, "array<long>")[col("entry")]


def _hash_bucket(numbers: list[int], seed: str) -> Column:
    """A draw by the row's id, from 0 up to its entry's number."""
    return pmod(xxhash64(lit(seed), "id"), _lookup_by_entry(numbers))


def _search_shard(
    pages: pa.Table, block: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    found = [np.empty((3, 0), np.int64)]
    if pages.num_rows:
        tree = _deserialize_tree(pages)
        scale = pages["scale"][0].as_py()
        for some in block.combine_chunks().to_batches(_BATCH_ROWS):
            asking = some["id"].to_numpy()
            floors = some["floor"].to_numpy()
            matrix = _to_padded_matrix(some["vector"], tree[0].vectors.shape[1])
            own_ids = asking if exclude_own_id else None
            ids, scores, _ = search_tree(tree, scale, matrix, k, own_ids, floors)
            rows, places = np.nonzero(
                (scores != NO_SCORE) & (scores >= floors[:, None])
            )
            found.append(
                np.stack([asking[rows], ids[rows, places], scores[rows, places]])
            )
    return pa.table(list(np.hstack(found)), ["id", "vec_id", "score"])


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Vectors as rows, padded with zeros. Components beyond `width` would only meet zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _deserialize_tree(pages: pa.Table) -> list[Page]:
    fields = pages.sort_by("page").select(Page._fields).columns
    flat = ([value.values.to_numpy() for value in row] for row in zip(*fields))
    return [
        Page(ids, vectors.reshape(len(ids), vectors.size // len(ids)), *bounds)
        for ids, vectors, *bounds in flat
    ]
