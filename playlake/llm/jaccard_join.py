"""Exact Jaccard self-join on word shingles using parity sketches, returning components or links.

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in all later steps.
2. Each set is sketched per size band, and block frequencies are counted. A set with more unique
   blocks than a match could be missing cannot have a match. This prunes most documents.
3. The remaining sets are joined on their rarest blocks, using only as many as the pigeonhole
   principle requires. Sets that share such a block form a bucket, and every link lies in a bucket.
4. Buckets are never expanded into pairs. Their sets are assigned to tiles of bounded size, and
   tasks compare tiles by Hamming distance and verify close candidates. Adjacent tiles are compared
   first, which connects a large group of near-duplicates in linear time. Then, in buckets that
   still span several components, tiles with sets outside the largest component are compared with
   all of the bucket's tiles, so no link is missed. When there are many such sets, as with pages
   built from one template, the shingles unique to each set are counted first. Those shingles
   always add to the difference between two sets, which prunes most tile pairs.

Shingles are compared by 64-bit hashes; nothing else is probabilistic.
"""

from collections.abc import Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from playlake.llm.block_census import BlockCensus
from playlake.llm.parity_sketch import SimilarityConfig
from playlake.llm.text import select_id_and_text, iter_text_slices, row_as_struct
from playlake.llm.word_cache import buffers
from playlake.operators.graph import connected_components
from playlake.skew import (
    broadcast_if_small,
    skew_join,
    disable_broadcast,
    spread,
    top_n_per_key,
    union_all,
)
from playlake.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

# Approximate number of sets per tile. Large sets count as several, based on their shingle count.
SETS_PER_TILE = 1024
_SHINGLES_PER_SIZE_UNIT = 1024

_SKETCH_BATCH_SIZE = 256


def similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Texts are read in full and split on ASCII whitespace, with A to Z lowercased. A text shorter
    than a shingle yields one shingle. A null or blank text has no shingles and is never linked.
    The similarity threshold is inclusive. Rows with the same id belong to the same component; a
    row with a null id is never linked and has a null component. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    profiles, exact_links, sets, members = _bucket_documents(texts, similarity)
    links = _find_spanning_links(members, sets, similarity, tile_sets)
    release_materialized(sets, members)
    return _with_components(profiles, union_all([exact_links, *links])).selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    )


def similarity_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return the links that define `similarity_components`: ids `a` < `b` and their `jaccard`.

    Documents with identical sets are linked, with similarity 1, only to their smallest id. That id
    represents them in the links between distinct sets, all of which are returned. So n distinct
    near-duplicates produce n(n-1)/2 rows; use `similarity_components` if you only need the groups.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    profiles, exact_links, sets, members = _bucket_documents(texts, similarity)
    unresolved = materialize(
        _filter_unresolved_buckets(members.withColumn("component", col("doc_id")))
    )
    candidates = _filter_by_slack(unresolved, sets, similarity)
    links = _find_remaining_links(
        candidates, sets, similarity, tile_sets, spanning=False
    )
    release_materialized(profiles, sets, members, unresolved, candidates)
    return exact_links.unionByName(links)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the `similarity_components`, unchanged.

    Blank texts and rows with a null id are all kept. At most one row is kept per non-null id.
    """
    components = similarity_components(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    id_counts = (
        components.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    affected_ids, metrics = materialize_with_metrics(
        id_counts.filter("doc_id != component_id OR count > 1"),
        ids="count(*)",
        repeated="count_if(doc_id = component_id)",
    )
    rows = docs.select(row_as_struct(), col(id_column).cast("long").alias("doc_id"))
    rows = rows.join(broadcast_if_small(affected_ids, metrics["ids"]), "doc_id", "left")
    output_dfs = [rows.filter("component_id IS NULL")]
    if metrics["repeated"]:
        duplicate_id_rows = rows.filter("doc_id = component_id")
        output_dfs.append(
            top_n_per_key(duplicate_id_rows, ["doc_id"], [f"row.{text_column}"], 1)
        )
    return union_all(df.select("row") for df in output_dfs).select("row.*")


def _bucket_documents(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return row profiles, exact-duplicate links, and `_find_candidates` of the distinct sets."""
    texts = texts.withColumn("version", xxhash64("text"))
    profiles, profile_metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_compute_profiles, similarity),
            "doc_id long, version long, n_shingles long, digest binary",
        ),
        shingles="coalesce(sum(n_shingles), 0)",
    )
    linkable = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = linkable.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates = skew_join(linkable, representatives, "digest").filter(
        "doc_id != first"
    )
    duplicates, duplicate_metrics = materialize_with_metrics(
        duplicates.drop("digest"), copies="count(*)"
    )
    distinct_texts = texts.filter("doc_id IS NOT NULL").join(
        broadcast_if_small(duplicates, duplicate_metrics["copies"]),
        ["doc_id", "version"],
        "left_anti",
    )
    exact_links = duplicates.selectExpr("first AS a", "doc_id AS b", "1D AS jaccard")
    census = BlockCensus.sized_for(similarity, profile_metrics["shingles"])
    return (
        profiles,
        exact_links,
        *_find_candidates(distinct_texts.select("doc_id", "text"), census),
    )


def _find_candidates(
    texts: DataFrame, census: BlockCensus
) -> tuple[DataFrame, DataFrame]:
    """Return the sets that may have a match, keyed by `node`, and their bucket memberships."""
    block_counts = materialize(census.count(texts))
    margins = block_counts.filter("doc_id IS NOT NULL").groupBy("doc_id", "band")
    unresolved = margins.agg(expr("sum(margin) <= 0 OR sum(sets) > 1 AS open")).filter(
        "open"
    )
    candidate_ids, metrics = materialize_with_metrics(
        unresolved.select("doc_id").distinct(), ids="count(*)"
    )
    sets = materialize(
        texts.join(
            broadcast_if_small(candidate_ids, metrics["ids"]), "doc_id", "left_semi"
        )
        .mapInArrow(
            partial(_compute_shingle_sets, census.similarity),
            "doc_id long, seats long, shingles binary",
        )
        .withColumn("node", monotonically_increasing_id())
    )

    sketch_columns = ["node", "doc_id", "seats", "band", "needed"]
    schema = ", ".join(f"{name} long" for name in sketch_columns) + ", keys array<long>"
    blocks = sets.mapInArrow(partial(_compute_sketches, census), schema)
    blocks = disable_broadcast(
        blocks.select(*sketch_columns, explode("keys").alias("key"))
    )
    shared_blocks = block_counts.filter("key IS NOT NULL").select(
        "key", "frequency", "bucket"
    )
    buckets = (
        blocks.join(shared_blocks, "key")
        .groupBy(*sketch_columns, "frequency", "bucket")
        .count()
    )
    # Prefix filter: a match shares `needed` blocks, so that many lie at or after the rarest of them.
    suffix_window = Window.partitionBy("node", "band").orderBy(
        desc("frequency"), desc("bucket")
    )
    rarest = buckets.withColumn("rest", F.sum("count").over(suffix_window)).filter(
        "rest >= needed"
    )
    members = materialize(rarest.select("node", "doc_id", "seats", "bucket").distinct())
    release_materialized(block_counts, candidate_ids)
    return sets, members


def _find_spanning_links(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> list[DataFrame]:
    """Return verified links that yield the same components as all within-bucket links would.

    Adjacent tiles are compared repeatedly, as long as some bucket has more than `tile_sets` sets
    outside its largest component and each pass halves the number of pairs left to compare.
    """
    links, previous_pairs = [], inf
    unresolved = _filter_unresolved_buckets(
        members.withColumn("component", col("doc_id"))
    )
    while True:
        links.append(
            _compare(
                _pair_adjacent_tiles(unresolved, tile_sets),
                sets,
                similarity,
                spanning=True,
            )
        )
        if len(links) > 1:
            release_materialized(unresolved)
        unresolved, metrics = materialize_with_metrics(
            _filter_unresolved_buckets(_with_components(members, union_all(links))),
            most="coalesce(max(outsiders), 0)",
            pairs="sum(double(outsiders))",
        )
        if metrics["most"] <= tile_sets or metrics["pairs"] > previous_pairs / 2:
            break
        previous_pairs = metrics["pairs"]
    if metrics["most"] > tile_sets:
        candidates = _filter_by_slack(unresolved, sets, similarity)
        links.append(
            _find_remaining_links(
                candidates, sets, similarity, tile_sets, spanning=True
            )
        )
        release_materialized(candidates)
    elif metrics["most"]:
        unfiltered = unresolved.withColumn("leeway", lit(0))
        links.append(
            _find_remaining_links(
                unfiltered, sets, similarity, tile_sets, spanning=True
            )
        )
    release_materialized(unresolved)
    return links


def _filter_by_slack(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members with enough slack (`leeway`) to link to a set in their bucket.

    A set's slack is its share of the difference that a link allows, minus its unique shingles.
    Two sets can be linked only if their slacks sum to 0 or more.
    """
    remaining_sets = sets.join(members.select("node").distinct(), "node", "left_semi")
    unique_counts = (
        remaining_sets.mapInArrow(_explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(expr("IF(count(*) = 1, min(node), NULL) AS node"))
        .dropna()
        .groupBy("node")
        .count()
    )
    sizes = remaining_sets.selectExpr("node", "length(shingles) DIV 8 AS size")
    percent = similarity.percent
    slack_expr = (
        f"size * {100 - percent} - coalesce(count, 0) * {100 + percent} AS leeway"
    )
    slacks = materialize(
        sizes.join(unique_counts, "node", "left").selectExpr("node", slack_expr)
    )
    with_slack = members.join(slacks, "node")
    max_slacks = with_slack.groupBy("bucket").agg(F.max("leeway").alias("widest"))
    candidates = materialize(
        skew_join(with_slack, max_slacks, "bucket").filter("leeway + widest >= 0")
    )
    release_materialized(slacks)
    return candidates


def _pair_adjacent_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Assign sets to comparison groups that pair each tile with the next one in its `family`."""
    tiles = _assign_tiles(
        members.withColumns({"outsider": lit(False), "leeway": lit(0)}), tile_sets
    )
    adjacent_slots = array_distinct(array("slot", (col("slot") + 1) % col("slots")))
    return tiles.withColumn("table", explode(adjacent_slots)).selectExpr(
        "node", "component", "struct(family, table) AS meeting", "node AS side"
    )


def _find_remaining_links(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile_sets: int,
    spanning: bool,
) -> DataFrame:
    """Find the links between the members' components, comparing each tile pair at most once."""
    tiles = materialize(
        _assign_tiles(members, tile_sets).selectExpr(
            "node", "component", "xxhash64(family, slot) AS tile"
        )
    )
    bucket_tiles = members.join(tiles.drop("component"), "node").groupBy(
        "bucket", "tile"
    )
    bucket_tiles = bucket_tiles.agg(
        bool_or("outsider").alias("outsider"), F.max("leeway").alias("leeway")
    )
    probe_tiles = bucket_tiles.filter("outsider").selectExpr(
        "bucket", "tile AS visitor", "leeway AS theirs"
    )
    tile_pairs = (
        skew_join(bucket_tiles, probe_tiles, "bucket", how="inner")
        .filter("leeway + theirs >= 0")
        .selectExpr("array_sort(array_distinct(array(tile, visitor))) AS meeting")
        .distinct()
        .select("meeting", explode("meeting").alias("tile"))
    )
    pair_members = skew_join(
        disable_broadcast(tile_pairs), tiles, "tile", how="inner"
    ).selectExpr(
        "node", "component", "meeting", "IF(size(meeting) = 1, node, tile) AS side"
    )
    links = _compare(pair_members, sets, similarity, spanning)
    release_materialized(tiles)
    return links


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, flagging those not in the largest as `outsider`."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.min("component").alias("anchor"),
        F.max(struct("count", "component")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    joined = skew_join(
        members, bucket_stats.filter("outsiders > 0"), "bucket", how="inner"
    )
    outside_largest_expr = (
        "largest.count = 1 OR component != largest.component AS outsider"
    )
    return joined.selectExpr(
        *members.columns, "anchor", "outsiders", outside_largest_expr
    )


def _assign_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Assign each set a tile: a `slot` among the `slots` of a `family` of similarly bucketed sets.

    Sets flagged `outsider` get separate tiles, so a large component's tiles need not be compared
    with each other. Sets with negative slack are grouped by its magnitude for the same reason.
    """
    deficit_bin = expr("ceil(log2(greatest(1 - min(leeway), 1)))")
    nodes = members.groupBy("node", "component", "seats").agg(
        xxhash64(F.min("anchor"), bool_or("outsider"), deficit_bin).alias("family")
    )
    tile_counts = nodes.groupBy("family").agg(
        ceil(F.sum("seats") / tile_sets).alias("slots")
    )
    return skew_join(nodes, tile_counts, "family").withColumn(
        "slot", pmod(xxhash64("node"), "slots")
    )


def _compare(
    guests: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Find the links within each comparison group (`meeting`), which holds at most two tiles."""

    def compare_group(group: pa.Table) -> pa.Table:
        shingles = [
            np.frombuffer(data, np.uint64) for data in group["shingles"].to_pylist()
        ]
        ids, components, sides = (
            group[c].to_numpy() for c in ("doc_id", "component", "side")
        )
        matches = similarity.links(shingles, components, sides, spanning)
        links = np.fromiter(matches, [("a", int), ("b", int), ("jaccard", float)])
        a, b = np.sort([ids[links["a"]], ids[links["b"]]], axis=0)
        return pa.table({"a": a, "b": b, "jaccard": links["jaccard"].copy()})

    with_shingles = guests.join(sets.select("node", "doc_id", "shingles"), "node")
    with_shingles = spread(
        with_shingles.withColumn("meeting", col("meeting").cast("string")), "meeting"
    )
    links = with_shingles.groupBy("meeting").applyInArrow(
        compare_group, "a long, b long, jaccard double"
    )
    return materialize(links)


def _with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component`: the smallest id in the connected component of the row's `doc_id`."""
    labels = connected_components(links)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    doc_components = skew_join(labels, min_ids, "component").selectExpr(
        "node AS doc_id", "least"
    )
    component = coalesce("least", "doc_id").alias("component")
    return skew_join(rows, doc_components, "doc_id").select(*rows.columns, component)


def _compute_profiles(similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]):
    for batch in iter_text_slices(batches):
        sets = similarity.shingle_sets(batch["text"])
        sizes = pa.array([len(shingles) for shingles in sets])
        digests = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
        rows = batch.select(["doc_id", "version"])
        yield rows.append_column("n_shingles", sizes).append_column("digest", digests)


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
):
    for batch in iter_text_slices(batches):
        sets = similarity.shingle_sets(batch["text"])
        size_units = [len(shingles) // _SHINGLES_PER_SIZE_UNIT + 1 for shingles in sets]
        shingles = [shingles.tobytes() for shingles in sets]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "seats": size_units, "shingles": shingles}
        )


def _explode_shingles(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        shingles, offsets = buffers(batch["shingles"], np.int64)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        yield pa.record_batch({"node": nodes, "shingle": shingles})


def _compute_sketches(census: BlockCensus, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for start in range(0, batch.num_rows, _SKETCH_BATCH_SIZE):
            chunk = batch.slice(start, _SKETCH_BATCH_SIZE)
            sets = [
                np.frombuffer(data, np.uint64) for data in chunk["shingles"].to_pylist()
            ]
            rows, bands, slacks, keys, offsets = census.sketch(sets)
            columns = {
                name: chunk[name].take(rows) for name in ("node", "doc_id", "seats")
            }
            keys = pa.ListArray.from_arrays(offsets.astype(np.int32), keys)
            min_overlap = np.diff(offsets) - slacks
            yield pa.record_batch(
                {**columns, "band": bands, "needed": min_overlap, "keys": keys}
            )
