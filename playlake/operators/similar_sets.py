"""Find similar sets with MinHash locality-sensitive hashing (LSH), avoiding a cross join."""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, xxhash64

from playlake.skew import skew_join, disable_broadcast, spread
from playlake.sources.scratch import materialize

# Groups of identical sets are split into tiles of about this size, which are paired independently.
TILE_MEMBERS = 1000

# Probability of missing a pair exactly at the threshold. It is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.002

# Bands are sized so that a pair at the threshold collides in a band with at most this probability.
_BAND_COLLISION_PROBABILITY = 0.125


def find_similar_pairs(
    sets: DataFrame,
    min_jaccard: Fraction,
    miss_chance: float = FALSE_NEGATIVE_RATE,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Find pairs of sets (`id`, distinct `items`) with Jaccard similarity >= `min_jaccard`.

    Returns `id_a` < `id_b`, the `shared` item count and `jaccard`. Candidates are verified, so
    there are no false positives, but a pair may be missed with probability up to `miss_chance`.
    Identical sets are never missed: they are grouped into equivalence classes before the search,
    so duplicates add no cost until the classes are expanded into member pairs.
    """
    members = materialize(
        sets.filter("size(items) > 0").selectExpr(
            "id", "items", "unhex(sha2(to_json(sort_array(items)), 256)) AS digest"
        )
    )
    classes = materialize(
        members.groupBy("digest").agg(
            expr("min(id) AS class"),
            expr("any_value(items) AS items"),
            expr("count(*) AS copies"),
        )
    )
    class_pairs = classes.filter("copies > 1").selectExpr(
        "class AS class_a", "class AS class_b", "size(items) AS shared", "1D AS jaccard"
    )
    if min_jaccard < 1:
        candidates = find_lsh_candidates(classes, min_jaccard, miss_chance)
        class_pairs = class_pairs.unionByName(
            _verify_candidates(candidates, classes, min_jaccard)
        )
    return _expand_member_pairs(class_pairs, members, classes, tile_members)


def find_lsh_candidates(
    classes: DataFrame, threshold: Fraction, miss_chance: float = FALSE_NEGATIVE_RATE
) -> DataFrame:
    """Find pairs of similarly sized sets (`class`, `items`) that collide in a MinHash band.

    The probability that two sets share a MinHash equals their Jaccard similarity (Broder, 1997),
    regardless of set size or item frequency, so dissimilar sets rarely become candidates.
    """
    hashes_per_band = ceil(log(_BAND_COLLISION_PROBABILITY) / log(threshold))
    num_bands = ceil(log(miss_chance) / log(1 - threshold**hashes_per_band))
    minhashes = (
        F.min(xxhash64("item", "band", lit(i))) for i in range(hashes_per_band)
    )
    signatures = materialize(
        spread(classes, "class")
        .selectExpr("class", "size(items) AS size", "explode(items) AS item")
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("class", "size", "band")
        .agg(xxhash64(*minhashes).alias("signature"))
        .drop("band")
    )
    larger, smaller = (
        signatures.toDF(f"class_{side}", f"size_{side}", "signature") for side in "ab"
    )
    return (
        skew_join(larger, disable_broadcast(smaller), "signature", how="inner")
        .filter("size_a > size_b OR size_a = size_b AND class_a > class_b")
        .filter(f"size_b * {threshold.denominator}L >= size_a * {threshold.numerator}L")
        .select("class_a", "class_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in "ab":
        items = classes.selectExpr(f"class AS class_{side}", f"items AS items_{side}")
        candidates = skew_join(candidates, items, f"class_{side}", how="inner")
    return (
        candidates.selectExpr(
            "class_a",
            "class_b",
            "size(array_intersect(items_a, items_b)) AS shared",
            "size(items_a) + size(items_b) AS sizes",
        )
        .filter(
            f"shared * {threshold.denominator}L >= (sizes - shared) * {threshold.numerator}L"
        )
        .selectExpr(
            "class_a", "class_b", "shared", "shared / (sizes - shared) AS jaccard"
        )
    )


def _expand_member_pairs(
    class_pairs: DataFrame, members: DataFrame, classes: DataFrame, tile_members: int
) -> DataFrame:
    """Expand class pairs into member pairs, using tiles to distribute large classes."""
    tile_counts = classes.selectExpr(
        "digest", "class", f"int(ceil(copies / {tile_members:d})) AS tiles"
    )
    class_members = skew_join(
        members.select("digest", "id"), tile_counts, "digest", how="inner"
    )
    tiles = class_members.groupBy("class", expr("pmod(hash(id), tiles) AS tile")).agg(
        expr("collect_list(id) AS ids")
    )
    for side in "ab":
        side_tiles = tiles.toDF(f"class_{side}", f"tile_{side}", f"ids_{side}")
        class_pairs = skew_join(class_pairs, side_tiles, f"class_{side}", how="inner")
    return (
        spread(class_pairs, "class_a", "tile_a", "class_b", "tile_b")
        .selectExpr("* EXCEPT (ids_a)", "explode(ids_a) AS a")
        .selectExpr("* EXCEPT (ids_b)", "explode(ids_b) AS b")
        .filter("class_a != class_b OR a < b")
        .selectExpr(
            "least(a, b) AS id_a", "greatest(a, b) AS id_b", "shared", "jaccard"
        )
    )
