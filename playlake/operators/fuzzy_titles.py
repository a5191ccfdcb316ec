"""Fuzzy match titles against the full catalog, tolerating misspellings and case differences.

A score threshold bounds the insertions and deletions between a title and a name of a given length.
If at most k edits are allowed and the title is split into k + 1 segments, a matching name must
contain at least one segment unchanged, near its position in the title (Li, Deng, Wang and Feng,
2011). Generating candidates by segment lookup therefore has no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from playlake.functions.titles import clean_title, title_similarity
from playlake.skew import skew_join, disable_broadcast, spread
from playlake.sources.scratch import materialize, materialize_all

MIN_SCORE = 85

# First-pass threshold. Most misspelled titles meet it, and its longer segments are more selective.
_CLOSE_SCORE = 93


def fuzzy_match_titles(
    titles: DataFrame, catalog: DataFrame, min_score: int = MIN_SCORE
) -> DataFrame:
    """Match each distinct title to the most similar game, or nulls if none reaches `min_score`.

    Case and trademark signs are ignored. Ties are broken by lowest id.
    """
    titles = titles.select("title", lower(clean_title("title")).alias("text"))
    names = catalog.groupBy(lower(clean_title("name")).alias("name")).agg(
        expr("min(igdb_id) AS igdb_id")
    )
    titles, names = materialize_all(titles, names.filter("name != ''"))

    matches = names.selectExpr("name AS text", "igdb_id", "100 AS score")
    for threshold in sorted({max(_CLOSE_SCORE, min_score), min_score}, reverse=True):
        unmatched = titles.select("text").distinct().join(matches, "text", "left_anti")
        best_matches = (
            skew_join(
                find_name_candidates(unmatched, names, threshold), names, "igdb_id"
            )
            .withColumn("score", title_similarity("text", "name"))
            .groupBy("text")
            .agg(expr("max(struct(score, ~igdb_id AS id)) AS hit"))
            .selectExpr("text", "~hit.id AS igdb_id", "hit.score")
        )
        matches = matches.unionByName(
            materialize(best_matches.filter(col("score") >= threshold))
        )
    return skew_join(titles, matches, "text").select("title", "igdb_id", "score")


def find_name_candidates(
    texts: DataFrame, names: DataFrame, min_score: int
) -> DataFrame:
    """Return a superset of the (`text`, `igdb_id`) pairs whose `name` scores at least `min_score`."""
    names = materialize(
        names.selectExpr(
            "*", "bigint(length(name)) AS length", _char_signature_sql("name")
        )
    )
    probes = materialize(
        _build_probe_segments(texts, names.select("length").distinct(), min_score)
    )
    segment_ranges = disable_broadcast(
        probes.select("length", "start", "width").distinct()
    )
    postings = skew_join(names, segment_ranges, "length", how="inner").selectExpr(
        "igdb_id",
        "name_letters",
        "xxhash64(length, start, substring(name, start + 1, width)) key",
    )
    return (
        skew_join(probes, disable_broadcast(postings), "key", how="inner")
        .filter("bit_count(text_letters ^ name_letters) < pieces")
        .select("text", "igdb_id")
        .distinct()
    )


def _char_signature_sql(column: str) -> str:
    """Build SQL for a 64-bit character signature. An insertion or deletion flips at most one bit."""
    count_mask = f"shiftleft(1L, least(length({column}) - length(replace({column}, letter)), 62)) - 1"
    return f"""aggregate(array_distinct(split({column}, '')), 0L,
        (bits, letter) -> bits ^ shiftleft({count_mask}, hash(letter) & 63)) AS {column}_letters"""


def _build_probe_segments(
    texts: DataFrame, name_lengths: DataFrame, min_score: int
) -> DataFrame:
    """Split each text into segments, with every possible `start` in a name of each `length`.

    At least one unchanged segment is preceded by exactly as many edits as segments, which bounds
    how far its position can shift.
    """
    # Minimum similarity in half-percent units, allowing for scores that round up to `min_score`.
    min_ratio = 2 * min_score - 1
    min_length = f"size * {min_ratio} DIV {400 - min_ratio}"
    max_length = f"size * {400 - min_ratio} DIV {min_ratio}"
    candidate_lengths = texts.selectExpr(
        "text", "bigint(length(text)) AS size", _char_signature_sql("text")
    ).selectExpr("*", f"explode(sequence({min_length}, {max_length})) AS length")
    insertions_expr = (
        "sequence(greatest(piece - size + common, 0), least(piece, length - common))"
    )
    return (
        spread(
            skew_join(candidate_lengths, name_lengths, "length", how="left_semi"),
            "text",
            "length",
        )
        .selectExpr("*", f"((size + length) * {min_ratio} + 399) DIV 400 AS common")
        .filter("common <= least(size, length)")
        .selectExpr("*", "size + length - 2 * common + 1 AS pieces")
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .selectExpr("*", "int(piece * size DIV pieces) AS first")
        .selectExpr("*", f"explode({insertions_expr}) AS inserted")
        .selectExpr(
            *("text", "text_letters", "pieces", "length", "first"),
            "int(first + 2 * inserted - piece) AS start",
            "int((piece + 1) * size DIV pieces - first) AS width",
        )
        .selectExpr(
            "* EXCEPT (first)",
            "xxhash64(length, start, substring(text, first + 1, width)) AS key",
        )
    )
