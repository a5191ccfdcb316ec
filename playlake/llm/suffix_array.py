"""Suffix array construction by distributed prefix doubling, and repeated substring detection.

The text is a table of (`position`, `symbol`). A missing position ends a sequence, and no match
crosses it. Level k is the suffix array sorted by the first 2^k symbols: suffixes with the same
`rank` form one longest-common-prefix (LCP) interval of that depth, and ranks ascend in suffix
order. As in doubling with discarding (Dementiev et al., 2008), a suffix is discarded once it is the
only one in its interval, so each level is smaller than the previous one.

Intervals are only aggregated and joined, so a skewed interval is never collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
)

from playlake.skew import skew_join
from playlake.sources.scratch import release_materialized, materialize


def build_prefix_doubling_levels(symbols: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per level with `position`, `rank` and the interval's `first` position.

    Levels are added until no prefix repeats, giving floor(log2(longest repeat)) + 1 levels.
    """
    levels = []
    prefixes = symbols.selectExpr("position", "symbol AS head", "0L AS tail")
    while True:
        prefix_counts = prefixes.groupBy("head", "tail").agg(
            F.min("position").alias("first"), count("*").alias("suffixes")
        )
        sorted_repeats = (
            prefix_counts.filter("suffixes > 1")
            .drop("suffixes")
            .orderBy("head", "tail")
        )
        intervals = materialize(
            sorted_repeats.withColumn("rank", monotonically_increasing_id())
        )
        if intervals.isEmpty():
            release_materialized(intervals)
            return levels
        ranked = skew_join(prefixes, intervals, "head", "tail", how="inner")
        level = materialize(ranked.select("position", "rank", "first"))
        release_materialized(intervals)
        shifted_ranks = level.selectExpr(
            f"position - {1 << len(levels)} AS position", "rank AS tail"
        )
        prefixes = level.selectExpr("position", "rank AS head").join(
            shifted_ranks, "position"
        )
        levels.append(level)


def longest_previous_matches(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the `length` of the longest substring at each `position` that also starts earlier.

    `first` is the start of its first occurrence, and positions without a match are omitted. Each
    suffix descends its nested LCP intervals while they contain an earlier suffix, resolving the
    length one bit at a time from the highest level. Requires at least one level.
    """
    matches = None
    for level_index, level in reversed(list(enumerate(levels))):
        step = 1 << level_index
        repeats = level.filter("first < position")
        candidates = repeats.selectExpr("position", f"{step}L AS length", "first")
        if matches is not None:
            candidates = candidates.unionByName(matches).unionByName(
                _extend_matches(matches, level, step)
            )
        longest = candidates.groupBy("position").agg(
            F.max("length").alias("length"), max_by("first", "length").alias("first")
        )
        previous, matches = matches, materialize(longest)
        if previous is not None:
            release_materialized(previous)
    return matches


def filter_maximal_matches(matches: DataFrame) -> DataFrame:
    """Keep the `longest_previous_matches` that are not a suffix of a longer match."""
    grouped_by_end = matches.groupBy((col("position") + col("length")).alias("end"))
    leftmost = grouped_by_end.agg(
        F.min("position").alias("position"), min_by("first", "position").alias("first")
    )
    return leftmost.selectExpr("position", "end - position AS length", "first")


def _extend_matches(matches: DataFrame, level: DataFrame, step: int) -> DataFrame:
    """Extend matches by `step` symbols, keeping those that still have an earlier occurrence.

    The first occurrence of an extended match is either the interval's first suffix or one whose own
    match has exactly the current length, so only those suffixes need to be compared.
    """
    first_occurrences = matches.selectExpr(
        "first AS position", "length", "first"
    ).distinct()
    candidates = matches.unionByName(first_occurrences).withColumn(
        "next", col("position") + col("length")
    )
    candidates = candidates.join(level.selectExpr("position AS next", "rank"), "next")
    interval_keys = ["first", "length", "rank"]
    child_intervals = candidates.groupBy(interval_keys).agg(
        F.min("position").alias("earliest")
    )
    extended = skew_join(candidates, child_intervals, *interval_keys).filter(
        "earliest < position"
    )
    return extended.selectExpr(
        "position", f"length + {step} AS length", "earliest AS first"
    )
