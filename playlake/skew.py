"""Aggregation and join helpers for data with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr

from playlake.session import get_shuffle_partitions

# A hash table with this many rows and a few numeric columns takes about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest on the `order` columns.

    Partial aggregation emits one row per key from each task, so hot keys do not skew the shuffle.
    """
    value_columns = ", ".join(column for column in rows.columns if column not in keys)
    latest_row = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order)})) AS _winner"
    )
    return rows.groupBy(*keys).agg(latest_row).selectExpr(*keys, "_winner.*")


def skew_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `table` to `rows` so that Spark can split a hot key in `rows` across many tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle and no later step relies on the join's partitioning. Grouping by the join key just
    before the join violates the first condition, and doing so afterwards violates the second.
    Adding a key hash to the join keys forces dedicated shuffles, which satisfies both.
    Spark still broadcasts `table` instead if it is small enough.
    """
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    left = rows.selectExpr("*", key_hash)
    right = table.selectExpr("*", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if `count` is small, else a shuffle join. Assumes fixed-width rows."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else disable_broadcast(rows)


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows matching `keys_df` on all its columns, allowing some false positives.

    `rows` is not shuffled, and `keys_df` can be any size: only its Bloom filter is broadcast.
    Each key sets four bits in one word, and the filter has at most MAX_BROADCAST_ROWS words.
    The false positive rate is about 5% at ten million keys and rises with the key count.
    """
    hash_exprs = [
        f"xxhash64({seed}, {', '.join(keys_df.columns)})" for seed in range(2)
    ]
    word_index = expr(f"pmod({hash_exprs[0]}, {MAX_BROADCAST_ROWS})")
    bit_positions = (
        f"int(shiftright({hash_exprs[1]}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join shuffles both sides.

    Spark's size estimates ignore `explode`, so it would otherwise broadcast a small table that
    has been exploded to 100 times its size.
    """
    return rows.hint("merge")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by evenly distributed keys to parallelize expensive per-row work.

    By default, Spark sizes tasks by input bytes and would run that work in only a few tasks.
    The partition count must exceed the session's, or Spark would optimize away this shuffle
    when it follows another on the same keys.
    """
    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark) + 1, 2 * spark.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *keys)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in the column named by `rank`.

    Spark applies the limit in every task before the shuffle, up to its window group limit
    threshold (1,000 by default), so each task shuffles at most `limit` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
