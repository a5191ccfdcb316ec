"""Order-dependent operations that avoid sorting an entire key or table in a single task."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from playlake.sources.scratch import materialize

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_NUMBER_BITS = 33

# Exact sampling narrows the hash range by this many bits per pass, until at most
# `_MAX_BOUNDARY_ROWS` rows are left to sort.
_SAMPLE_BITS = 12
_MAX_BOUNDARY_ROWS = 10_000


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column `name`: the sum of `value_col` over the key's preceding rows, or 0 if none.

    `bucket` must split `order` into contiguous ranges, such as the days of a timestamp. Rows are
    sorted only within a bucket, and the per-key window sorts only one total per bucket.
    """
    scanned = _scan(rows, keys, [order], bucket, F.sum(value_col), F.sum, value_col)
    total = expr("coalesce(_in_span, 0) + coalesce(_carried, 0)")
    return scanned.select(*rows.columns, total.alias(name))


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column `name`: the last non-null `value_col` among the key's preceding rows.

    `bucket` must split `order` into contiguous ranges, as in `running_sum`.
    """
    last_non_null = max_by(value_col, when(col(value_col).isNotNull(), struct(*order)))
    scanned = _scan(
        rows,
        keys,
        order,
        bucket,
        last_non_null,
        lambda c: last(c, ignorenulls=True),
        value_col,
    )
    return scanned.select(*rows.columns, coalesce("_in_span", "_carried").alias(name))


def with_index(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a contiguous, zero-based row index in the given order.

    The sort is range-partitioned. Each partition numbers its own rows, offset by the total row
    count of the preceding partitions.
    """
    numbered = materialize(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_NUMBER_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return numbered.withColumn(
        name, partition_offset + col("_id") % (1 << _ROW_NUMBER_BITS)
    ).drop("_id")


def seeded_random_order(keys: Sequence[str], seed: int) -> Column:
    """Return a deterministic pseudorandom sort key for rows with unique `keys`."""
    return struct(xxhash64(lit(seed), *keys).alias("draw"), *keys)


def exact_sample_condition(
    rows: DataFrame, keys: Sequence[str], fraction: Fraction, seed: int
) -> Column:
    """Return a predicate that randomly samples exactly floor(fraction * n) of the n rows.

    The sample is the first rows in `seeded_random_order`, so it depends only on the keys and seed.
    The cutoff is found from histograms of hash prefixes, without shuffling the input rows.
    """
    sort_key = seeded_random_order(keys, seed)
    candidates = rows.select(sort_key.alias("place"))
    remaining = None
    for shift in range(64 - _SAMPLE_BITS, 0, -_SAMPLE_BITS):
        bucket = shiftright("place.draw", shift)
        histogram = sorted(candidates.groupBy(bucket).count().collect())
        if remaining is None:
            remaining = int(fraction * sum(count for _, count in histogram))
        if remaining == 0:
            return lit(False)
        for hash_prefix, count in histogram:
            if remaining <= count:
                break
            remaining -= count
        candidates = candidates.filter(bucket == hash_prefix)
        if count <= _MAX_BOUNDARY_ROWS:
            break
    cutoff = candidates.orderBy("place").take(remaining)[-1].place
    return sort_key <= struct(
        *(lit(value).alias(field) for field, value in cutoff.asDict().items())
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    summary: Column,
    window_agg: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Aggregate preceding rows in the bucket (`_in_span`) and preceding buckets (`_carried`)."""
    preceding_frame = (Window.unboundedPreceding, -1)
    across_buckets = (
        Window.partitionBy(*keys).orderBy("_span").rowsBetween(*preceding_frame)
    )
    within_bucket = (
        Window.partitionBy(*keys, "_span").orderBy(*order).rowsBetween(*preceding_frame)
    )
    bucketed = rows.withColumn("_span", bucket)
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_span")
        .agg(summary.alias("_summary"))
        .select(
            *keys,
            "_span",
            window_agg("_summary").over(across_buckets).alias("_carried"),
        )
    )
    return bucketed.withColumn(
        "_in_span", window_agg(value_col).over(within_bucket)
    ).join(prefix_aggregates, [*keys, "_span"], "left")
