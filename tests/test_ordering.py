"""Tests for order-dependent operators that span multiple partitions."""

import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, expr

from playlake.operators import ordering
from playlake.session import session_settings, create_local_df
from tests.support import rows


def test_running_sum_and_forward_fill_carry_across_buckets(spark):
    rng = random.Random(8)
    values = [rng.choice([None] * 5 + [1, 2, 3]) for _ in range(60)]
    data = [(key, time, value) for key in (1, 2) for time, value in enumerate(values)]
    df = create_local_df(spark, data, "key int, time int, value int")
    bucket = expr("time DIV 4")
    df = ordering.running_sum(df, ["key"], "time", bucket, "value", "before")
    df = ordering.forward_fill(df, ["key"], ["time"], bucket, "value", "last")
    prefix_sums = list(accumulate((value or 0 for value in values), initial=0))
    filled_values = list(accumulate([None, *values], lambda last, value: value or last))
    assert rows(df) == [
        (*row, prefix_sums[row[1]], filled_values[row[1]]) for row in data
    ]


def test_index_has_no_gaps_between_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = ordering.with_index(spark.range(500), [desc("id")], "index")
    assert len(indexed_df.inputFiles()) > 1
    assert rows(indexed_df) == [(n, 499 - n) for n in range(500)]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 1003])
def test_sample_size_is_exact(spark, size):
    is_sampled = ordering.exact_sample_condition(
        spark.range(size), ["id"], Fraction(4, 5), seed=1
    )
    assert spark.range(size).filter(is_sampled).count() == size * 4 // 5


def test_sample_depends_only_on_keys_and_seed(spark, monkeypatch):
    def sample_rows(df, seed):
        return rows(
            df.filter(ordering.exact_sample_condition(df, ["id"], Fraction(1, 2), seed))
        )

    ids_df = spark.range(30_000)
    baseline = sample_rows(ids_df, seed=1)
    assert sample_rows(ids_df, seed=2) != baseline
    assert sum(n for (n,) in baseline) / len(baseline) == pytest.approx(15_000, abs=200)
    # Narrowing the hash range over several passes, as on a large table, must select the same rows.
    monkeypatch.setattr(ordering, "_MAX_BOUNDARY_ROWS", 1)
    assert sample_rows(ids_df.repartition(3), seed=1) == baseline
