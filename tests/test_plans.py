"""Tests for physical plan properties that affect performance on large tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import desc

from playlake import skew
from playlake.lake import Lake
from playlake.queries import ingest, matching, reports
from playlake.session import session_settings
from playlake.skew import skew_join, get_latest_per_key, top_n_per_key
from tests.statements import run_named_statement
from tests.support import assert_same_rows, get_explain_output, get_final_plan

# Thresholds are low enough for AQE to treat the hot key in the test data as skewed.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) x"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, hot_rows, how
):
    with session_settings(spark, SKEW_SETTINGS):
        joined_df = skew_join(hot_rows, hot_rows.groupBy("key").count(), "key", how=how)
        assert "skew=true" in get_final_plan(joined_df.groupBy("key").max())


def test_hot_key_is_reduced_before_shuffle(hot_rows):
    assert re.search(
        r"(?s)Exchange.*partial_max_by",
        get_final_plan(get_latest_per_key(hot_rows, ["key"], ["x"])),
    )
    top_df = top_n_per_key(hot_rows, ["key"], [desc("x")], 500)
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit [^\n]*500, Partial", get_final_plan(top_df)
    )


def test_scan_pushes_down_status_filter_and_prunes_columns(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(ingest.owned_games(spark, tables))
    assert re.search(r"PushedFilters: [^\n]*LessThanOrEqual\(status,299\)", plan)
    assert "landed_at" not in plan


def test_app_id_filter_is_pushed_down_to_every_page_scan(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_explain_output(
            Lake(spark, tables).store_pages_where("steam_appid = 70")
        )
    pushed_filters = re.findall(r"PushedFilters: [^\n]*", plan)
    assert pushed_filters and all(
        "EqualTo(steam_appid,70)" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize("words", [1, skew.MAX_BROADCAST_ROWS])
def test_exchanges_exclude_html_regardless_of_bloom_filter_saturation(
    spark, tables, duck, words
):
    with patch.object(skew, "MAX_BROADCAST_ROWS", words):
        pages_df = ingest.store_page_details(spark, tables)
    exchange_inputs = re.findall(
        r"Exchange\nInput [^\n]*", get_explain_output(pages_df, "formatted")
    )
    assert len(exchange_inputs) >= 3 and not re.search(
        "body#|content#", "".join(exchange_inputs)
    )
    assert_same_rows(pages_df, run_named_statement(duck, "store_page_details"))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    with patch.object(skew, "MAX_BROADCAST_ROWS", 1000):
        filtered_df = skew.bloom_prefilter(spark.range(100_000), spark.range(10_000))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 0.07 * 90_000


@pytest.mark.parametrize(
    "query",
    [
        matching.owned_game_progress,
        matching.catalog_title_search,
        matching.unmatched_titles,
        reports.wishlist_already_held,
        reports.completion_standing,
    ],
)
def test_each_source_is_parsed_once_without_unused_text_fields(spark, tables, query):
    plan = get_final_plan(query(spark, tables))
    scanned_sources = re.findall(r"FileScan [^\n]*?/(raw_\w+)", plan)
    assert scanned_sources and len(scanned_sources) == len(set(scanned_sources))
    assert "storyline" not in plan and "apiname" not in plan
