"""Crawl maintenance jobs: response routing, refetch planning and landing compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from playlake.functions.times import utc_day
from playlake.functions.titles import clean_title
from playlake.lake import Lake
from playlake.operators.pc_store import find_wishlist_end_pages
from playlake.skew import union_all
from playlake.sources import schemas
from playlake.sources.landing import read_landed
from playlake.sources.routing import (
    FETCH_ORDER,
    filter_by_status,
    build_request_id_exprs,
)
from playlake.sources.schemas import Source
from playlake.sources.scratch import materialize
from playlake.sources.store import Replace, TableStore

# Sources fetched one request at a time, pruned to the fields needed to derive further requests.
_CRAWLED_SOURCES = (
    schemas.OWNED_APPS,
    schemas.WISHLIST,
    schemas.ACHIEVEMENTS.only(),
    schemas.STORE_PAGES,
    schemas.PLAYED_NAMES,
    schemas.TROPHIES.only(),
    schemas.TITLE_SEARCHES.only(),
)


def route_landing(spark: SparkSession, landing: str, output: str) -> TableStore:
    """Write each distinct response's route to `routing` and failed responses to `rejects`."""
    lake = Lake(spark, landing)

    def select_routes(source: Source) -> DataFrame:
        source_expr, request_expr = build_request_id_exprs(source)
        return lake.routed(source.only()).selectExpr(
            source_expr,
            "response_id",
            "route",
            "reason",
            f"IF(route = 'fail', struct({request_expr}, fetched_at, status, body), NULL) AS failure",
        )

    deliveries_df = materialize(union_all(map(select_routes, schemas.ALL_SOURCES)))
    routing_df = deliveries_df.groupBy("source", "response_id", "route", "reason").agg(
        expr("count(*) AS deliveries")
    )
    failed_df = deliveries_df.filter("route = 'fail'")
    rejects_df = failed_df.select(
        "source", "response_id", "reason", "failure.*"
    ).distinct()
    store = TableStore(spark, output)
    store.commit(Replace("routing", routing_df), Replace("rejects", rejects_df))
    return store


def plan_refetch(spark: SparkSession, landing: str, output: str) -> TableStore:
    """Publish `refetch_worklist`: requests required by a refresh that have no usable response."""
    lake = Lake.staged(
        spark, landing, *(source for source in _CRAWLED_SOURCES if source.is_json)
    )
    completed_df = union_all(
        _select_request_keys(lake.current(source), source)
        for source in _CRAWLED_SOURCES
    )
    failures_df = (
        union_all(lake.rejects(source) for source in _CRAWLED_SOURCES)
        .groupBy("source", "request")
        .agg(
            expr("count(*) AS failed_attempts"), expr("max(fetched_at) AS last_attempt")
        )
    )
    required_df = union_all(
        _select_request_keys(df, source)
        for source, df in _find_candidate_requests(lake).items()
    )
    worklist_df = (
        required_df.distinct()
        .join(completed_df, ["source", "request"], "left_anti")
        .join(failures_df, ["source", "request"], "left")
        .fillna({"failed_attempts": 0})
    )
    store = TableStore(spark, output)
    store.commit(Replace("refetch_worklist", worklist_df))
    return store


def compact_landing(
    spark: SparkSession,
    landing: str,
    output: str,
    source: Source = schemas.ACHIEVEMENTS,
) -> TableStore:
    """Copy the latest usable response per request, unchanged, to a table named after the source.

    `compaction_report` counts every input row by landing date as redelivered, failed, superseded by
    a newer response, or retained. The input is not modified. Rows are classified without their
    bodies; only retained rows are reread for the copy.
    """
    request_columns = source.request_columns
    responses_df = materialize(
        Lake(spark, landing)
        .routed(source.only())
        .groupBy(
            *request_columns,
            *FETCH_ORDER,
            utc_day("landed_at").alias("landed_day"),
            expr("route = 'fail' AS failed"),
            expr("octet_length(body) AS bytes"),
        )
        .agg(expr("count(*) AS deliveries"))
    )
    retained_df = (
        responses_df.filter("NOT failed")
        .groupBy(*request_columns)
        .agg(max_by("response_id", struct(*FETCH_ORDER)).alias("response_id"))
        .select("response_id")
    )
    report_df = (
        responses_df.join(
            retained_df.selectExpr("*", "true AS kept"), "response_id", "left"
        )
        .groupBy("landed_day")
        .agg(
            expr("sum(deliveries) AS row_count"),
            expr("sum(deliveries - 1) AS redelivered"),
            expr("count_if(failed) AS failed"),
            expr("count_if(NOT failed AND kept IS NULL) AS superseded"),
            expr("count(kept) AS retained"),
            expr("sum(IF(kept, bytes, 0)) AS retained_bytes"),
        )
    )
    raw_df = filter_by_status(read_landed(spark, landing, source), source)
    compacted_df = raw_df.dropDuplicates(["response_id"]).join(
        retained_df, "response_id", "left_semi"
    )
    store = TableStore(spark, output)
    store.commit(
        Replace(source.name, compacted_df), Replace("compaction_report", report_df)
    )
    return store


def _find_candidate_requests(lake: Lake) -> dict[Source, DataFrame]:
    """Return refetch candidates per source, including accounts seen only in failed attempts."""

    def get_failed_accounts(source: Source) -> DataFrame:
        return lake.rejects(source).selectExpr(
            "bigint(split_part(request, '|', 1)) AS account_id"
        )

    pages_df = lake.current(schemas.WISHLIST)
    wishlist_accounts_df = (
        get_failed_accounts(schemas.WISHLIST)
        .union(pages_df.select("account_id"))
        .distinct()
    )
    end_pages_df = wishlist_accounts_df.join(
        find_wishlist_end_pages(pages_df), "account_id", "left"
    )
    return {
        schemas.OWNED: get_failed_accounts(schemas.OWNED),
        schemas.PLAYED: get_failed_accounts(schemas.PLAYED),
        schemas.WISHLIST: end_pages_df.selectExpr(
            "account_id", "coalesce(end_page, 0) AS page"
        ),
        schemas.ACHIEVEMENTS: lake.owned_games,
        schemas.STORE_PAGES: lake.store_titles,
        schemas.TROPHIES: lake.played_titles.filter("ps_np_title_id IS NOT NULL"),
        schemas.TITLE_SEARCHES: lake.console_titles.withColumn(
            "search_text", clean_title("title")
        ),
    }


def _select_request_keys(df: DataFrame, source: Source) -> DataFrame:
    return df.selectExpr(*build_request_id_exprs(source))
