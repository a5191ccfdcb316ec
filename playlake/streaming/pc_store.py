"""Streaming jobs for PC store responses: libraries and store pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.store_pages import extract_store_pages
from playlake.plans.incremental import build_library_upsert
from playlake.sources import routing, schemas
from playlake.sources.routing import FETCH_ORDER
from playlake.sources.store import Change, Upsert
from playlake.streaming.repeats import deduplicate_stream
from playlake.streaming.runner import StreamRun

LIBRARY_REJECTS = "library_rejects"
STORE_CHANGES = "store_changes"


def track_libraries(run: StreamRun) -> StreamingQuery:
    """Upsert the stored libraries and quarantine failed responses in `library_rejects`.

    Read the libraries with `playlake.plans.incremental.read_owned_games`.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        rejected_df = routing.build_quarantine_rows(batch_df, schemas.OWNED)
        return [
            build_library_upsert(batch_df),
            Upsert(LIBRARY_REJECTS, rejected_df, key=["response_id"]),
        ]

    routed_df = routing.route_responses(run.read(schemas.OWNED), schemas.OWNED)
    routed_df = routed_df.withColumn("body", expr("IF(route = 'fail', body, NULL)"))
    return run.publish(routed_df, "libraries", build_changes, reread=True)


def track_store_changes(run: StreamRun) -> StreamingQuery:
    """Upsert review and tag changes from each app's first to latest page into `store_changes`."""
    responses_df = routing.read_usable_responses(
        run.read(schemas.STORE_PAGES), schemas.STORE_PAGES
    )
    page_sql = f"struct({', '.join(FETCH_ORDER)}, all_reviews_percent, all_reviews_count, tags) AS page"
    pages_df = extract_store_pages(responses_df, *FETCH_ORDER)
    page_changes_df = (
        deduplicate_stream(
            pages_df.selectExpr("steam_appid", "response_id", page_sql), "response_id"
        )
        .groupBy("steam_appid")
        .agg(
            expr("count(*) AS page_count"),
            expr("min(page) AS old"),
            expr("max(page) AS new"),
        )
        .filter("page_count >= 2")
        .selectExpr(
            "steam_appid",
            "page_count",
            "old.all_reviews_percent AS first_percent",
            "new.all_reviews_percent AS latest_percent",
            "new.all_reviews_count - old.all_reviews_count AS reviews_gained",
            "sort_array(array_except(new.tags, old.tags)) AS tags_added",
            "sort_array(array_except(old.tags, new.tags)) AS tags_removed",
        )
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [Upsert(STORE_CHANGES, batch_df, key=["steam_appid"])]

    return run.publish(page_changes_df, STORE_CHANGES, build_changes, mode="update")
