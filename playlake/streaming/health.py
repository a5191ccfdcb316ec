"""Monitor crawl failures, throttling and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.times import utc_day
from playlake.skew import union_all
from playlake.sources import routing, schemas
from playlake.sources.schemas import Source
from playlake.sources.store import Change, Upsert
from playlake.streaming.repeats import deduplicate_stream
from playlake.streaming.runner import StreamRun

FETCH_HEALTH = "fetch_health"

MONITORED_SOURCES = (schemas.ACHIEVEMENTS, schemas.STORE_PAGES, schemas.TROPHIES)
THROTTLED_STATUS = 429

# An outage is a day with at least 10 responses and a failure rate above 20%.
_OUTAGE_PREDICATE = "responses >= 10 AND 5 * failed > responses"


def watch_fetch_health(
    run: StreamRun, sources: Sequence[Source] = MONITORED_SOURCES
) -> StreamingQuery:
    """Upsert deduplicated response counts per source and UTC fetch day into `fetch_health`."""

    def read_outcomes(source: Source) -> DataFrame:
        return routing.route_responses(run.read(source), source.only()).select(
            lit(source.name).alias("source"),
            "response_id",
            utc_day("fetched_at").alias("fetch_day"),
            expr("route = 'fail' AS failed"),
            expr(f"status = {THROTTLED_STATUS} AS throttled"),
            expr("landed_at > fetched_at + INTERVAL 1 HOUR AS late"),
        )

    count_exprs = (
        count_if(outcome).alias(outcome) for outcome in ("failed", "throttled", "late")
    )
    daily_metrics_df = (
        deduplicate_stream(
            union_all(map(read_outcomes, sources)), "source", "response_id"
        )
        .groupBy("source", "fetch_day")
        .agg(expr("count(*) AS responses"), *count_exprs)
        .selectExpr("*", f"{_OUTAGE_PREDICATE} AS outage")
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [Upsert(FETCH_HEALTH, batch_df, key=["source", "fetch_day"])]

    return run.publish(daily_metrics_df, FETCH_HEALTH, build_changes, mode="update")
