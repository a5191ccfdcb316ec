"""Queries that backfill each streaming job from all landed data into a new scratch folder.

To run a job continuously, start it from `playlake.streaming` with your own `StreamRun`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlake.plans.incremental import read_owned_games
from playlake.plans.recommend import train_from_sheets
from playlake.queries.flat import flatten_array_columns
from playlake.session import create_local_df
from playlake.sources.scratch import create_scratch_folder
from playlake.sources.store import TableStore
from playlake.streaming import console, health, pc_store, ratings, unlocks
from playlake.streaming.runner import Backfill, StreamRun


def stream_owned_games(spark: SparkSession, landing: str) -> DataFrame:
    """Build the owned-games table from a stream of library responses."""
    return read_owned_games(
        _run_stream_backfill(spark, landing, pc_store.track_libraries)
    )


def stream_store_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Report changes in each app's reviews and tags between its first and latest crawled pages."""
    return flatten_array_columns(
        _run_stream_backfill(spark, landing, pc_store.track_store_changes).read(
            pc_store.STORE_CHANGES
        )
    )


def stream_unlock_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Return all achievement unlock events, deduplicated across polls."""
    return _run_stream_backfill(spark, landing, unlocks.publish_unlocks).read(
        unlocks.UNLOCKS
    )


def stream_unlock_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Reconstruct play sessions from unlock timestamps as polls arrive."""
    return unlocks.read_sessions(
        _run_stream_backfill(spark, landing, unlocks.track_sessions)
    )


def stream_fetch_health(spark: SparkSession, landing: str) -> DataFrame:
    """Count failed, throttled and late responses per service and day, and flag outages."""
    return _run_stream_backfill(spark, landing, health.watch_fetch_health).read(
        health.FETCH_HEALTH
    )


def stream_played_trophy_join(spark: SparkSession, landing: str) -> DataFrame:
    """Join each console snapshot's titles to the trophies fetched within the following hour."""
    return _run_stream_backfill(spark, landing, console.pair_played_with_trophies).read(
        console.PLAYED_TROPHIES
    )


def stream_game_ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each game's rating count and mean, applying updates and retractions."""
    return _run_stream_backfill(spark, landing, ratings.track_game_ratings).read(
        ratings.GAME_RATINGS
    )


def stream_score_games(spark: SparkSession, landing: str) -> DataFrame:
    """Train and save a model, then reload it to score unrated sheet rows as they arrive."""
    backfill = Backfill(spark, landing, create_scratch_folder(spark))
    if train_from_sheets(spark, landing, backfill.store.folder) is None:
        return create_local_df(spark, [], ratings.SCORES_SCHEMA)
    ratings.score_new_games(backfill).awaitTermination()
    return backfill.store.read(ratings.GAME_SCORES)


def _run_stream_backfill(
    spark: SparkSession, landing: str, start: Callable[[StreamRun], StreamingQuery]
) -> TableStore:
    backfill = Backfill(spark, landing, create_scratch_folder(spark))
    start(backfill).awaitTermination()
    return backfill.store
