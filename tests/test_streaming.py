"""Tests that streaming output is consistent under late data, duplicates, failures and restarts."""

import os
import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from playlake.operators.sessions import SPAN_SECONDS
from playlake.plans.incremental import read_owned_games
from playlake.session import session_settings
from playlake.sources import schemas
from playlake.sources.files import HadoopPath, StorageUsage
from playlake.sources.store import TableStore
from playlake.streaming import console, health, pc_store, ratings, unlocks
from playlake.streaming.repeats import deduplicate_stream
from playlake.streaming.runner import Backfill, StreamRun
from tests.support import (
    parse_utc,
    rows,
    stop_at_commit,
    make_store_page,
    stored_rows_read,
    make_trophy_set,
)


@pytest.fixture
def catch_up(spark, landing, output):
    """Return a helper that lands pending test data and runs a job until it is all processed.

    With `crash_once`, the job first fails right after committing its output, before Spark marks
    the micro-batch as complete. Spark then replays that micro-batch on restart.
    """

    def run_job(job, crash_once=False) -> TableStore:
        landing_dir = landing.deliver()
        if crash_once:
            with stop_at_commit(1, published=True), pytest.raises(
                StreamingQueryException
            ):
                job(StreamRun(spark, landing_dir, output)).awaitTermination()
        job(StreamRun(spark, landing_dir, output)).awaitTermination()
        return TableStore(spark, output)

    return run_job


def test_stale_library_snapshot_does_not_restore_games(landing, catch_up):
    landing.owned(1, (10, "Gone", 1, 0), fetched="01-01")
    landing.owned(2, fetched="02-01")
    failed_response_id = landing.owned(3, status=500, copies=2)
    catch_up(pc_store.track_libraries)
    landing.redeliver()
    landing.owned(1, (20, "New", 2, 0), fetched="02-01")
    landing.owned(2, (10, "Late", 1, 0), fetched="01-01")
    store = catch_up(pc_store.track_libraries, crash_once=True)
    assert rows(read_owned_games(store)) == [(1, 20, "New", 2.0, 0, parse_utc("02-01"))]
    assert rows(store.read(pc_store.LIBRARY_REJECTS), "response_id") == [
        (failed_response_id,)
    ]


def test_unlock_is_published_once_and_corrected_without_republishing(landing, catch_up):
    landing.achievements(
        1, 10, ("a", 1, 0), ("b", 0, 0), ("c", 1, 7), fetched="02-01", copies=2
    )
    catch_up(unlocks.publish_unlocks, crash_once=True)
    landing.achievements(
        1, 10, ("a", 1, 50), ("b", 1, 60), (None, 1, 70), fetched="01-01"
    )
    landing.achievements(1, 10, ("d", 1, 1), success=False)
    store = catch_up(unlocks.publish_unlocks)
    assert rows(store.read(unlocks.UNLOCK_FEED), "apiname") == [("a",), ("b",), ("c",)]
    assert rows(store.read(unlocks.UNLOCKS)) == [
        (1, 10, "a", 50, parse_utc("01-01")),
        (1, 10, "b", 60, parse_utc("01-01")),
        (1, 10, "c", 7, parse_utc("02-01")),
    ]


def test_batches_with_same_timestamp_publish_unlock_once(landing, output, catch_up):
    landing.achievements(1, 10, ("a", 1, 5))
    catch_up(unlocks.publish_unlocks)
    landing.redeliver()
    with stop_at_commit(1), pytest.raises(StreamingQueryException):
        catch_up(unlocks.publish_unlocks)
    # Give the uncommitted batch the first batch's timestamp (line 2 of its offset log).
    offsets_dir = Path(output, "_streams", unlocks.UNLOCKS, "offsets")
    first_log, second_log = (
        (offsets_dir / batch_id).read_text().split("\n") for batch_id in "01"
    )
    (offsets_dir / "1").write_text("\n".join(first_log[:2] + second_log[2:]))
    (offsets_dir / ".1.crc").unlink()
    assert catch_up(unlocks.publish_unlocks).read(unlocks.UNLOCK_FEED).count() == 1


def test_late_unlock_merges_two_sessions(landing, catch_up):
    landing.achievements(1, 10, ("a", 1, 1000), ("b", 1, 4000), ("c", 1, 5800))
    landing.achievements(2, 10, ("a", 1, 1000))
    store = catch_up(unlocks.track_sessions, crash_once=True)
    assert unlocks.read_sessions(store).count() == 4
    landing.achievements(1, 10, ("a", 1, 1000), ("d", 1, 1001))
    landing.achievements(1, 20, ("a", 1, 2500), ("b", 1, 0))
    assert rows(unlocks.read_sessions(catch_up(unlocks.track_sessions))) == [
        (1, 1000, 4000, 4, 2),
        (1, 5800, 5800, 1, 1),
        (2, 1000, 1000, 1, 1),
    ]


def test_late_failures_flag_outage_on_fetch_date(landing, catch_up):
    for app_id, status in enumerate([200] * 7 + [400, 429, None]):
        landing.achievements(
            1, app_id, status=status, fetched="01-10 23:30", landed="01-11 00:30"
        )
    daily_key = ("raw_achievements", parse_utc("01-10").date())
    store = catch_up(health.watch_fetch_health, crash_once=True)
    assert rows(store.read(health.FETCH_HEALTH)) == [(*daily_key, 10, 2, 1, 0, False)]
    landing.redeliver()
    landing.achievements(1, 1, status=500, landed="06-01")
    store = catch_up(health.watch_fetch_health)
    assert rows(store.read(health.FETCH_HEALTH)) == [(*daily_key, 11, 3, 1, 1, True)]


def test_late_older_page_becomes_change_baseline(landing, catch_up):
    landing.page(
        1, make_store_page(["80% of 30"], tags=["New", "kept", "New"]), fetched="03-01"
    )
    landing.page(1, make_store_page(["1% of 1"], tags=["Between"]), fetched="02-01")
    landing.page(2, make_store_page())
    catch_up(pc_store.track_store_changes, crash_once=True)
    landing.redeliver()
    landing.page(
        1, make_store_page(["90% of 10"], tags=["kept", "old", "Old"]), fetched="01-01"
    )
    changes_df = catch_up(pc_store.track_store_changes).read(pc_store.STORE_CHANGES)
    assert rows(changes_df) == [(1, 3, 90.0, 80.0, 20, ["New"], ["Old", "old"])]


def test_trophies_join_listing_within_preceding_hour(landing, catch_up):
    def add_trophy_response(time):
        return landing.trophies(
            1, "A", make_trophy_set("S", 9, (1, 0, 0, 0)), fetched=f"01-10 {time}"
        )

    first_id = add_trophy_response("10:30")
    add_trophy_response("10:29:59")
    catch_up(console.pair_played_with_trophies)
    landing.redeliver()
    listing_id = landing.played(
        1, ("A", "A", "PT1M"), ("A", "A", "PT2M"), fetched="01-10 10:30"
    )
    last_id = add_trophy_response("11:30")
    add_trophy_response("11:30:01")
    df = catch_up(console.pair_played_with_trophies, crash_once=True).read(
        console.PLAYED_TROPHIES
    )
    assert rows(df) == [
        (listing_id, resp_id, 1, "A", 1.0, 1, 9.0) for resp_id in (first_id, last_id)
    ]


def test_rating_deletion_supersedes_late_older_rating(landing, catch_up):
    landing.rate(1, 10, 4.0, "01-01")
    landing.rate(2, 10, 8.0, "01-02")
    landing.rate(3, 10, None, "03-01")
    landing.rate(1, 20, 5.0, "01-01")
    catch_up(ratings.track_game_ratings)
    landing.redeliver()
    landing.rate(2, 10, None, "02-01")
    landing.rate(3, 10, 1.0, "02-01")
    landing.rate(1, 20, None, "02-01")
    store = catch_up(ratings.track_game_ratings, crash_once=True)
    assert rows(store.read(ratings.GAME_RATINGS)) == [(10, 1, 4.0, parse_utc("01-01"))]


def test_ratings_batch_does_not_read_stored_history(landing, catch_up):
    for account_id in range(1, 20_001):
        landing.rate(account_id, 0 if account_id % 2 else account_id, 4.0)
    catch_up(ratings.track_game_ratings)
    for account_id in range(1, 1001):
        landing.rate(
            account_id, *((0, 9.0) if account_id % 2 else (account_id, None)), "02-01"
        )
    with stored_rows_read() as row_counts:
        store = catch_up(ratings.track_game_ratings)
    games = rows(store.read(ratings.GAME_RATINGS))
    assert row_counts == [] and len(games) == 9501
    assert games[:2] == [
        (0, 10_000, 4.25, parse_utc("02-01")),
        (1002, 1, 4.0, parse_utc("01-10")),
    ]


def test_unlocks_batch_reads_only_partial_sessions_at_span_boundaries(
    landing, catch_up
):
    rng = random.Random(1)
    for account_id in range(1, 1001):
        history = [(f"old {i}", 1, rng.randrange(10**8, 10**9)) for i in range(30)]
        landing.achievements(account_id, 10, *history)
    landing.achievements(
        0, 10, ("a", 1, SPAN_SECONDS - 2000), ("b", 1, SPAN_SECONDS + 100)
    )
    catch_up(unlocks.track_sessions)
    for account_id in range(1001):
        landing.achievements(account_id, 20, ("new", 1, SPAN_SECONDS - 1000))
    with stored_rows_read() as row_counts:
        store = catch_up(unlocks.track_sessions)
    assert 0 < sum(row_counts) < 150
    sessions_df = unlocks.read_sessions(store).filter("account_id = 0")
    assert rows(sessions_df) == [(0, SPAN_SECONDS - 2000, SPAN_SECONDS + 100, 3, 2)]


def test_session_can_cover_multiple_spans(landing, catch_up):
    times = range(SPAN_SECONDS - 1799, 3 * SPAN_SECONDS + 5000, 1799)
    landing.achievements(
        1, 10, *((str(time), 1, time) for time in (*times, times[-1] + 1800))
    )
    assert rows(unlocks.read_sessions(catch_up(unlocks.track_sessions))) == [
        (1, times[0], times[-1], len(times), 1),
        (1, times[-1] + 1800, times[-1] + 1800, 1, 1),
    ]


def test_partially_deduplicates_before_state_store(spark, tmp_path):
    spark.range(0, 9000, 1, 3).selectExpr("id % 2 AS id").write.parquet(
        str(tmp_path / "copies")
    )
    input_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "copies"))
    writer = (
        deduplicate_stream(input_df, "id")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsUpdated == 2
        and state.customMetrics["numDroppedDuplicateRows"] <= 4
    )


def test_reads_late_file_with_old_modification_time(landing, catch_up):
    landing.rate(1, 10, 4.0)
    catch_up(ratings.track_game_ratings)
    landing.rate(2, 10, 8.0)
    os.utime(
        max(Path(landing.deliver()).glob("ratings.parquet/*"), key=os.path.getmtime),
        (1, 1),
    )
    store = catch_up(ratings.track_game_ratings)
    assert rows(store.read(ratings.GAME_RATINGS), "mean_rating") == [(6.0,)]


def test_job_with_trigger_interval_stays_active_in_caller_session(
    spark, landing, output
):
    run = StreamRun(spark, landing.deliver(), output, interval="100 milliseconds")
    query = ratings.track_game_ratings(run)
    try:
        assert [active_query.id for active_query in spark.streams.active] == [query.id]
    finally:
        query.stop()


def test_resume_fails_when_checkpoint_is_missing(spark, landing, output):
    TableStore(spark, output).commit(marks={f"stream/{ratings.GAME_RATINGS}": 5})
    with pytest.raises(FileNotFoundError):
        ratings.track_game_ratings(StreamRun(spark, landing.deliver(), output))


def test_backfill_runs_in_batches_and_resumes_after_crash(spark, landing, output):
    for account_id in range(9):
        landing.achievements(account_id, 10, ("a", 1, 5), copies=2)
    landing_dir = landing.deliver()
    original_conf = spark.conf.getAll
    with stop_at_commit(3), pytest.raises(StreamingQueryException):
        unlocks.publish_unlocks(Backfill(spark, landing_dir, output)).awaitTermination()
    unlocks.publish_unlocks(Backfill(spark, landing_dir, output)).awaitTermination()
    feed_df = TableStore(spark, output).read(unlocks.UNLOCK_FEED)
    assert rows(feed_df, "account_id") == [(account_id,) for account_id in range(9)]
    assert len(list(Path(output).glob("_streams/unlocks/commits/[0-9]"))) == 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("megabytes_a_core", "partitions_a_core"), [(16, 1), (192, 3)])
def test_backfill_scales_state_partitions_with_input_size(
    spark, output, megabytes_a_core, partitions_a_core
):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    run = Backfill(spark, output, output)
    usage = StorageUsage(100, cores * megabytes_a_core << 20)
    with patch.object(HadoopPath, "usage", return_value=usage), patch.object(
        Backfill, "_files"
    ):
        run.read(schemas.PLAYED)
    with session_settings(spark, {conf_key: "100000"}):
        assert run._settings()[conf_key] == str(cores * partitions_a_core)
