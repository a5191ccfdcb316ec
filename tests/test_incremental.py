"""Tests for incrementally merging batches into stored tables."""

from contextlib import nullcontext
from itertools import product

import pytest

from playlake.plans import incremental
from playlake.session import create_local_df
from playlake.sources import schemas
from playlake.sources.landing import read_landed
from playlake.sources.scratch import materialize
from playlake.sources.store import TableStore
from tests.support import (
    SimulatedCrash,
    parse_utc,
    committed_rows,
    rows,
    count_scanned_rows,
    stop_at_commit,
)


def test_library_merge_resumes_at_the_first_unmerged_month(spark, landing, output):
    landing.owned(
        1, (10, "Kept", 1), (20, "Played", 1), (30, "Gone", 1), fetched="01-05"
    )
    landing.owned(2, (10, "Sold", 1), fetched="01-05")
    landing.owned(
        1, (10, "Kept", 1), (20, "Played", 9), (40, "New", 0), fetched="02-05"
    )
    landing.owned(2, fetched="02-05")
    landing.owned(2, (50, "Late and older", 1), fetched="01-20", landed="03-05")
    landing_dir = landing.deliver()
    store = TableStore(spark, output)

    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        incremental.merge_libraries(spark, landing_dir, output)
    january_df = incremental.read_owned_games(store)
    # Only two months remain unmerged, so rerunning the job never triggers a third commit.
    with stop_at_commit(3):
        incremental.merge_libraries(spark, landing_dir, output)
        incremental.merge_libraries(spark, landing_dir, output)
    raw_df = read_landed(spark, landing_dir, schemas.OWNED)
    incremental.merge_library_batch(store, raw_df.filter("month(landed_at) = 1"))

    assert rows(
        incremental.diff_libraries(january_df, incremental.read_owned_games(store))
    ) == [
        (1, 10, "same", 1.0, 1.0),
        (1, 20, "update", 1.0, 9.0),
        (1, 30, "delete", 1.0, None),
        (1, 40, "insert", None, 0.0),
        (2, 10, "delete", 1.0, None),
    ]


def test_late_arriving_crawls_correct_version_history(spark, landing, output):
    for name, fetched in [("A", "01-01"), ("A", "01-02 08:00"), ("A", "01-02 20:00")]:
        landing.game(1, name, fetched)
    landing.game(2, "X", "01-01")
    landing.game(2, None, "01-02")
    landing.game(3, None, "01-01")
    landing.game(1, "a", "01-02 12:00", landed="03-15")
    landing.game(2, "X", "01-02", landed="03-15", summary="Not tracked")
    landing_dir = landing.deliver()
    store = incremental.merge_catalog(spark, landing_dir, output)
    raw_df = read_landed(spark, landing_dir, schemas.CATALOG_GAMES)
    incremental.merge_catalog_batch(store, raw_df.filter("month(landed_at) = 1"))
    columns = ("igdb_id", "version", "name", "valid_from", "valid_to", "response_count")
    assert rows(store.read(incremental.CATALOG_HISTORY), *columns) == [
        (1, 1, "A", parse_utc("01-01"), parse_utc("01-02 12:00"), 2),
        (1, 2, "a", parse_utc("01-02 12:00"), parse_utc("01-02 20:00"), 1),
        (1, 3, "A", parse_utc("01-02 20:00"), None, 1),
        (2, 1, "X", parse_utc("01-01"), None, 2),
        (3, 1, None, parse_utc("01-01"), None, 1),
    ]


def test_full_crawl_merge_skips_observations_older_than_the_batch(
    spark, landing, output, monkeypatch
):
    for game, day in product(range(200), range(1, 31)):
        landing.game(game, "Old", f"01-{day:02d}")
    for game in range(200):
        landing.game(game, "Old", "02-10")
        landing.game(game, "New" if game == 7 else "Old", "02-05", landed="03-01")
    monkeypatch.setattr(
        incremental, "temporary_copy", lambda _, df: nullcontext(materialize(df))
    )
    with committed_rows() as dfs:
        store = incremental.merge_catalog(spark, landing.deliver(), output)
    assert (
        0
        < count_scanned_rows(dfs[incremental.CATALOG_HISTORY], "/catalog_observations/")
        < 1000
    )
    versions_df = store.read(incremental.CATALOG_HISTORY).filter("igdb_id IN (7, 8)")
    assert rows(versions_df, "igdb_id", "version", "name", "response_count") == [
        (7, 1, "Old", 30),
        (7, 2, "New", 1),
        (7, 3, "Old", 1),
        (8, 1, "Old", 32),
    ]


def test_changed_matches_are_reported_once(spark, output):
    def make_matches(game_ids):
        data = [(app, game, 1, "single") for app, game in enumerate(game_ids)]
        schema = "steam_appid bigint, igdb_id bigint, link_count bigint, outcome string"
        return create_local_df(spark, data, schema)

    store = TableStore(spark, output)
    current_df = make_matches([7, 7, None, 8, None])
    incremental.upsert_app_matches(store, make_matches([7, None, 7, 7, None]))
    assert rows(incremental.update_app_matches(store, current_df)) == [
        (1, None, 7, "gained"),
        (2, 7, None, "lost"),
        (3, 7, 8, "moved"),
    ]
    assert rows(incremental.update_app_matches(store, current_df)) == []
    assert rows(store.read(incremental.APP_MATCHES)) == rows(current_df)


def test_rematching_picks_up_a_reassigned_link(spark, landing, output):
    landing.owned(1, (10, "A"))
    for game, fetched in ((7, "01-01"), (8, "02-01")):
        landing.link(1, game, "/app/10", fetched=fetched)
        store = incremental.rematch_apps(spark, landing.deliver(), output)
        assert rows(store.read(incremental.APP_MATCHES)) == [(10, game, 1, "single")]
