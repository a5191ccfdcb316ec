"""Tests for account-partitioned tables: partial refresh, pruned reads and shuffle-free joins."""

from pathlib import Path

import pytest

from playlake.lake import Lake
from playlake.operators.console import enrich_trophies
from playlake.operators.consolidate import merge_platforms
from playlake.operators.constraints import DataQualityError
from playlake.operators.crosswalk import build_crosswalk
from playlake.plans import accounts, refresh
from playlake.session import session_settings, create_local_df
from playlake.sources import schemas
from playlake.sources.accounts import AccountSelection, allow_bucketed_joins
from playlake.sources.store import Replace, Sharding, TableStore
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_final_plan,
    rows,
    count_scanned_rows,
    count_file_scans,
    stop_at_commit,
    make_store_page,
    written_frames,
)

STATEMENTS = {
    "steam_library": "refresh_library",
    "steam_wishlist": "refresh_wishlist",
    "ps_played_titles": "refresh_played_titles",
    "id_mapping": "refresh_id_mapping",
    "violations": "load_violations",
    "igdb_data": "refresh_catalog_data",
}


@pytest.fixture
def store(spark, landing, output) -> TableStore:
    """Build a store where twenty accounts own app 10.

    Account 1 has additional apps, and account 2 violates a uniqueness constraint.
    """
    for account_id in range(3, 21):
        landing.owned(account_id, (10, "Forge", 5, 0), (90, "Unlinked", 0, 0))
    landing.owned(
        1, (10, "Forge", 5, 0), (20, "Sold", 1, 0), (91, "Also unlinked", 0, 0)
    )
    landing.owned(2, (10, "Forge"), (10, "Forge"))
    landing.wishlist(1, 0, {30: "Wished"})
    landing.owned(1, status=500)
    for game_id in (1, 2, 3, 4):
        landing.game(game_id, f"Game {game_id}")
        landing.link(game_id, game_id, f"/app/{game_id}0")
    landing.link(5, 5, "/app/50")
    landing.page(10, make_store_page(tags=["Old"]))
    landing.search("Quest", (4, "Quest"))
    return refresh.refresh_tables(spark, landing.deliver(), output)


def read_store_contents(store: TableStore) -> dict[str, list]:
    table_names = set(store.tables()) - {accounts.ACCOUNT_CHANGES}
    return {name: rows(store.read(name)) for name in table_names}


def test_refreshing_changed_accounts_matches_full_refresh(
    spark, landing, store, tmp_path
):
    purchased_games = (
        (30, "Wished", 0, 0),
        (50, "Uncrawled", 0, 0),
        (90, "Unlinked", 0, 0),
    )
    landing.owned(1, (10, "Forge", 60, 7), *purchased_games, fetched="02-01")
    landing.wishlist(1, 0, {}, fetched="02-01")
    landing.played(1, ("Q", "Quest™", "PT1H"))
    landing.achievements(1, 10, status=503, copies=2)
    landing.owned(2, (10, "Forge", 0, 0), fetched="02-01")
    folder = landing.deliver()
    original_paths = set(store.folders("steam_library"))
    expected = read_store_contents(
        refresh.refresh_tables(spark, folder, str(tmp_path / "full"))
    )

    accounts.refresh_accounts(spark, folder, store.folder, [1, 2])
    assert read_store_contents(store) == expected
    affected_shards = store.shards_holding(
        AccountSelection(spark, [1, 2]).ids, ["steam_library"]
    )
    rewritten_shards = {
        Path(path).name for path in original_paths - set(store.folders("steam_library"))
    }
    assert rewritten_shards == {
        f"shard={shard}" for shard in affected_shards["steam_library"]
    }
    assert len(rewritten_shards) < len(original_paths)
    assert rows(store.read(accounts.ACCOUNT_CHANGES)) == [
        ("id_mapping", 1, 5, 3, 2),
        ("id_mapping", 2, 1, 1, 0),
        ("igdb_data", None, 3, 1, 1),
        ("ps_played_titles", 1, 1, 1, 0),
        ("steam_library", 1, 4, 4, 3),
        ("steam_library", 2, 1, 1, 0),
        ("steam_wishlist", 1, 0, 0, 1),
        ("violations", 2, 0, 0, 1),
    ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("playlake.sources.accounts.MAX_LISTED_ACCOUNTS", 0)
        account_ids_df = create_local_df(
            spark, [(1,), (2,), (2,), (None,), (777,)], "account_id bigint"
        )
        accounts.refresh_accounts(spark, folder, store.folder, account_ids_df)
    assert read_store_contents(store) == expected
    assert set(
        rows(store.read(accounts.ACCOUNT_CHANGES), "rows_added", "rows_removed")
    ) == {(0, 0)}


def test_refresh_is_atomic_and_preserves_other_accounts(spark, landing, store):
    landing.page(10, make_store_page(tags=["New"]), fetched="02-01")
    landing.link(1, 4, "/app/10", fetched="02-01")
    landing.game(1, "Renamed", "02-01")
    refresh_args = spark, landing.deliver(), store.folder, [1]
    original_paths = {name: store.folders(name) for name in store.tables()}
    with pytest.raises(DataQualityError):
        accounts.refresh_accounts(*refresh_args, strict=True)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        accounts.refresh_accounts(*refresh_args)
    assert {name: store.folders(name) for name in store.tables()} == original_paths

    accounts.refresh_accounts(*refresh_args)
    refresh.consolidate_tables(store, Lake(*refresh_args[:2]).current_ratings)
    games_df = store.read(refresh.GAMES_DATA).filter(
        "steam_appid = 10 AND account_id < 4"
    )
    assert rows(games_df, "account_id", "igdb_id", "title", "tags") == [
        (1, 4, "Game 4", ["New"]),
        (3, 1, "Game 1", ["Old"]),
    ]


def test_shared_tables_refresh_in_single_pass_with_dirty_input(spark, landing, output):
    # These synthetic responses deliberately include missing names, duplicate IDs and empty lists.
    landing.owned(1, (10, "Forge"), (90, "Unlinked"), copies=2)
    landing.wishlist(1, 0, {10: "Forge", 90: "Unlinked"})
    landing.played(1, ("A", None), ("B", "Quest"), ("B", "Quest"), ("C", ""))
    landing.owned(2)
    landing.owned(3, (10, "Forge"), (90, "Unlinked"))
    landing.owned(1, status=500, copies=2)
    landing.played(1, status=None)
    landing.game(1, "Forge")
    landing.link(1, 1, "/app/10")
    landing.search("Quest", (4, "Quest"))
    store = refresh.refresh_tables(spark, landing.deliver(), output)
    expected = read_store_contents(store)

    with written_frames() as written_dfs:
        accounts.refresh_accounts(spark, landing.deliver(), output, [1, 2])
    assert read_store_contents(store) == expected
    # The crosswalk is scanned to retain other accounts' rows, subtract old counts, and diff rows.
    for table, expected_scans in {
        "id_mapping": 3,
        "title_games": 2,
        "igdb_data": 2,
        "rejects": 1,
    }.items():
        assert (
            sum(count_file_scans(df, f"{output}/{table}/") for df in written_dfs)
            == expected_scans
        )


def test_single_account_read_skips_most_rows(spark, output, monkeypatch):
    monkeypatch.setattr("playlake.sources.store.ROW_GROUP_BYTES", 20_000)
    df = spark.range(200_000).selectExpr(
        "id % 2000 AS account_id", "xxhash64(id) AS value"
    )
    store = TableStore(spark, output)
    store.commit(
        Replace("t", df, sharding=Sharding("account_id", 4)), Replace("plain", df)
    )
    account_df = accounts.read_accounts(store, "t", [1234])
    sharded_df, unsharded_df = (
        store.read(name).filter("account_id = 1234") for name in ("t", "plain")
    )
    assert rows(account_df) == rows(unsharded_df) and len(rows(account_df)) == 100
    assert (
        count_scanned_rows(account_df) < 3000
        and count_scanned_rows(sharded_df) < 12_000
    )
    assert count_scanned_rows(unsharded_df) > 150_000


def test_joins_of_inputs_bucketed_by_account_have_no_exchange(spark, tables):
    def build_account_joins(lake: Lake, apply_bucketing) -> list:
        played_df = enrich_trophies(lake.console_rows, lake.trophy_totals)
        apps_df = apply_bucketing(
            lake.store_rows.selectExpr("*", "steam_appid % 50 AS igdb_id")
        )
        titles_df = played_df.selectExpr("*", "bigint(length(title)) AS igdb_id")
        games_df = merge_platforms(
            apps_df, titles_df, apply_bucketing(lake.current_ratings)
        )
        return [
            lake.library_rows,
            lake.wishlist_rows,
            played_df,
            build_crosswalk(apps_df, titles_df),
            games_df,
        ]

    sources = (
        schemas.OWNED,
        schemas.WISHLIST,
        schemas.ACHIEVEMENT_COUNTS,
        schemas.PLAYED,
    )
    staged_lake = Lake.staged(spark, tables, *sources, schemas.TROPHIES)
    shuffled_results = [
        df.toArrow() for df in build_account_joins(Lake(spark, tables), lambda df: df)
    ]
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, allow_bucketed_joins(spark):
        for bucketed_df, expected in zip(
            build_account_joins(staged_lake, staged_lake.bucketed), shuffled_results
        ):
            plan = get_final_plan(bucketed_df)
            assert "Join" in plan and "Exchange" not in plan
            assert_same_rows(bucketed_df, expected)


def test_bucketed_wishlists_avoid_shuffle_when_violations_are_not_broadcast(
    spark, tables
):
    staged_lake = Lake.staged(spark, tables, schemas.WISHLIST)
    baseline_lake = Lake(spark, tables)
    staged_lake.stage_wishlist_violations()
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, allow_bucketed_joins(spark):
        entries_plan, violations_plan = get_final_plan(staged_lake.wishlist_rows).split(
            "Exchange"
        )
        assert "content" in entries_plan and "content" not in violations_plan
        assert_same_rows(staged_lake.wishlist_rows, baseline_lake.wishlist_rows)
