"""Tests for refreshing, consolidating and exporting the stored tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from playlake.lake import Lake
from playlake.operators.constraints import DataQualityError
from playlake.plans import export, refresh
from playlake.queries import tables
from playlake.session import create_local_df
from playlake.sources.flat_files import FlatFileStore
from playlake.sources.schemas import STORED_SCHEMAS
from playlake.sources.store import Replace, TableStore
from tests.support import (
    LandingBuilder,
    SimulatedCrash,
    committed_rows,
    get_explain_output,
    rows,
    count_scanned_rows,
    stop_at_commit,
    make_store_page,
    make_trophy_set,
    written_frames,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Account 1 has game 7 as two apps and two console titles. Account 2 has a duplicate app ID."""
    landing = LandingBuilder(tmp_path_factory.mktemp("landing"))
    landing.owned(1, (10, "Forge", 60, 5), (11, "Forge HD", 60, 0), (20, "Tool", 1, 1))
    landing.owned(2, (10, "Forge"), (10, "Forge"))
    landing.owned(3, (10, "Forge"), status=503, copies=2)
    landing.achievements(1, 10, ("a", 1), ("b", 0))
    landing.achievements(1, 20, status=400)
    landing.wishlist(1, 0, {30: "Unlinked"})
    landing.wishlist(2, 0, {40: "Uncrawled"})
    landing.page(
        10, make_store_page(["90% of 10"], "Blurb", ["Solo", "Solo", "a, 'b'"])
    )
    landing.played(
        1, ("A", "Forge™", "PT1H"), ("B", "Forge", "PT1H"), ("B", "Schmiede", "PT9H")
    )
    landing.trophies(1, "A", make_trophy_set("S", 75, (1, 0, 0, 0)))
    landing.search("Forge", (7, "Forge"))
    landing.game(
        7, "Forge", summary="Two\nlines", rating=50, genres=["solo"], platforms=["PC"]
    )
    landing.game(8, "Nobody's")
    for link, (game, app) in enumerate([(7, 10), (7, 11), (8, 20), (9, 40)]):
        landing.link(link, game, f"/app/{app}")
    landing.rate(1, 7, 8.5)
    return landing.deliver()


@pytest.fixture(scope="module")
def store(spark, folder, tmp_path_factory) -> TableStore:
    return refresh.refresh_tables(spark, folder, str(tmp_path_factory.mktemp("output")))


def test_tables_match_declared_schemas(store):
    for table, schema in STORED_SCHEMAS.items():
        assert store.read(table).schema == StructType.fromDDL(schema)


def test_steam_tables_are_enriched(store):
    page_fields = (90.0, 10, 90.0, 10, "Blurb", ["Solo", "Solo", "a, 'b'"])
    assert rows(store.read("steam_library")) == [
        (1, 10, "Forge", True, 60.0, 5, 50.0, 1, 2, *page_fields),
        (1, 11, "Forge HD", True, 60.0, 0, *[None] * 9),
    ]
    assert rows(store.read("steam_wishlist")) == [
        (1, 30, "Unlinked", False, *[None] * 11),
        (2, 40, "Uncrawled", False, *[None] * 11),
    ]


def test_id_mapping_joins_on_game_and_leaves_unresolved_rows_unpaired(store):
    assert rows(store.read("id_mapping")) == [
        (1, None, None, "B"),
        (1, None, 30, None),
        *[(1, 7, app, title) for app in (10, 11) for title in "AB"],
        (2, 9, 40, None),
    ]
    assert rows(store.read("igdb_data"), "igdb_id") == [(7,)]


def test_all_excluded_records_are_reported(store):
    assert rows(store.read("rejects"), "source", "request", "status") == [
        ("raw_owned", "3", 503)
    ]
    assert "Forge" in store.read("rejects").first().body
    assert rows(store.read("violations")) == [("steam_library", 2, "duplicate_id", 2)]
    assert rows(store.read("apps_without_stats")) == [(1, 20, "Tool")]
    assert rows(store.read("uncatalogued")) == [(9,)]
    assert set(rows(store.read("mapped_games"), "account_count")) == {(1,)}
    assert rows(store.read("unmatched")) == [
        ("console", "B", "Schmiede", 1, 1),
        ("store", "30", "Unlinked", 1, 1),
    ]


def test_consolidation_counts_each_row_once_from_tables_or_landing(
    spark, folder, store, output
):
    tags = ["Solo", "a, 'b'", "solo"]
    expected = [
        (1, 7, 10, "A", "Forge", 4.0, 5.0, 75.0, 90.0, "Two\nlines", ["PC"], tags, 8.5),
        (2, 9, 40, *[None] * 8, [], None),
    ]
    refresh.consolidate_tables(store, Lake(spark, folder).current_ratings)
    assert rows(store.read("games_data")) == expected
    assert (
        rows(refresh.consolidate_landing(spark, folder, output).read("games_data"))
        == expected
    )


@pytest.mark.parametrize("flaw", [{"status": 500}, {}], ids=["reject", "violation"])
def test_strict_refresh_writes_nothing_on_data_quality_error(
    spark, landing, output, flaw
):
    landing.played(1, (None, "No id"), **flaw)
    with pytest.raises(DataQualityError):
        refresh.refresh_tables(
            spark, landing.deliver(), output, ["ps_played_titles"], strict=True
        )
    assert not Path(output).exists()


def test_interrupted_refresh_preserves_old_table_and_retry_replaces_it(
    spark, landing, output
):
    def run_refresh():
        refresh.refresh_tables(
            spark, landing.deliver(), output, ["ps_played_titles"], strict=True
        )

    store = TableStore(spark, output)
    landing.played(1, ("A", "Old"))
    run_refresh()
    landing.played(1, ("B", "New"), fetched="02-01")
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        run_refresh()
    assert rows(store.read("ps_played_titles"), "title") == [("Old",)]
    run_refresh()
    assert rows(store.read("ps_played_titles"), "title") == [("New",)]
    assert rows(
        refresh.compute_table_sizes(
            store, ["ps_played_titles", "rejects", "violations"]
        )
    ) == [
        ("ps_played_titles", 1, 1),
        ("rejects", 0, None),
        ("violations", 0, 0),
    ]


def test_single_table_refresh_preserves_quality_reports_of_other_tables(
    spark, landing, output
):
    landing.wishlist(1, 0, {10: None})
    landing.wishlist(2, 0, {}, status=500)
    landing.played(3, (None, "No id"))
    landing.played(4, status=500)
    refresh.refresh_tables(
        spark, landing.deliver(), output, ["steam_wishlist", "ps_played_titles"]
    )
    landing.played(3, ("A", "Mended"), fetched="02-01")
    store = refresh.refresh_tables(
        spark, landing.deliver(), output, ["ps_played_titles"]
    )
    assert rows(store.read("rejects"), "source") == [("raw_played",), ("raw_wishlist",)]
    assert rows(store.read("violations")) == [("steam_wishlist", 1, "null_title", 1)]


def test_publish_overwrites_one_plain_parquet_directory_per_table(
    spark, landing, output
):
    for title, fetched_at in (("Old", "01-01"), ("New", "02-01")):
        landing.played(1, ("A", title), fetched=fetched_at)
        refresh.publish_tables(spark, landing.deliver(), output, ["ps_played_titles"])
        assert rows(pq.read_table(f"{output}/ps_played_titles"), "title") == [(title,)]
    table_dirs = {
        str(file.parent.relative_to(output)) for file in Path(output).rglob("*.parquet")
    }
    assert table_dirs == {"ps_played_titles", "rejects", "violations"}


def test_table_sizes_across_three_consecutive_publish_runs(spark, landing):
    for account, fetched_at in ((1, "03-31 23:59"), (2, "04-01")):
        landing.owned(account, (10, "App"), fetched=fetched_at)
        landing.played(account, ("A", "Title"), fetched=fetched_at)
        for add_response in (landing.owned, landing.played):
            add_response(10 + account, (None, "No id"), fetched=fetched_at)
            add_response(20 + account, status=500, fetched=fetched_at)
    expected = {
        "id_mapping": [(2, 1), (2, 1), (4, 2)],
        "igdb_data": [(0, None)] * 3,
        "ps_played_titles": [(1, 1), (2, 2), (2, 2)],
        "rejects": [(2, None), (3, None), (4, None)],
        "steam_library": [(1, 1), (1, 1), (2, 2)],
        "steam_wishlist": [(0, 0)] * 3,
        "violations": [(2, 1), (3, 2), (4, 2)],
    }
    assert rows(tables.publish_current_tables(spark, landing.deliver())) == [
        (run + 1, name, *sizes[run])
        for run in range(3)
        for name, sizes in expected.items()
    ]


def test_publish_scans_parsed_achievements_once(spark, landing, output):
    response_count = 10_000
    landing.owned(1, (1, "Polled"), (-1, "Skipped"), (-2, "Failed"))
    for app in range(response_count):
        landing.achievements(1, app, ("a", 1))
    landing.achievements(1, -1, status=400)
    landing.achievements(1, -2, status=500)
    with written_frames() as written_dfs:
        published = refresh.publish_tables(spark, landing.deliver(), output)
    assert rows(published.read("id_mapping"), "steam_appid") == [(-2,), (1,)]
    assert rows(published.read("rejects"), "request") == [("1|-2",)]
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        response_count
        < sum(count_scanned_rows(df, checkpoint_dir) for df in written_dfs)
        < 1.5 * response_count
    )


def test_publish_validates_wishlists_once(spark, landing, output):
    # The synthetic wishlists deliberately include a null title, a duplicate ID and an empty page.
    landing.wishlist(1, 0, {10: "Sound"}, copies=2)
    landing.wishlist(2, 0, {10: None, 20: "Titled"})
    for page in (0, 1):
        landing.wishlist(3, page, {10: "Twice"})
    landing.wishlist(4, 0, {})
    landing.wishlist(4, 1, {10: None})
    with written_frames() as written_dfs:
        published = refresh.publish_tables(
            spark, landing.deliver(), output, ["steam_wishlist"]
        )
    assert rows(published.read("steam_wishlist"), "account_id", "title") == [
        (1, "Sound")
    ]
    assert rows(published.read("violations")) == [
        ("steam_wishlist", 2, "null_title", 1),
        ("steam_wishlist", 3, "duplicate_id", 2),
    ]
    assert sum("duplicate_id" in get_explain_output(df) for df in written_dfs) == 1


def test_store_apps_match_projection_of_store_rows(spark, landing):
    # The synthetic responses deliberately include null IDs and titles, duplicates and empty lists.
    landing.owned(
        1, (10, "Skipped now"), (20, "Skipped before"), (30, "Failed"), (40, "")
    )
    landing.achievements(1, 10, ("a", 1), fetched="01-01")
    landing.achievements(1, 10, status=400, copies=2)
    landing.achievements(1, 10, status=500, fetched="02-01")
    landing.achievements(1, 20, status=400, fetched="01-01")
    landing.achievements(1, 20)
    landing.achievements(1, 30, status=None)
    landing.achievements(1, None, status=400)
    landing.achievements(None, 40, status=400)
    landing.wishlist(1, 0, {10: "Wished"})
    landing.owned(2, (None, "No id"), (10, None), (10, "Twice"))
    landing.owned(3)
    landing.owned(None, (40, "No account"))
    sources = refresh.get_required_sources(refresh.STEAM_TABLES)
    lake = Lake.staged(
        spark, landing.deliver(), *(source for source in sources if source.is_json)
    )
    assert rows(lake.store_apps) == rows(lake.store_rows, *lake.store_apps.columns)
    assert rows(lake.store_apps) == [
        (None, 40, "No account"),
        (1, 10, "Wished"),
        (1, 20, "Skipped before"),
        (1, 30, "Failed"),
        (1, 40, ""),
    ]


def test_catalog_extract_scans_one_row_per_mapped_game_not_per_account(
    spark, landing, output
):
    # The synthetic responses deliberately include a null name, a duplicate ID and an empty list.
    for account in range(50):
        landing.owned(account, (10, "Forge"), (40, "Uncrawled"), (90, "Unlinked"))
    landing.played(1, ("A", None), ("B", "Quest"), ("B", "Quest"), copies=2)
    landing.played(2)
    landing.search("Quest", (8, "Quest"))
    for game in (6, 7, 8):
        landing.game(game)
    landing.link(1, 7, "/app/10")
    landing.link(2, 9, "/app/40")
    with committed_rows() as committed_dfs:
        store = refresh.refresh_tables(spark, landing.deliver(), output)
    assert rows(store.read("mapped_games")) == [(7, 50), (8, 1), (9, 50)]
    assert rows(store.read("igdb_data"), "igdb_id") == [(7,), (8,)]
    assert rows(store.read("uncatalogued")) == [(9,)]
    # Each query scans three catalog rows and three mapped games.
    assert (
        count_scanned_rows(committed_dfs["igdb_data"])
        == count_scanned_rows(committed_dfs["uncatalogued"])
        == 6
    )


def test_export_writes_booleans_and_lists_as_text(store, output):
    flat_store = export.export_tables(store, output, ["steam_library"])
    (export_dir,) = flat_store.folders("steam_library")
    lines = [
        line
        for file in Path(export_dir).glob("*.csv")
        for line in file.read_text().splitlines()
    ]
    assert lines[0].startswith("account_id,steam_appid,title,owned,")
    assert "1,11,Forge HD,Yes,60.0,0," + r"\N," * 8 + "None" in lines
    assert rows(export.label_counts(flat_store, ["steam_library"])) == [
        ("steam_library", "tags", "Solo", 2, 1),
        ("steam_library", "tags", "a, 'b'", 1, 1),
    ]


def test_flat_file_round_trip_is_lossless(spark, output):
    texts = [
        "",
        " ",
        'a,"b"',
        '""',
        "\\",
        r"\N",
        r"\\n",
        "x\r\ny\0",
        "None",
        "#",
        "\ufeffé😀",
    ]
    input_rows = [(text, [text, ""], True, 0.1 + 0.2) for text in texts]
    input_rows += [(None, None, None, None), ("nothing", [], False, float("-inf"))]
    input_df = create_local_df(
        spark, input_rows, "text string, list array<string>, flag boolean, x double"
    )
    flat_store = FlatFileStore(spark, output)
    flat_store.commit(Replace("awkward", input_df))
    assert rows(flat_store.read("awkward")) == rows(input_df)


def test_export_is_not_published_when_round_trip_check_fails(spark, output, tmp_path):
    source_store = TableStore(spark, str(tmp_path / "source"))
    source_store.commit(
        Replace("gaps", create_local_df(spark, [(["a", None],)], "list array<string>"))
    )
    with pytest.raises(DataQualityError):
        export.export_tables(source_store, output, ["gaps"])
    assert FlatFileStore(spark, output).tables() == []
