"""Tests for parsing landed responses into typed rows. The malformed payloads are synthetic."""

from playlake.queries import ingest
from tests.support import parse_utc, rows, make_trophy_set


def test_owned_games_use_the_latest_valid_response(spark, landing):
    landing.owned(1, (10, "Old", 1, 1), fetched="01-01", landed="06-01")
    landing.owned(1, (11, "Same instant, lower id", 1, 1), fetched="02-01")
    games = [(20, "First", 5, 0), (None, "No id"), (30,), (20, "Second", 9, 9)]
    landing.owned(1, *games, fetched="02-01", copies=2)
    landing.owned(1, (40, "Behind an error", 1, 1), fetched="03-01", status=500)
    landing.respond("raw_owned", {"response": {}}, fetched="04-01", account_id=1)
    landing.owned(2, (10, "Sold", 1, 1), fetched="01-01")
    landing.owned(2, fetched="02-01")
    assert rows(ingest.owned_games(spark, landing.deliver())) == [
        (1, 20, "First", 5.0, 0),
        (1, 30, None, None, None),
    ]


def test_wishlist_is_read_up_to_the_first_empty_or_missing_page(spark, landing):
    for page, titles in enumerate(
        [{10: "A"}, {10: "Again", 20: None}, {}, {30: "Stale"}]
    ):
        landing.wishlist(1, page, titles)
    landing.wishlist(2, 0, {10: "A"})
    landing.wishlist(2, 1, {20: "Throttled"}, status=429)
    landing.wishlist(2, 2, {30: "Beyond the gap"})
    landing.wishlist(3, 1, {10: "No first page"})
    landing.respond("raw_wishlist", {"success": 2}, account_id=4, page=0)
    assert rows(ingest.wishlist_entries(spark, landing.deliver())) == [
        (1, 10, "A", 0, True),
        (1, 20, None, 1, True),
        (2, 10, "A", 0, False),
    ]


def test_played_titles_exclude_non_games_and_preserve_list_order(spark, landing):
    times = {
        "firstPlayedDateTime": "1970-01-01T00:01:00.5Z",
        "lastPlayedDateTime": "yesterday",
    }
    landing.played(
        1,
        {"titleId": "TV", "category": "ps4_videoservice"},
        {"titleId": "A", "name": "One™", "concept": {"genres": ["Z", "A"]}, **times},
        {
            "category": "ps5_native_game",
            "playDuration": "PT1H",
            "concept": {"genres": []},
        },
        ("A", "One", "PT6S"),
    )
    assert rows(ingest.played_titles(spark, landing.deliver())) == [
        (1, 1, "A", "One™", "ps4_game", None, 60.5, None, "Z|A"),
        (1, 2, None, None, "ps5_native_game", 60.0, None, None, ""),
        (1, 3, "A", "One", "ps4_game", 0.1, None, None, None),
    ]


def test_achievement_progress(spark, landing):
    landing.achievements(1, 10, ("a", 1), ("b", 0), ("a", 1))
    landing.achievements(1, 20, ("a", 1), *[("b",)] * 15)
    landing.achievements(1, 30)
    landing.achievements(1, 40, ("a", 1), success=False)
    landing.achievements(1, 50, ("a", 1), fetched="01-01")
    landing.achievements(1, 50, ("a", 1), fetched="01-02", status=400)
    landing.achievements(1, 60, ("a", 1), status=403)
    assert rows(ingest.achievement_totals(spark, landing.deliver())) == [
        (1, 10, False, 2, 3, 66.7),
        (1, 20, False, 1, 16, 6.2),
        (1, 30, False, 0, 0, None),
        (1, 40, False, None, None, None),
        (1, 50, True, None, None, None),
    ]


def test_trophy_totals_use_only_the_first_set(spark, landing):
    landing.trophies(
        1,
        "A",
        make_trophy_set("S1", 40, (3, 2, 1, 0)),
        make_trophy_set("S2", 0, (0, 0, 0, 0)),
    )
    landing.trophies(1, "B", make_trophy_set("S3", 1.5, (3, 2, 1)))
    landing.trophies(1, "C")
    assert rows(ingest.trophy_totals(spark, landing.deliver())) == [
        (1, "A", "S1", 40.0, 6, 18),
        (1, "B", "S3", 1.5, None, 18),
        (1, "C", None, None, None, None),
    ]


def test_catalog_fields_are_never_filled_from_older_crawls(spark, landing):
    landing.game(1, "Old", fetched="01-01", summary="Gone", themes=["Gone"])
    landing.game(
        1, "Néw 😀", aggregated_rating=80, genres=["B", None, "A", "B"], themes=[None]
    )
    landing.game(None, "No id")
    games_df = ingest.catalog_games(spark, landing.deliver())
    columns = (
        "igdb_id",
        "name",
        "summary",
        "critics_rating",
        "genres",
        "themes",
        "keywords",
    )
    assert rows(games_df, *columns) == [(1, "Néw 😀", None, 80.0, "B|A|B", None, None)]


def test_store_links_parse_the_full_app_id(spark, landing):
    paths = [
        "/app/100/Name_2",
        "/app/x/app/7",
        "/sub/10",
        "/APP/10",
        f"/app/{'1' * 19}",
    ]
    for link, path in enumerate(paths):
        landing.link(link, 1, path)
    landing.link(8, None, "/app/10")
    landing.link(9, 1, "/app/10", fetched="01-01")
    landing.link(9, 1, "/app/10", category=1)
    links_df = ingest.store_links(spark, landing.deliver())
    assert rows(links_df, "link_id", "steam_appid") == list(
        enumerate([100, 7, None, None, None])
    )


def test_violations_count_every_invalid_entry(spark, landing):
    landing.owned(1, (10, "A"), (10, None), (10, "A"), (None, None), (None, "B"))
    landing.owned(2, (10, ""), copies=2)
    landing.wishlist(1, 0, {10: "A"})
    landing.wishlist(1, 1, {10: "A"})
    landing.played(1, ("A", None), ("A", "Twice"), {"category": "unknown"})
    landing.played(2, (None, "No id"))
    assert rows(ingest.load_violations(spark, landing.deliver())) == [
        ("ps_played_titles", 2, "null_id", 1),
        ("steam_library", 1, "duplicate_id", 3),
        ("steam_library", 1, "null_id", 2),
        ("steam_library", 1, "null_title", 2),
        ("steam_wishlist", 1, "duplicate_id", 2),
    ]


def test_current_ratings_use_the_latest_entry(spark, landing):
    landing.rate(1, 10, 9.0, "02-01")
    landing.rate(1, 10, 4.5, "02-01", copies=3)
    landing.rate(1, 10, None, "01-01")
    for game, tombstone in ((20, None), (30, float("nan"))):
        landing.rate(1, game, 7.0, "01-01")
        landing.rate(1, game, tombstone, "01-02")
    assert rows(ingest.current_ratings(spark, landing.deliver())) == [
        (1, 10, 4.5, parse_utc("02-01"), 3)
    ]
