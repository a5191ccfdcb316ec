"""Edge case tests for the reports. General results are checked against reference SQL elsewhere."""

from datetime import date

from playlake.queries import reports
from tests.support import parse_utc, rows


def test_weekly_gains_skip_snapshots_with_missing_app_playtime(spark, landing):
    minutes_by_fetch_time = {
        "01-01": 100,
        "01-07 23:59": 130,
        "01-08": None,
        "01-15": 20,
        "01-16": 25,
    }
    landing.owned(1, (10, "A", 999), fetched="01-01")
    for fetched_at, minutes in minutes_by_fetch_time.items():
        landing.owned(1, (10, "A", minutes), (20, "B", 5), fetched=fetched_at, copies=2)
    assert rows(reports.weekly_playtime_gains(spark, landing.deliver())) == [
        (date(2024, 1, 1), 10, 30, 1, 0),
        (date(2024, 1, 15), 10, 5, 1, 1),
    ]


def test_rating_joins_latest_snapshot_as_of_rating_time(spark, landing):
    for link, (game, app) in enumerate([(7, 10), (7, 11), (8, 20), (9, 30)]):
        landing.link(link, game, f"/app/{app}")
    landing.owned(1, (10, "A", 1), (11, "A", 2), (20, "Sold", 4), fetched="01-10")
    landing.owned(1, (10, "A", 50), (30, "C", 6), fetched="03-01")
    landing.rate(1, 7, 5.0, "01-10")
    landing.rate(1, 8, 6.0, "02-29")
    landing.rate(1, 9, 7.0, "01-09")
    assert rows(reports.playtime_at_rating(spark, landing.deliver())) == [
        (1, 7, 5.0, parse_utc("01-10"), 3, 50),
        (1, 8, 6.0, parse_utc("01-10"), 4, None),
        (1, 9, 7.0, None, None, 6),
    ]


def test_percentiles_are_exact_and_ties_share_rank(spark, landing):
    for account, minutes in enumerate([0, None, 5, 5, 5000, 90_000]):
        landing.owned(account, (10, "A", minutes), (20, "B", 0))
    landing.wishlist(1, 0, {10: "A", 30: "C"})
    assert rows(reports.app_popularity(spark, landing.deliver())) == [
        (10, 6, 4, 1, 95_010.0, 5.0, 90_000.0, 1),
        (20, 6, 0, 0, 0.0, None, None, 1),
        (30, 0, 0, 1, 0.0, None, None, 3),
    ]


def test_titles_are_active_in_every_month_from_first_to_last_played(spark, landing):
    def make_title(title_id, first_month, last_month):
        timestamps = [
            f"2023-{month:02}-28T23:59:59Z" for month in (first_month, last_month)
        ]
        return {
            "titleId": title_id,
            "firstPlayedDateTime": timestamps[0],
            "lastPlayedDateTime": timestamps[1],
        }

    landing.played(
        1,
        make_title("A", 1, 3),
        make_title("B", 3, 3),
        make_title("A", 1, 12),
        make_title("C", 6, 6),
    )
    landing.played(2, make_title("A", 3, 4), make_title("Backwards", 9, 8))
    actual = rows(reports.console_monthly_activity(spark, landing.deliver()))
    assert [(month.month, *counts) for month, _, *counts in actual] == [
        (1, 1, 1, 1, 0),
        (2, 1, 1, 0, 0),
        (3, 3, 2, 2, 2),
        (4, 1, 1, 0, 1),
        (6, 1, 1, 1, 1),
    ]


def test_subtotals_count_multi_genre_game_once(spark, landing):
    landing.game(7, genres=["A", "B", "A"])
    landing.link(1, 7, "/app/10")
    landing.link(2, 7, "/app/11")
    landing.owned(1, (10, "A", 60), (11, "A", None))
    assert rows(reports.genre_year_playtime(spark, landing.deliver())) == [
        (genre, year, 2, 1, 1, 1.0)
        for genre in ("(all)", "A", "B")
        for year in ("(all)", "(none)")
    ]


def test_only_purchases_after_wishlisting_count_as_conversions(spark, landing):
    for account, purchased_at in enumerate(["01-09", "01-10", "01-11 12:00", None]):
        landing.wishlist(account, 3, {10: "A"}, fetched="01-10")
        if purchased_at:
            landing.owned(account, (10, "A"), fetched=purchased_at)
    assert rows(reports.wishlist_conversion(spark, landing.deliver())) == [
        (10, 2, 1, 0.5, 1.5)
    ]
