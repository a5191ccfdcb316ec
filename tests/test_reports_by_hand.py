"""Report tests on a three-account dataset with manually calculated expected rows."""

import pytest

from playlake.queries import ingest, matching, reports
from tests.support import LandingBuilder, rows, make_store_page, make_trophy_set


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the shared landing data and return its path.

    Apps 10 and 11 map to game 7. App 20 is a mod, 30 links to a game missing from the catalog,
    40 has a name mismatch and 50 has no catalog link.
    """
    landing = LandingBuilder(tmp_path_factory.mktemp("landing"))
    landing.game(7, "Forge")
    landing.game(8, "Tool", category=5)
    landing.game(6, "Other")
    for app, game in {10: 7, 11: 7, 20: 8, 30: 9, 40: 6}.items():
        landing.link(app, game, f"/app/{app}")
    landing.owned(1, (60, "Sold", 1), fetched="01-01")
    landing.owned(
        1, (10, "Forge", 90), (11, "Forge HD", 30), (20, "Tool", 0), (50, "Loose", 120)
    )
    landing.owned(2, (10, "forge", None), (30, None, 60), copies=2)
    landing.wishlist(1, 0, {10: "Forge", 40: "Quiz", 50: "Loose"})
    landing.wishlist(2, 0, {11: "Forge HD", 50: "Loose"})
    landing.page(10, make_store_page(tags=["Solo", "SOLO", "e", "d", "c", "b"]))
    landing.page(11, make_store_page(tags=["solo", "a"]))
    landing.page(20, make_store_page(tags=["Unplayed"]))

    landing.achievements(1, 10, ("a", 1, 50), ("b", 0, 9), ("c", 0, 0))
    landing.achievements(2, 10, ("a", 1, 0), ("b", 1, 70), ("b", 1, 60), ("A", 1, 0))
    landing.achievements(3, 10, ("a", 0, 0), ("b", 0, 0), ("d", 1, 80))
    landing.achievements(1, 11, ("a", 1, 5))
    landing.achievements(1, 20, status=400)
    landing.achievements(2, 30)
    landing.achievements(3, 11, ("a", 1, 1), success=False)

    landing.played(
        1, ("A", "Forge™", "PT1H"), ("A", "Other", "PT3H"), ("B", "Unknown", "soon")
    )
    landing.played(3, ("A", "Forge", "PT30M"), (None, "Other", "PT9H"))
    landing.search("Forge", (6, "Other"), (7, "Forge"))
    landing.search("Other", (6, "Other"))
    landing.trophies(1, "A", make_trophy_set("S", 20, (3, 1, 0, 0)))
    landing.trophies(1, "Z", make_trophy_set("Z", 20, (9, 0, 0, 0)))
    return landing.deliver()


def test_owned_game_progress(spark, folder):
    assert rows(matching.owned_game_progress(spark, folder)) == [
        (1, 10, "Forge", 7, "Forge", 1, 3, 33.3),
        (1, 11, "Forge HD", 7, "Forge", 1, 1, 100.0),
        (1, 20, "Tool", 8, "Tool", None, None, None),
        (1, 50, "Loose", None, None, None, None, None),
        (2, 10, "forge", 7, "Forge", 4, 4, 100.0),
        (2, 30, None, 9, None, 0, 0, None),
    ]


def test_link_match_audit(spark, folder):
    assert rows(matching.link_match_audit(spark, folder)) == [
        (10, 7, "Forge", "Forge", 100, "ok"),
        (11, 7, "Forge HD", "Forge", 77, "ok"),
        (20, 8, "Tool", "Tool", 100, "side_content"),
        (30, 9, None, None, 0, "not_in_catalog"),
        (40, 6, "Quiz", "Other", 0, "name_mismatch"),
    ]


def test_title_id_conflicts(spark, folder):
    assert rows(matching.title_id_conflicts(spark, folder)) == [
        ("A", 6, "Other", 1, False),
        ("A", 7, "Forge", 2, True),
    ]


def test_store_titles(spark, folder):
    titles_df = ingest.store_titles(spark, folder)
    assert rows(titles_df, "account_id", "owned", "steam_appid", "title") == [
        *((1, False, 10, "Forge"), (1, False, 40, "Quiz"), (1, False, 50, "Loose")),
        *((1, True, 10, "Forge"), (1, True, 11, "Forge HD")),
        *((1, True, 20, "Tool"), (1, True, 50, "Loose")),
        *((2, False, 11, "Forge HD"), (2, False, 50, "Loose")),
        *((2, True, 10, "forge"), (2, True, 30, None)),
    ]


def test_account_summary(spark, folder):
    assert rows(reports.account_summary(spark, folder)) == [
        (1, 4, 1, 4.0, 3, 2, 3.0, 4, 1, pytest.approx(66.65)),
        (2, 2, 0, 1.0, 2, 0, 0.0, 0, 1, 100.0),
        (3, 0, 0, 0.0, 0, 1, 0.5, 0, 0, None),
    ]


def test_wishlist_already_held(spark, folder):
    assert rows(reports.wishlist_already_held(spark, folder)) == [
        (1, 10, 7, True, True, True),
        (1, 40, 6, False, False, True),
        (1, 50, None, True, False, False),
        (2, 11, 7, False, True, False),
    ]


def test_tag_taste_profile(spark, folder):
    columns = ("account_id", "rank", "tag", "minutes", "app_count", "share")
    assert rows(reports.tag_taste_profile(spark, folder), *columns) == [
        (1, 1, "solo", 120.0, 2, 0.5),
        *((1, rank, tag, 90.0, 1, 0.375) for rank, tag in enumerate("bcde", start=2)),
    ]


def test_completion_standing(spark, folder):
    assert rows(reports.completion_standing(spark, folder)) == [
        (1, 10, 33.3, 3, 2, 0.0),
        (1, 11, 100.0, 1, 1, 0.0),
        (2, 10, 100.0, 3, 1, 2 / 3),
        (3, 10, 33.3, 3, 2, 0.0),
    ]


def test_achievement_rarity(spark, folder):
    assert rows(reports.achievement_rarity(spark, folder)) == [
        (10, "A", 1, 1, 1.0, None),
        (10, "a", 3, 2, 2 / 3, 50),
        (10, "b", 3, 1, 1 / 3, 60),
        (10, "c", 1, 0, 0.0, None),
        (10, "d", 1, 1, 1.0, 80),
        (11, "a", 1, 1, 1.0, 5),
    ]


def test_easiest_achievements(spark, folder):
    assert rows(reports.easiest_achievements(spark, folder)) == [
        (1, 1, 10, "b", 3, 1 / 3),
        (3, 1, 10, "a", 3, 2 / 3),
        (3, 2, 10, "b", 3, 1 / 3),
    ]


def test_cross_platform_games(spark, folder):
    assert rows(reports.cross_platform_games(spark, folder)) == [
        (7, "Forge", 1, 1, 1, 2.0, 1.5),
        (8, "Tool", 1, 0, 0, 0.0, 0.0),
        (9, None, 1, 0, 0, 1.0, 0.0),
    ]


def test_unlinked_app_title_match(spark, landing):
    for game, name in enumerate(["Star Forge II", "Star Farm", "Star Form", "Moon"]):
        landing.game(game, name)
    landing.link(1, 3, "/app/40")
    landing.owned(
        1, (10, "Star Forge™"), (20, "Star F"), (30, None), (40, "Star"), (50, "Sun")
    )
    landing.wishlist(2, 0, {20: "Zed"})
    assert rows(matching.unlinked_app_title_match(spark, landing.deliver())) == [
        (10, "Star Forge™", 0, "Star Forge II", 83, 3),
        (20, "Star F", 1, "Star Farm", 80, 3),
        (30, None, None, None, None, 0),
        (50, "Sun", None, None, None, 0),
    ]


def test_rating_source_agreement(spark, landing):
    for game, (mean_rating, user_rating, critic_rating) in enumerate(
        [(4, 50, 70), (6, 70, 70), (8, 60, 70)]
    ):
        genres = ["A", "A", "B"] if game else ["A"]
        landing.game(
            game, genres=genres, rating=user_rating, aggregated_rating=critic_rating
        )
        landing.rate(1, game, mean_rating - 1.0)
        landing.rate(2, game, mean_rating + 1.0)
    landing.game(3, genres=["A"], rating=1)
    landing.game(4, genres=["A"])
    landing.game(5, rating=1)
    for game, personal_rating in ((3, None), (4, 5.0), (5, 5.0)):
        landing.rate(1, game, personal_rating)
    assert rows(reports.rating_source_agreement(spark, landing.deliver())) == [
        ("A", "critics", 3, 60.0, 70.0, pytest.approx(50 / 3), None),
        ("A", "users", 3, 60.0, 60.0, pytest.approx(40 / 3), pytest.approx(0.5)),
        ("B", "critics", 2, 70.0, 70.0, 10.0, None),
        ("B", "users", 2, 70.0, 65.0, 15.0, None),
    ]


def test_label_cooccurrence(spark, landing):
    games = (
        [(["A"], ["a", "b"])] * 5
        + [(["A"], ["c"])] * 4
        + [(["d"], [])] * 9
        + [([], [])] * 3
    )
    for game, (genres, keywords) in enumerate(games):
        landing.game(game, genres=genres, keywords=keywords)
    assert rows(reports.label_cooccurrence(spark, landing.deliver())) == [
        ("a", "b", 5, 9, 5, 2.0)
    ]
