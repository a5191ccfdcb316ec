"""Tests for matching apps and titles to catalog games. Names and misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from playlake.operators import legacy, title_matching
from playlake.operators.fuzzy_titles import fuzzy_match_titles
from playlake.queries import matching
from playlake.session import create_local_df
from tests.support import reference_similarity, rows


def make_titles_and_catalog(spark, titles, names):
    return (
        create_local_df(spark, [(title,) for title in titles], "title string"),
        create_local_df(spark, list(enumerate(names)), "igdb_id bigint, name string"),
    )


def test_links_resolve_apps(spark, landing):
    landing.game(1, category=5, total_rating_count=99)
    landing.game(2, total_rating_count=9, first_release_date=200)
    landing.game(3, total_rating_count=9, first_release_date=100)
    landing.game(4, first_release_date=4_000_000_000)
    landing.game(5)
    landing.game(6, category=0)
    links = {
        10: [],
        100: [1],
        20: [1, 2, 3, 4],
        30: [4, 5],
        40: [6, 5],
        50: [1, 77],
        60: [1, 1],
    }
    landing.owned(1, *[(app, "App") for app in links])
    for link, (app, game) in enumerate(
        (app, g) for app, games in links.items() for g in games
    ):
        landing.link(link, game, f"/app/{app}/")
    landing_dir = landing.deliver()
    assert rows(matching.app_resolution(spark, landing_dir)) == [
        (10, None, 0, "no_link"),
        (20, 3, 4, "ranked"),
        (30, 5, 2, "ranked"),
        (40, 5, 2, "ranked"),
        (50, None, 2, "no_candidate"),
        (60, None, 2, "no_candidate"),
        (100, 1, 1, "single"),
    ]
    substring_matches_df = matching.legacy_app_resolution(spark, landing_dir)
    assert rows(substring_matches_df.filter("differs")) == [(10, 1, 1, "single", True)]


def test_digit_prefix_matching_equals_substring_search(spark):
    rng = random.Random(2)
    urls = ["".join(rng.choices("//0112a", k=9)) for _ in range(200)] + ["/" + "1" * 25]
    data = [(link, 1, url) for link, url in enumerate(urls)]
    links_df = create_local_df(
        spark, data, "link_id bigint, igdb_id bigint, url string"
    )
    result_df = legacy.match_links_by_substring(links_df).filter("steam_appid < 3000")
    expected = [
        (link, app) for link, _, url in data for app in range(3000) if f"/{app}" in url
    ]
    assert rows(result_df, "link_id", "steam_appid") == expected


def test_best_search_result_is_selected_without_a_default_min_score(spark, landing):
    landing.played(
        1, ("A", "Star Forge™"), ("B", "STAR FORGE"), ("C", "Nothing"), ("D", "Unasked")
    )
    results = [
        (None, "Star Forge™"),
        (7, "Star Forge II"),
        (9, "Star Forge"),
        (8, "Star Forge"),
    ]
    landing.search("Star Forge", *results)
    landing.search("STAR FORGE", (5, None))
    landing.search("Nothing")
    landing_dir = landing.deliver()
    assert rows(matching.title_resolution(spark, landing_dir)) == [
        ("Nothing", None, None, None, 0),
        ("STAR FORGE", 5, None, 0, 1),
        ("Star Forge™", 9, "Star Forge", 95, 3),
        ("Unasked", None, None, None, 0),
    ]
    strict_df = title_matching.best_title_match(
        matching.title_scores(spark, landing_dir), min_score=50
    )
    assert rows(strict_df, "title", "igdb_id") == [
        ("STAR FORGE", None),
        ("Star Forge™", 9),
    ]


def test_token_search_matches_brute_force_ranking(spark):
    rng = random.Random(3)
    vocabulary = (
        ["of"] * 12 + ["War"] * 8 + ["war", "Été", "2", *(f"w{n}" for n in range(25))]
    )
    names = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 3))) for _ in range(150)]
    titles = {*names[60:], "War™ of", "w1: w2, w3", "unknown", "", "?"}
    names += [None, "", "?"]
    limit, max_frequency = 4, 6

    def tokenize(text):
        return set(re.findall(r"\w+", (text or "").lower()))

    frequency = Counter(token for name in names for token in tokenize(name))
    expected = []
    for title in titles:
        cleaned = title.replace("™", "")
        known_tokens = sorted(
            (frequency[t], t) for t in tokenize(cleaned) if frequency[t]
        )
        terms = {t for n, t in known_tokens if n <= max_frequency} or {
            t for _, t in known_tokens[:1]
        }
        hits = [
            (name != cleaned, -len(terms & tokenize(name)), g)
            for g, name in enumerate(names)
        ]
        top_hits = sorted(hit for hit in hits if hit[1])[:limit]
        expected += [
            (title, rank, g, -shared) for rank, (_, shared, g) in enumerate(top_hits, 1)
        ]

    input_dfs = make_titles_and_catalog(spark, titles, names)
    result_df = title_matching.search_catalog(*input_dfs, limit, max_frequency)
    assert rows(
        result_df, "title", "search_rank", "igdb_id", "shared_tokens"
    ) == sorted(expected)


def test_misspelled_titles_match_the_closest_name(spark):
    rng = random.Random(4)

    def make_word():
        return "".join(rng.choices("ka lo mi ter van gro shi pel".split(), k=3)).title()

    def add_typo(name):
        position = rng.randrange(len(name))
        return name[:position] + rng.choice(["", "x", "xy"]) + name[position + 1 :]

    names = [
        f"{make_word()} {make_word()}{rng.choice(['', ' Deluxe Edition'])}"
        for _ in range(150)
    ]
    exact_titles = {names[0].upper() + "™", "q"}
    typo_titles = {add_typo(add_typo(name)) for name in names[:50]}
    names += ["Q®", "", None]
    input_dfs = make_titles_and_catalog(
        spark, exact_titles | typo_titles | {"", "™", "Nothing Alike"}, names
    )
    matches = {title: match for title, *match in rows(fuzzy_match_titles(*input_dfs))}

    def score(title, name):
        return reference_similarity(
            *(re.sub("[®™]", "", text or "").lower() for text in (title, name))
        )

    assert all(matches[title][1] == 100 for title in exact_titles)
    assert matches[""] == matches["™"] == matches["Nothing Alike"] == [None, None]
    for title, (game, actual_score) in matches.items():
        assert game is None or 85 <= actual_score == score(title, names[game])
    max_scores = {
        title: max(score(title, name) for name in names) for title in typo_titles
    }
    matchable = [title for title in typo_titles if max_scores[title] >= 85]
    assert (
        sum(matches[title][1] == max_scores[title] for title in matchable)
        == len(matchable)
        > 30
    )


@pytest.mark.parametrize("min_score", [60, 85])
def test_fuzzy_matching_has_full_recall_on_short_similar_names(spark, min_score):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab ", k=rng.randint(1, 16))) for _ in range(700)]
    names = ["limbo", *texts[:550]]
    titles = {"limo", *texts[550:]}
    expected = []
    for title in sorted(titles):
        score, neg_id = max(
            (reference_similarity(title, name), -i) for i, name in enumerate(names)
        )
        expected.append(
            (title, -neg_id, score) if score >= min_score else (title, None, None)
        )
    assert ("limo", 0, 89) in expected
    assert (
        rows(
            fuzzy_match_titles(
                *make_titles_and_catalog(spark, titles, names), min_score
            )
        )
        == expected
    )


def test_legacy_played_titles_keep_one_page_and_inflate_seconds_tenfold(spark, landing):
    filler = [(f"T{n}", "Filler", "soon") for n in range(251)]
    landing.played(1, {"category": "unknown"}, ("A", "A", "PT14H5M57S"), *filler)
    actual = rows(matching.legacy_played_titles(spark, landing.deliver()))
    assert len(actual) == 250
    assert actual[:2] == [(1, 1, "A", 846.0, 854.5, 2), (1, 2, "T0", None, None, 2)]


def test_legacy_id_mapping_cross_joins_unresolved_rows_per_account(spark, landing):
    landing.owned(1, (10, "A"), (20, "B"))
    landing.played(1, ("X", "x"), ("Y", "y"), ("Z", None))
    landing.owned(2, (10, "A"))
    landing.played(3, ("X", "x"))
    assert rows(matching.legacy_id_mapping(spark, landing.deliver())) == [
        *[(1, None, app, title, True) for app in (10, 20) for title in "XYZ"],
        (2, None, 10, None, False),
        (3, None, None, "X", False),
    ]
