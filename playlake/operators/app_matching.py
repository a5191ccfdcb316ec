"""Match PC store apps to catalog games using the catalog's store links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlake.functions.titles import title_similarity
from playlake.operators.catalog import SIDE_CONTENT_CATEGORIES
from playlake.skew import skew_join

# Default for a missing release date, in epoch seconds (2024-07-01 UTC). Such games rank below
# earlier releases and above later ones. A fixed value keeps matches deterministic across runs.
DEFAULT_AS_OF = 1719792000

# Matches are flagged when the similarity between game name and app title is below this threshold.
MIN_PLAUSIBLE_SCORE = 50


def build_link_candidates(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each link with the columns used to rank games linked to the same app.

    A game is `eligible` if it is in the catalog and is not a mod, an episode or a season.
    """
    games = catalog.selectExpr(
        "igdb_id",
        f"(category IN {SIDE_CONTENT_CATEGORIES}) IS NOT TRUE AS eligible",
        "total_rating_count",
        "first_release_date",
    )
    app_links = links.filter("steam_appid IS NOT NULL")
    return skew_join(app_links, games, "igdb_id").fillna({"eligible": False})


def best_link_match(
    links: DataFrame, catalog: DataFrame, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per linked app with its matched game, link count and `outcome`.

    An app's only link is accepted without checks ('single'). Otherwise, eligible games are ordered
    by most ratings, earliest release, then lowest id ('ranked'). If none is eligible, the outcome
    is 'no_candidate'.
    """
    rank_key = f"""struct(
        coalesce(total_rating_count, 0), ~coalesce(first_release_date, {as_of:d}L), ~igdb_id)"""
    per_app = (
        build_link_candidates(links, catalog)
        .groupBy("steam_appid")
        .agg(
            expr("count(*) AS link_count"),
            expr("min(igdb_id) AS only_game"),
            expr(f"max_by(igdb_id, IF(eligible, {rank_key}, NULL)) AS best_game"),
        )
    )
    return per_app.selectExpr(
        "steam_appid",
        "IF(link_count = 1, only_game, best_game) AS igdb_id",
        "link_count",
        "IF(link_count = 1, 'single', IF(best_game IS NULL, 'no_candidate', 'ranked')) AS outcome",
    )


def resolve_apps(apps: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join distinct apps to their matches. Apps without links get outcome 'no_link'."""
    return apps.join(matches, "steam_appid", "left").fillna(
        {"link_count": 0, "outcome": "no_link"}
    )


def with_app_game(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the `igdb_id` of each row's app, or null if the app is unresolved."""
    return skew_join(df, matches.select("steam_appid", "igdb_id"), "steam_appid")


def audit_link_matches(resolved_apps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Audit each match by the game's category and its name's similarity to the app's `title`."""
    games = catalog.selectExpr("igdb_id", "name", "category", "true AS known")
    verdict_expr = f"""CASE
        WHEN known IS NULL THEN 'not_in_catalog'
        WHEN category IN {SIDE_CONTENT_CATEGORIES} THEN 'side_content'
        WHEN score < {MIN_PLAUSIBLE_SCORE} THEN 'name_mismatch'
        ELSE 'ok' END AS verdict"""
    return (
        skew_join(resolved_apps.filter("igdb_id IS NOT NULL"), games, "igdb_id")
        .withColumn("score", title_similarity("title", "name"))
        .selectExpr("steam_appid", "igdb_id", "title", "name", "score", verdict_expr)
    )
