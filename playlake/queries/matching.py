"""Queries that match store apps and console titles to catalog games."""

from pyspark.sql import DataFrame, SparkSession

from playlake.lake import Lake
from playlake.operators import app_matching, crosswalk, legacy, pc_store, title_matching
from playlake.operators.app_matching import with_app_game
from playlake.operators.fuzzy_titles import fuzzy_match_titles
from playlake.operators.title_matching import with_title_game
from playlake.plans.match_report import MATCH_VERDICTS, report_match_accuracy
from playlake.plans.refresh import MAPPING_SOURCES
from playlake.skew import skew_join
from playlake.sources import schemas
from playlake.sources.scratch import materialize_all, create_scratch_folder


def owned_game_progress(spark: SparkSession, landing: str) -> DataFrame:
    """Return each owned app with its catalog game and the owner's achievement progress."""
    lake = Lake(spark, landing, schemas.OWNED_TITLES, schemas.CATALOG_INDEX)
    catalog_names = lake.catalog_games.selectExpr("igdb_id", "name AS catalog_name")
    games = skew_join(lake.app_matches, catalog_names, "igdb_id")
    progress = pc_store.enrich_achievements(lake.owned_games, lake.achievement_totals)
    return skew_join(progress, games, "steam_appid").select(
        "account_id",
        "steam_appid",
        "title",
        "igdb_id",
        "catalog_name",
        "completed_achievements",
        "total_achievements",
        "achievement_progress",
    )


def app_resolution(spark: SparkSession, landing: str) -> DataFrame:
    """Resolve each owned or wishlisted app to a catalog game using its store links."""
    lake = Lake(spark, landing, schemas.OWNED_APPS, schemas.CATALOG_INDEX)
    return lake.resolved_apps.drop("title")


def link_match_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Audit each link-based match against the linked game's category and name."""
    lake = Lake(spark, landing, schemas.OWNED_TITLES, schemas.CATALOG_INDEX)
    return app_matching.audit_link_matches(lake.resolved_apps, lake.catalog_games)


def match_accuracy(spark: SparkSession, landing: str) -> DataFrame:
    """Check each app and console title match against the game that players entered manually."""
    return report_match_accuracy(spark, landing, create_scratch_folder(spark)).read(
        MATCH_VERDICTS
    )


def title_scores(spark: SparkSession, landing: str) -> DataFrame:
    """Score the similarity of each console title to every game in its search results."""
    return Lake(spark, landing, schemas.PLAYED_NAMES).title_scores


def title_resolution(spark: SparkSession, landing: str) -> DataFrame:
    """Resolve each console title to the most similar game in its search results."""
    lake = Lake(spark, landing, schemas.PLAYED_NAMES)
    return title_matching.with_title_match(lake.console_titles, lake.title_matches)


def title_id_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Find console title IDs whose name variants resolve to different games."""
    lake = Lake(spark, landing, schemas.PLAYED_NAMES)
    return crosswalk.report_title_conflicts(
        with_title_game(lake.played_titles, lake.title_matches)
    )


def catalog_title_search(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top 500 games per console title from a token search of the crawled catalog."""
    lake = Lake(spark, landing, schemas.PLAYED_NAMES, schemas.CATALOG_INDEX)
    search_results = title_matching.search_catalog(
        lake.console_titles, lake.catalog_games
    )
    return search_results.select("title", "search_rank", "igdb_id", "shared_tokens")


def approx_title_match(spark: SparkSession, landing: str) -> DataFrame:
    """Fuzzy-match each console title to the closest name in the full catalog (minimum score 85)."""
    lake = Lake(spark, landing, schemas.PLAYED_NAMES, schemas.CATALOG_INDEX)
    return fuzzy_match_titles(lake.console_titles, lake.catalog_games)


def unlinked_app_title_match(spark: SparkSession, landing: str) -> DataFrame:
    """Suggest a title-based match for each app that store links do not resolve."""
    lake = Lake(spark, landing, schemas.OWNED_TITLES, schemas.CATALOG_INDEX)
    unresolved_apps = lake.resolved_apps.filter("igdb_id IS NULL").select(
        "steam_appid", "title"
    )
    matched = title_matching.match_by_title(unresolved_apps, lake.catalog_games)
    return matched.selectExpr("steam_appid", "* EXCEPT (steam_appid)")


def unmatched_titles(spark: SparkSession, landing: str) -> DataFrame:
    """List loaded apps and console titles that have no match, with affected account counts."""
    lake = Lake(spark, landing, *MAPPING_SOURCES)
    return crosswalk.report_unmatched(
        with_app_game(lake.store_rows, lake.app_matches),
        with_title_game(lake.console_rows, lake.title_matches),
    )


def legacy_app_resolution(spark: SparkSession, landing: str) -> DataFrame:
    """Resolve apps by legacy URL substring matching and flag differences from current matches."""
    lake = Lake(spark, landing, schemas.OWNED_APPS, schemas.CATALOG_INDEX)
    apps = lake.store_titles.select("steam_appid").distinct()
    resolved = app_matching.resolve_apps(apps, _match_legacy_links(lake))
    return legacy.compare_matches(resolved, lake.app_matches)


def legacy_played_titles(spark: SparkSession, landing: str) -> DataFrame:
    """Reproduce legacy console playtime: one page of titles, with seconds multiplied by 10."""
    return legacy.legacy_playtimes(
        Lake(spark, landing, schemas.PLAYED_MINUTES).console_lists
    )


def legacy_id_mapping(spark: SparkSession, landing: str) -> DataFrame:
    """Reproduce the crosswalk stored in legacy databases and flag its incorrect pairs."""
    lake = Lake(spark, landing, *MAPPING_SOURCES)
    apps = with_app_game(lake.store_rows, _match_legacy_links(lake))
    titles = with_title_game(lake.console_rows, lake.title_matches)
    resolved = materialize_all(
        apps.select("account_id", "igdb_id", "steam_appid"),
        titles.select("account_id", "igdb_id", "ps_np_title_id", "position"),
    )
    return legacy.legacy_crosswalk(*resolved)


def _match_legacy_links(lake: Lake) -> DataFrame:
    links = legacy.match_links_by_substring(lake.store_links)
    return app_matching.best_link_match(links, lake.catalog_games, lake.as_of)
