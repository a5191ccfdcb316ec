"""Queries that parse raw responses into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from playlake.lake import Lake
from playlake.queries.flat import flatten_array_columns
from playlake.skew import union_all
from playlake.sources import schemas


def owned_games(spark: SparkSession, landing: str) -> DataFrame:
    """Return the apps in each account's latest valid library, with playtime in minutes."""
    return Lake(spark, landing).owned_games


def wishlist_entries(spark: SparkSession, landing: str) -> DataFrame:
    """Return each account's wishlisted apps, up to the first empty or missing page."""
    return Lake(spark, landing).wishlist_entries


def store_titles(spark: SparkSession, landing: str) -> DataFrame:
    """Return each account's owned and wishlisted apps. An app in both lists appears twice."""
    titles = Lake(spark, landing, schemas.OWNED_TITLES).store_titles
    return titles.select("account_id", "steam_appid", "title", "owned")


def played_titles(spark: SparkSession, landing: str) -> DataFrame:
    """Return each account's latest valid console game list, with parsed durations and timestamps."""
    return flatten_array_columns(Lake(spark, landing).played_titles)


def catalog_games(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest crawled record for each catalog game."""
    return flatten_array_columns(Lake(spark, landing).catalog_games)


def store_links(spark: SparkSession, landing: str) -> DataFrame:
    """Return the catalog's current PC store links and the app each one references."""
    return Lake(spark, landing).store_links


def achievement_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Return completed and total achievement counts and percent progress per account and app."""
    return Lake(spark, landing).achievement_totals


def trophy_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Return earned and defined trophy counts and weighted progress per account and title."""
    return Lake(spark, landing).trophy_totals


def store_review_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Return recent and overall review percentages and counts from each app's latest store page."""
    return Lake(spark, landing).store_pages.drop("short_description", "tags")


def store_page_details(spark: SparkSession, landing: str) -> DataFrame:
    """Return the short description and tags from each app's latest store page."""
    pages = Lake(spark, landing).store_pages
    return flatten_array_columns(
        pages.selectExpr(
            "steam_appid", "short_description", "tags", "size(tags) AS tag_count"
        )
    )


def load_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Return accounts whose records violate a stored table's not-null or unique constraints."""
    lake = Lake(spark, landing, schemas.OWNED_TITLES, schemas.PLAYED_NAMES)
    return union_all(
        [lake.library_violations, lake.wishlist_violations, lake.console_violations]
    )


def current_ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Return the current rating per account and game after applying updates and deletes."""
    return Lake(spark, landing).current_ratings
