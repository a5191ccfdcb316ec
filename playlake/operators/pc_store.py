"""Transformations for PC store libraries, wishlists, achievements and their two derived tables.

Functions that take `responses` expect routed responses with the source's typed `content`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.lists import dedupe_by_field_sql
from playlake.functions.numbers import to_tenths
from playlake.skew import skew_join, union_all

_GAME_COLUMNS = {
    "appid": "appid AS steam_appid",
    "name": "name AS title",
    "playtime_forever": "double(playtime_forever) AS playtime",
    "rtime_last_played": "rtime_last_played AS last_played",
}
_PLAY_COLUMNS = {
    "playtime": "double",
    "last_played": "bigint",
    "achievement_progress": "double",
    "completed_achievements": "bigint",
    "total_achievements": "bigint",
}


def explode_libraries(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode libraries into one row per entry, including duplicates and null ids.

    `extra_cols` names response columns or raw game fields to pass through.
    """
    games = responses.selectExpr("*", "inline(content)")
    select_exprs = [
        expr for field, expr in _GAME_COLUMNS.items() if field in games.columns
    ]
    return games.selectExpr("account_id", *select_exprs, *extra_cols)


def library_app_sets(responses: DataFrame) -> DataFrame:
    """Return one row per library with its distinct app ids in `apps`."""
    apps_expr = "array_distinct(array_compact(content.appid)) AS apps"
    return responses.selectExpr("account_id", apps_expr)


def scan_owned_games(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per library response and app, keeping the first of any duplicates."""
    deduplicated = responses.withColumn(
        "content", F.expr(dedupe_by_field_sql("content", "appid"))
    )
    return explode_libraries(deduplicated, *extra_cols).filter(
        "steam_appid IS NOT NULL"
    )


def explode_wishlists(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode wishlist pages into one row per entry, with its position on the page in `place`."""
    entries = responses.selectExpr(
        "account_id", *extra_cols, "posexplode(content) AS (place, entry)"
    )
    app_exprs = ["bigint(entry.key) AS steam_appid", "entry.value.name AS title"]
    return entries.selectExpr("account_id", *app_exprs, "place", *extra_cols)


def find_wishlist_end_pages(pages: DataFrame) -> DataFrame:
    """Find each account's first empty or missing page from 0; `complete` is true if it is empty.

    Uses aggregation instead of iterating over an account's pages. Each page emits its own `filled`
    flag, plus placeholder rows for the next page and page 0. The end page is the lowest emitted
    page that has no entries.
    """
    candidate_pages = pages.selectExpr(
        "account_id",
        """stack(3, bigint(page), size(content) > 0, bigint(page) + 1, NULL, 0L, NULL)
            AS (page, filled)""",
    )
    return (
        candidate_pages.groupBy("account_id", "page")
        .agg(F.expr("max(filled) AS filled"))
        .filter("page >= 0 AND filled IS NOT TRUE")
        .groupBy("account_id")
        .agg(
            F.expr("min(page) AS end_page"),
            F.expr("min_by(filled IS NOT NULL, page) AS complete"),
        )
    )


def scan_wishlist_pages(pages: DataFrame) -> DataFrame:
    """Return each account's current wishlist entries before its end page. Later pages are stale."""
    pages = pages.filter("page >= 0")
    valid_pages = skew_join(
        pages, find_wishlist_end_pages(pages), "account_id", how="inner"
    ).filter("page < end_page")
    return explode_wishlists(valid_pages, "page", "complete")


def deduplicate_wishlist_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by account and app, keeping the first entry on the lowest page."""
    first_entry = F.expr("min(struct(page, place, title, complete)) AS entry")
    return (
        entries.groupBy("account_id", "steam_appid")
        .agg(first_entry)
        .selectExpr(
            "account_id", "steam_appid", "entry.title", "entry.page", "entry.complete"
        )
    )


def union_store_titles(library: DataFrame, wishlist: DataFrame) -> DataFrame:
    """Union library and wishlist rows with an `owned` flag. An app in both appears twice."""
    return union_all(
        [library.selectExpr("*", "true AS owned"), align_wishlist(wishlist)]
    )


def app_titles(store_titles: DataFrame) -> DataFrame:
    """Return one row per app with its lexicographically smallest title across accounts."""
    return store_titles.groupBy("steam_appid").agg(F.expr("min(title) AS title"))


def achievement_progress(responses: DataFrame) -> DataFrame:
    """Compute completed and total achievement counts and percent progress for each response.

    All three are null unless the response is routed as 'keep', reports success and includes a list.
    """
    is_successful = "route = 'keep' AND content.success"
    totals = responses.selectExpr(
        "account_id",
        "steam_appid",
        "route = 'skip' AS skipped",
        f"IF({is_successful}, content.completed, NULL) AS completed_achievements",
        f"IF({is_successful}, content.total, NULL) AS total_achievements",
    )
    percent = F.expr("try_divide(completed_achievements, total_achievements) * 100")
    return totals.withColumn("achievement_progress", to_tenths(percent))


def explode_achievements(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per named achievement; unknown times are null."""
    return (
        responses.filter("route = 'keep' AND content.success")
        .selectExpr(
            "account_id", "steam_appid", "fetched_at", "inline(content.achievements)"
        )
        .filter("apiname IS NOT NULL")
        .withColumn("unlocktime", F.expr("IF(unlocktime > 0, unlocktime, NULL)"))
    )


def unlock_events(responses: DataFrame) -> DataFrame:
    """Return timestamped unlock events, deduplicated across polls."""
    return (
        explode_achievements(responses)
        .filter("achieved = 1 AND unlocktime IS NOT NULL")
        .select("account_id", "steam_appid", "apiname", "unlocktime")
        .distinct()
    )


def enrich_achievements(games: DataFrame, totals: DataFrame) -> DataFrame:
    """Add achievement stats and `skipped` to each owned game; null if it has no response."""
    return games.join(totals, ["account_id", "steam_appid"], "left")


def align_wishlist(entries: DataFrame) -> DataFrame:
    """Align wishlist rows with the library schema, with `owned` false and null play stats."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in _PLAY_COLUMNS.items()
    ]
    return entries.selectExpr(
        "account_id", "steam_appid", "title", "false AS owned", *null_exprs
    )


def enrich_store_pages(games: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each app's reviews, description and tags; null if it has no store page."""
    return skew_join(games, pages, "steam_appid")
