"""Parse catalog games and their links to the PC store."""

from pyspark.sql import Column, DataFrame

from playlake.functions.labels import concat_labels, normalize_labels

# Catalog link category for PC store URLs.
STORE_LINK_CATEGORY = 13

# Catalog game categories for mods, episodes and seasons.
SIDE_CONTENT_CATEGORIES = (5, 6, 7)

_GAME_COLUMNS = {
    "id": "igdb_id",
    "aggregated_rating": "critics_rating",
    "aggregated_rating_count": "critics_rating_count",
}
_LIST_COLUMNS = ("platforms", "genres", "themes", "keywords")


def scan_catalog_games(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one typed row per crawled game record, passing through `extra_columns`."""
    games = responses.selectExpr("content.*", *extra_columns).withColumnsRenamed(
        _GAME_COLUMNS
    )
    return flatten_catalog_names(games)


def flatten_catalog_names(games: DataFrame) -> DataFrame:
    """Convert arrays of structs to arrays of their non-null names, or null if there are none."""
    return games.selectExpr(
        *(
            (
                f"nullif(array_compact({name}.name), array()) AS {name}"
                if name in _LIST_COLUMNS
                else name
            )
            for name in games.columns
        )
    )


def scan_catalog_links(responses: DataFrame) -> DataFrame:
    """Filter crawled link records to store links and extract each URL's app id, if present."""
    links = responses.select("content.*").filter(
        f"category = {STORE_LINK_CATEGORY} AND game IS NOT NULL AND url IS NOT NULL"
    )
    return links.selectExpr(
        "*", "regexp_extract(url, '/app/([0-9]+)') AS digits"
    ).selectExpr(
        "id AS link_id",
        "game AS igdb_id",
        "url",
        "IF(length(digits) <= 18, try_cast(digits AS bigint), NULL) AS steam_appid",
    )


def catalog_label_set() -> Column:
    """Combine a catalog game's genres, themes and keywords into one set of normalized labels."""
    return normalize_labels(concat_labels("genres", "themes", "keywords"))
