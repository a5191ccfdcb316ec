"""Parse played titles and trophies from console network responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playlake.functions.lists import dedupe_by_field_sql
from playlake.functions.times import parse_play_duration, parse_play_timestamp
from playlake.skew import skew_join

# Title categories that identify games, as opposed to media apps and other content.
GAME_CATEGORIES = ("ps4_game", "ps5_native_game")

_TITLE_COLUMNS = {
    "titleId": "titleId AS ps_np_title_id",
    "name": "name AS title",
    "category": "category AS console",
    "playDuration": "playDuration AS playtime",
    "firstPlayedDateTime": "firstPlayedDateTime AS first_played",
    "lastPlayedDateTime": "lastPlayedDateTime AS last_played",
    "concept": "concept.genres",
}
_PARSERS = {
    "playtime": parse_play_duration,
    "first_played": parse_play_timestamp,
    "last_played": parse_play_timestamp,
}


def filter_console_titles(responses: DataFrame) -> DataFrame:
    """Remove non-game titles from each response's `content` array."""
    games_expr = f"filter(content, title -> title.category IN {GAME_CATEGORIES})"
    return responses.withColumn("content", expr(games_expr))


def deduplicate_console_titles(responses: DataFrame) -> DataFrame:
    """Keep the first game per non-null title id in each response. Output order is not guaranteed."""
    dedupe_expr = f"filter({dedupe_by_field_sql('content', 'titleId')}, game -> game.titleId IS NOT NULL)"
    return filter_console_titles(responses).withColumn("content", expr(dedupe_expr))


def scan_played_titles(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode responses into one row per game, with its 1-based `position` and available fields.

    Playtime is in minutes and timestamps are in epoch seconds. `extra_columns` lists response
    columns or raw game fields to pass through.
    """
    games = (
        filter_console_titles(responses)
        .selectExpr("*", "posexplode(content) AS (place, game)")
        .selectExpr("*", "place + 1 AS position", "game.*")
    )
    columns = [
        column for field, column in _TITLE_COLUMNS.items() if field in games.columns
    ]
    titles = games.selectExpr("account_id", "position", *columns, *extra_columns)
    return titles.withColumns(
        {
            name: parse(col(name))
            for name, parse in _PARSERS.items()
            if name in titles.columns
        }
    )


def trophy_totals(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the id, progress and trophy counts of each response's first trophy set.

    A count is null if any of its four grades is missing. All trophy columns are null if the
    response has no trophy set.
    """
    count_exprs = [
        " + ".join(
            f"trophies.{field}.{grade}"
            for grade in ("bronze", "silver", "gold", "platinum")
        )
        for field in ("earnedTrophies", "definedTrophies")
    ]
    return responses.selectExpr("*", "get(content, 0) AS trophies").selectExpr(
        "account_id",
        "ps_np_title_id",
        "trophies.npCommunicationId AS ps_np_comm_id",
        "trophies.progress AS trophy_weighted_progress",
        f"{count_exprs[0]} AS completed_trophies",
        f"{count_exprs[1]} AS total_trophies",
        *extra_columns,
    )


def enrich_trophies(titles: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join played titles to their trophy totals, leaving nulls where there is no match."""
    return skew_join(titles, totals, "account_id", "ps_np_title_id")
