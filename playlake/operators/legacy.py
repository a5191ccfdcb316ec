"""Reproduce the load logic of the legacy single-account databases for reconciliation.

Those databases matched links by substring, loaded only the first page of console titles,
overcounted seconds tenfold and joined unresolved rows to each other. A refresh does none of this.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlake.functions.times import parse_play_duration
from playlake.operators.console import filter_console_titles, scan_played_titles
from playlake.operators.crosswalk import build_crosswalk
from playlake.skew import skew_join, union_all

# Legacy values: the console title page size and the (incorrect) seconds-to-hours divisor.
PAGE_SIZE = 250
SECONDS_PER_HOUR = 360


def match_links_by_substring(links: DataFrame) -> DataFrame:
    """Return one row per link and app id that follows a slash in the URL, ignoring any suffix.

    These ids are the prefixes of the numbers in the URL. Enumerating them turns the substring match
    into an equi-join, so apps are never compared with non-matching links.
    """
    id_prefixes_expr = """array_distinct(flatten(transform(
        regexp_extract_all(url, '/(0|[1-9][0-9]{0,18})'),
        digits -> transform(sequence(1, length(digits)), n -> try_cast(left(digits, n) AS bigint))
    )))"""
    return links.selectExpr(
        "link_id", "igdb_id", f"explode({id_prefixes_expr}) AS steam_appid"
    )


def compare_matches(legacy_matches: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Add a `differs` flag for apps whose legacy match differs from their current match."""
    current_ids = current_matches.selectExpr("steam_appid", "igdb_id AS current_id")
    return legacy_matches.join(current_ids, "steam_appid", "left").selectExpr(
        *legacy_matches.columns, "NOT igdb_id <=> current_id AS differs"
    )


def cap_played_titles(titles: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Keep only the titles on each account's first page."""
    return titles.filter(col("position") <= page_size)


def legacy_playtimes(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return correct and legacy minutes for first-page titles, with the truncated title count."""
    titles_lost_expr = f"greatest(size(content) - {page_size:d}L, 0) AS titles_lost"
    title_responses = filter_console_titles(responses).selectExpr("*", titles_lost_expr)
    titles = scan_played_titles(title_responses, "playDuration", "titles_lost")
    return cap_played_titles(titles, page_size).select(
        "account_id",
        "position",
        "ps_np_title_id",
        "playtime",
        parse_play_duration(col("playDuration"), SECONDS_PER_HOUR).alias(
            "legacy_playtime"
        ),
        "titles_lost",
    )


def legacy_crosswalk(store_rows: DataFrame, console_rows: DataFrame) -> DataFrame:
    """Build the legacy crosswalk, which cross-joins each account's unresolved rows (`false_pair`).

    Only first-page console rows are used, so the fan-out per store row is at most the page size.
    """
    console_rows = cap_played_titles(console_rows)
    is_resolved = "igdb_id IS NOT NULL"
    unresolved_apps = store_rows.filter("igdb_id IS NULL").select(
        "account_id", "steam_appid"
    )
    unresolved_titles = console_rows.filter("igdb_id IS NULL").select(
        "account_id", "ps_np_title_id"
    )
    crosswalk = union_all(
        [
            build_crosswalk(
                store_rows.filter(is_resolved), console_rows.filter(is_resolved)
            ),
            skew_join(unresolved_apps, unresolved_titles, "account_id"),
            skew_join(
                unresolved_titles,
                unresolved_apps.select("account_id").distinct(),
                "account_id",
                how="left_anti",
            ),
        ]
    )
    is_false_pair = (
        "igdb_id IS NULL AND steam_appid IS NOT NULL AND ps_np_title_id IS NOT NULL"
    )
    return crosswalk.selectExpr("*", f"{is_false_pair} AS false_pair")
