"""Slowly changing dimension (SCD Type 2) history of catalog games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from playlake.functions.times import utc_day
from playlake.operators.catalog import scan_catalog_games
from playlake.skew import skew_join, get_latest_per_key
from playlake.sources.routing import FETCH_ORDER

# A change in any of these columns starts a new version.
TRACKED_COLUMNS = ("name", "category", "rating", "total_rating_count")

_TRACKED_STRUCT_EXPR = f"struct({', '.join(TRACKED_COLUMNS)}) AS tracked"
_INTRADAY_WINDOW = "OVER (PARTITION BY igdb_id, day ORDER BY fetched_at)"
_DAILY_WINDOW = "OVER (PARTITION BY igdb_id ORDER BY day)"


def catalog_observations(responses: DataFrame) -> DataFrame:
    """Extract the game's `tracked` values from each crawled response."""
    games = scan_catalog_games(responses, *FETCH_ORDER)
    return games.selectExpr(
        "igdb_id", *FETCH_ORDER, _TRACKED_STRUCT_EXPR, "1L AS responses"
    )


def observations_before(
    versions: DataFrame, later_observations: DataFrame, cutoff: Column
) -> DataFrame:
    """Convert each stored version that starts before `cutoff` into one weighted observation.

    `later_observations` holds the stored observations at or after the cutoff. They are subtracted
    from the version's `responses` count.
    """
    prior_versions = versions.filter(col("valid_from") < cutoff)
    active_versions = prior_versions.filter(
        col("valid_to").isNull() | (col("valid_to") > cutoff)
    )
    later_counts = (
        skew_join(
            later_observations,
            active_versions.select("igdb_id", "version", "valid_to"),
            "igdb_id",
            how="inner",
        )
        .filter("valid_to IS NULL OR fetched_at < valid_to")
        .groupBy("igdb_id", "version")
        .count()
    )
    return prior_versions.join(later_counts, ["igdb_id", "version"], "left").selectExpr(
        *(
            "igdb_id",
            "valid_from AS fetched_at",
            "0L AS response_id",
            _TRACKED_STRUCT_EXPR,
        ),
        "response_count - coalesce(count, 0) AS responses",
    )


def build_catalog_versions(observations: DataFrame) -> DataFrame:
    """Collapse each game's consecutive identical observations into SCD Type 2 versions.

    A version is valid until the next one starts. Observations with the same game and timestamp are
    deduplicated by highest response id. Changes are first counted per day, so the per-game window
    sorts only one summary row per day. This spreads frequently crawled games across many tasks.
    """
    intraday_changes = (
        get_latest_per_key(observations, ["igdb_id", "fetched_at"], ["response_id"])
        .withColumn("day", utc_day("fetched_at"))
        .selectExpr(
            "*", f"(tracked != lag(tracked) {_INTRADAY_WINDOW}) IS TRUE AS changed"
        )
        .selectExpr("*", f"count_if(changed) {_INTRADAY_WINDOW} AS changes")
    )
    daily_offsets = (
        intraday_changes.groupBy("igdb_id", "day")
        .agg(
            expr("min_by(tracked, fetched_at) AS opening"),
            expr("max_by(tracked, fetched_at) AS closing"),
            expr("max(changes) AS changes"),
        )
        .selectExpr(
            "*", f"int(NOT opening <=> lag(closing) {_DAILY_WINDOW}) AS overnight"
        )
        .selectExpr(
            "igdb_id",
            "day",
            f"sum(overnight + changes) {_DAILY_WINDOW} - changes AS first",
        )
    )
    # Emit each observation for its own version, and for the previous one to derive its `valid_to`.
    return (
        intraday_changes.join(daily_offsets, ["igdb_id", "day"])
        .selectExpr("*", "int(first + changes) AS own")
        .selectExpr("*", "explode(sequence(greatest(own - 1, 1), own)) AS version")
        .groupBy("igdb_id", "version")
        .agg(
            expr("min_by(tracked, fetched_at) AS tracked"),
            expr("min(fetched_at) AS valid_from"),
            expr("min(IF(version < own, fetched_at, NULL)) AS valid_to"),
            expr("sum(IF(version = own, responses, 0)) AS response_count"),
        )
        .select(
            "igdb_id",
            "version",
            "tracked.*",
            "valid_from",
            "valid_to",
            "response_count",
        )
    )
