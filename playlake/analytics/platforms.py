"""Reports on platform usage, activity over time and playtime."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    trunc,
)

from playlake.functions.times import day_of_epoch
from playlake.skew import skew_join

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compare_platforms(
    owned: DataFrame, played: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count each game's PC-only, console-only and cross-platform accounts, and hours per platform.

    `owned` and `played` must have an `igdb_id` column and one row per library entry.
    """
    entry_cols = ["igdb_id", "account_id", "playtime"]
    game_stats = (
        owned.selectExpr(*entry_cols, "true AS on_pc")
        .union(played.selectExpr(*entry_cols, "false"))
        .filter("igdb_id IS NOT NULL")
        .groupBy("igdb_id", "account_id")
        .agg(
            expr("any(on_pc) AS pc"),
            expr("any(NOT on_pc) AS console"),
            expr("sum(IF(on_pc, playtime, 0)) AS pc_minutes"),
            expr("sum(IF(on_pc, 0, playtime)) AS console_minutes"),
        )
        .groupBy("igdb_id")
        .agg(
            expr("count_if(NOT console) AS pc_only"),
            expr("count_if(NOT pc) AS console_only"),
            expr("count_if(pc AND console) AS both_platforms"),
            expr("coalesce(sum(pc_minutes), 0) / 60 AS pc_hours"),
            expr("coalesce(sum(console_minutes), 0) / 60 AS console_hours"),
        )
    )
    return catalog.select("igdb_id", "name").join(game_stats, "igdb_id", "right")


def genre_year_totals(owned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate PC library entries, accounts, games and hours by genre and release year.

    A cube over exploded genres would count a game once per genre in the subtotals, so an '(all)'
    subtotal value is added to each game's genres and year instead. Entries and hours are aggregated
    per game before exploding; only the distinct account count needs row-level data.
    """
    year = F.year(day_of_epoch(col("first_release_date"))).cast("string")
    games = catalog.select(
        "igdb_id",
        expr(
            "array_union(coalesce(genres, array('(none)')), array('(all)')) AS genres"
        ),
        array(coalesce(year, lit("(none)")), lit("(all)")).alias("years"),
    )
    group_keys = ["genre", "release_year"]

    def group_by_genre_year(df: DataFrame) -> GroupedData:
        return (
            skew_join(df, games, "igdb_id", how="inner")
            .selectExpr("*", "explode(genres) AS genre")
            .selectExpr("*", "explode(years) AS release_year")
            .groupBy(*group_keys)
        )

    game_totals = owned.groupBy("igdb_id").agg(
        expr("count(*) AS holdings"), expr("coalesce(sum(playtime), 0) AS minutes")
    )
    totals = group_by_genre_year(game_totals).agg(
        expr("sum(holdings) AS holdings"),
        expr("count(*) AS games"),
        expr("sum(minutes) / 60 AS hours"),
    )
    accounts = group_by_genre_year(owned).agg(
        expr("count(DISTINCT account_id) AS accounts")
    )
    return totals.join(accounts, group_keys).select(
        *group_keys, "holdings", "accounts", "games", "hours"
    )


def monthly_activity(played: DataFrame) -> DataFrame:
    """Count active, started and last-played titles and active accounts per UTC month and console.

    A title can be active for years, so it is not exploded into one row per month. Only its start
    and end are counted, and running totals give the counts for the months in between.
    """
    start, end = (
        trunc(day_of_epoch(col(c)), "month") for c in ("first_played", "last_played")
    )
    count_exprs = [expr("sum(started) AS started"), expr("sum(ended) AS ended")]
    account_window = "OVER (PARTITION BY account_id, console ORDER BY month)"
    console_window = "OVER (PARTITION BY console ORDER BY month)"
    monthly_changes = (
        played.filter("first_played <= last_played")
        .withColumns({"first": start, "last": end})
        .selectExpr("*", "stack(2, first, 1, 0, last, 0, 1) AS (month, started, ended)")
        .groupBy("account_id", "console", "month")
        .agg(*count_exprs)
        .selectExpr("*", f"sum(started - ended) {account_window} AS ongoing")
        .groupBy("console", "month")
        .agg(
            *count_exprs,
            expr("count_if(ongoing = started - ended) AS arrived"),
            expr("count_if(ongoing = 0) AS departed"),
        )
        .selectExpr(
            "*",
            f"sum(started - ended) {console_window} AS ongoing",
            f"sum(arrived - departed) {console_window} AS staying",
            f"coalesce(int(months_between(lead(month) {console_window}, month)), 1) AS until_next",
        )
    )
    return (
        monthly_changes.selectExpr("*", "explode(sequence(0, until_next - 1)) AS later")
        .filter("later = 0 OR ongoing > 0")
        .selectExpr(
            "add_months(month, later) AS month_start",
            "console",
            "ongoing + IF(later = 0, ended, 0) AS titles_in_play",
            "staying + IF(later = 0, departed, 0) AS accounts",
            "IF(later = 0, started, 0) AS started",
            "IF(later = 0, ended, 0) AS ended",
        )
    )


def estimate_playtime_quantiles(played: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 playtime in minutes per genre, for each console and for 'all'."""
    quantiles = percentile_approx("playtime", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        played.filter("playtime IS NOT NULL")
        .selectExpr("console", "playtime", "explode(array_distinct(genres)) AS genre")
        .selectExpr("genre", "playtime", "explode(array(console, 'all')) AS console")
        .groupBy("genre", "console")
        .agg(expr("count(*) AS title_count"), quantiles.alias("q"))
        .selectExpr(
            "genre",
            "console",
            "title_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
