"""Reports on achievements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, hll_sketch_agg

from playlake.analytics.apps import SKETCH_PRECISION
from playlake.functions.lists import dedupe_by_field_sql
from playlake.functions.times import day_of_epoch
from playlake.operators.pc_store import explode_achievements
from playlake.skew import skew_join, spread, top_n_per_key

ACTIVITY_WINDOWS = (1, 7, 30)

_ACHIEVEMENT_KEY = ("steam_appid", "apiname")


def rank_completion(totals: DataFrame) -> DataFrame:
    """Rank the players of each app by achievement progress.

    Progress has one decimal place, so an app has at most about a thousand distinct values however
    many players it has. Ranks are computed from the counts per value and joined back.
    """
    join_keys = ["steam_appid", "achievement_progress"]
    players = totals.select("account_id", *join_keys).filter(
        "achievement_progress IS NOT NULL"
    )
    app_window = Window.partitionBy("steam_appid").orderBy("achievement_progress")
    full_window = app_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        players.groupBy(*join_keys)
        .agg(expr("count(*) AS level"))
        .withColumns(
            {
                "players": F.sum("level").over(full_window),
                "up_to": F.sum("level").over(app_window),
            }
        )
        .selectExpr(
            *join_keys,
            "players",
            "players - up_to + 1 AS standing",
            "(up_to - level) / players AS share_behind",
        )
    )
    return skew_join(players, ranks, *join_keys, how="inner").select(
        "account_id", *ranks.columns
    )


def player_achievements(responses: DataFrame) -> DataFrame:
    """Return the unlock status and time per account and achievement from the current responses.

    There is one current response per account and app, so names are deduplicated within its array,
    avoiding a high-cardinality aggregation. Responses are repartitioned before being exploded.
    """
    unlock_order = (
        "NOT item.achieved <=> 1",
        "(item.unlocktime > 0) IS NOT TRUE",
        "item.unlocktime",
    )
    deduped = expr(
        dedupe_by_field_sql("content.achievements", "apiname", *unlock_order)
    )
    responses = spread(responses, "account_id", "steam_appid").withColumn(
        "content", col("content").withField("achievements", deduped)
    )
    return explode_achievements(responses).selectExpr(
        "account_id",
        *_ACHIEVEMENT_KEY,
        "achieved <=> 1 AS achieved",
        "IF(achieved = 1, unlocktime, NULL) AS unlocktime",
    )


def achievement_unlock_rates(achievements: DataFrame) -> DataFrame:
    """Compute the share of players who unlocked each achievement, from `player_achievements`."""
    return achievements.groupBy(*_ACHIEVEMENT_KEY).agg(
        expr("count(*) AS players"),
        expr("count_if(achieved) AS achievers"),
        expr("count_if(achieved) / count(*) AS unlock_share"),
        expr("min(unlocktime) AS first_unlock"),
    )


def easiest_locked_achievements(achievements: DataFrame, limit: int = 10) -> DataFrame:
    """Return each account's locked achievements with the highest unlock rates.

    A player's locked achievements are intersected with the app's ranking as arrays. Only the first
    `limit` per app can reach the account's top results, so the rest are never exploded or sorted.
    """
    ranking_sql = "sort_array(collect_list(struct(-unlock_share, apiname, players, unlock_share)))"
    app_rankings = (
        achievement_unlock_rates(achievements)
        .filter("achievers > 0")
        .groupBy("steam_appid")
        .agg(expr(f"{ranking_sql} AS ranking"))
        .selectExpr(
            "steam_appid", "ranking.apiname", "ranking.players", "ranking.unlock_share"
        )
    )
    locked = (
        achievements.filter("NOT achieved")
        .groupBy("account_id", "steam_appid")
        .agg(expr("collect_list(apiname) AS locked"))
    )
    top_names_sql = f"slice(array_intersect(apiname, locked), 1, {limit:d})"
    indices_sql = (
        f"transform({top_names_sql}, name -> array_position(apiname, name) - 1)"
    )
    field_exprs = (
        f"{name}[place] AS {name}" for name in ("apiname", "players", "unlock_share")
    )
    candidates_sql = (
        f"inline(transform({indices_sql}, place -> struct({', '.join(field_exprs)})))"
    )
    candidates = skew_join(locked, app_rankings, "steam_appid", how="inner").selectExpr(
        "account_id", "steam_appid", candidates_sql
    )
    easiest = top_n_per_key(
        candidates, ["account_id"], [desc("unlock_share"), *_ACHIEVEMENT_KEY], limit
    )
    return easiest.select(
        "account_id", "rank", *_ACHIEVEMENT_KEY, "players", "unlock_share"
    )


def estimate_active_players(events: DataFrame) -> DataFrame:
    """Count unlocks per UTC day and estimate accounts with an unlock in the last 1, 7 and 30 days.

    One HLL sketch is built per day. Only the sketches are replicated across the rolling windows.
    """
    daily_stats = events.groupBy(day_of_epoch(col("unlocktime")).alias("day")).agg(
        expr("count(*) AS unlocks"),
        hll_sketch_agg("account_id", SKETCH_PRECISION).alias("accounts"),
    )
    active_counts = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {n}, accounts, NULL))) AS active_{n}d"
        )
        for n in ACTIVITY_WINDOWS
    )
    return (
        daily_stats.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVITY_WINDOWS) - 1})) AS age"
        )
        .groupBy(expr("date_add(day, age) AS activity_day"))
        .agg(expr("sum(IF(age = 0, unlocks, 0)) AS unlocks"), *active_counts)
        .filter("unlocks > 0")
    )
