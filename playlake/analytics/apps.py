"""Reports on PC store apps and their tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, floor, hll_sketch_agg, trunc

from playlake.functions.times import SECONDS_PER_DAY, utc_day
from playlake.operators.ordering import running_sum, with_index
from playlake.operators.pc_store import (
    explode_libraries,
    scan_owned_games,
    explode_wishlists,
)
from playlake.skew import skew_join, get_latest_per_key, union_all
from playlake.sources.scratch import materialize

# HLL sketches use 2^14 registers, giving a standard error below one percent.
SKETCH_PRECISION = 14

# Width of the playtime buckets, which bounds how many of an app's values are sorted together.
_MINUTES_PER_BUCKET = 4096


def rank_apps(owned: DataFrame, wishlist: DataFrame) -> DataFrame:
    """Rank apps by owner count, with player and wishlist counts and exact playtime percentiles.

    Percentiles are computed from a histogram, which avoids sorting a popular app's players,
    especially in a single task.
    """
    combined = union_all(
        [
            owned.selectExpr("steam_appid", "IF(playtime > 0, playtime, 0) AS minutes"),
            wishlist.select("steam_appid"),
        ]
    )
    histogram = materialize(
        combined.groupBy("steam_appid", "minutes").agg(expr("count(*) AS n"))
    )
    apps = histogram.groupBy("steam_appid").agg(
        expr("sum(IF(minutes IS NULL, 0, n)) AS owners"),
        expr("sum(IF(minutes > 0, n, 0)) AS players"),
        expr("sum(IF(minutes IS NULL, n, 0)) AS wishers"),
        expr("coalesce(sum(minutes * n), 0) AS total_minutes"),
    )
    apps = with_index(apps, [desc("owners"), "steam_appid"], "place")
    bucket = floor(col("minutes") / _MINUTES_PER_BUCKET)
    played = histogram.filter("minutes > 0")
    cumulative = running_sum(played, ["steam_appid"], "minutes", bucket, "n", "below")
    percentiles = (
        skew_join(
            cumulative,
            apps.select("steam_appid", "players"),
            "steam_appid",
            how="inner",
        )
        .groupBy("steam_appid")
        .agg(
            expr(
                "min(IF(2 * (below + n) >= players, minutes, NULL)) AS median_minutes"
            ),
            expr(
                "min(IF(10 * (below + n) >= 9 * players, minutes, NULL)) AS p90_minutes"
            ),
        )
    )
    ranks = apps.groupBy("owners").agg(expr("min(place) + 1 AS owner_rank"))
    app_stats = apps.drop("place").join(percentiles, "steam_appid", "left")
    return skew_join(app_stats, ranks, "owners").select(
        *app_stats.columns, "owner_rank"
    )


def wishlist_conversions(wishlists: DataFrame, libraries: DataFrame) -> DataFrame:
    """Compute wishlist-to-ownership conversion counts, rate and mean time to convert per app.

    Both inputs must contain the full history of valid responses.
    """
    observations = union_all(
        [
            explode_wishlists(
                wishlists.withColumnRenamed("fetched_at", "wished_at"), "wished_at"
            ),
            explode_libraries(
                libraries.withColumnRenamed("fetched_at", "owned_at"), "owned_at"
            ),
        ]
    )
    delay_sql = (
        "(unix_micros(min(owned_at)) - unix_micros(min(wished_at))) / 1e6 AS seconds"
    )
    return (
        observations.groupBy("account_id", "steam_appid")
        .agg(expr("count(wished_at) > 0 AS wished"), expr(delay_sql))
        .filter("wished AND (seconds IS NULL OR seconds > 0)")
        .groupBy("steam_appid")
        .agg(
            expr("count(*) AS wishers"),
            expr("count(seconds) AS converted"),
            expr("count(seconds) / count(*) AS conversion_rate"),
            expr(f"avg(seconds) / {SECONDS_PER_DAY} AS mean_days"),
        )
    )


def weekly_playtime_deltas(libraries: DataFrame) -> DataFrame:
    """Compute minutes played per app and UTC week from cumulative playtime in successive snapshots.

    Deltas are computed within each week, then between one week's last snapshot and the next week's
    first. This partitions a frequently polled account by app and week to limit skew.
    """
    snapshots = get_latest_per_key(
        libraries, ["account_id", "fetched_at"], ["response_id"]
    )
    with_week = snapshots.withColumn("week_start", trunc(utc_day("fetched_at"), "week"))
    intra_week_window = (
        "OVER (PARTITION BY account_id, steam_appid, week_start ORDER BY fetched_at)"
    )
    cross_week_window = (
        "OVER (PARTITION BY account_id, steam_appid ORDER BY week_start)"
    )
    weekly_deltas = (
        scan_owned_games(
            with_week, "fetched_at", "week_start", "playtime_forever AS minutes"
        )
        .filter("minutes IS NOT NULL")
        .selectExpr("*", f"minutes - lag(minutes) {intra_week_window} AS step")
        .groupBy("account_id", "steam_appid", "week_start")
        .agg(
            expr("min_by(minutes, fetched_at) AS opening"),
            expr("max_by(minutes, fetched_at) AS closing"),
            expr("sum(greatest(step, 0)) AS gained"),
            expr("count_if(step < 0) AS resets"),
        )
        .selectExpr("*", f"opening - lag(closing) {cross_week_window} AS step")
        .selectExpr(
            "week_start",
            "steam_appid",
            "gained + greatest(step, 0) AS gained",
            "resets + IF(step < 0, 1, 0) AS resets",
        )
    )
    return (
        weekly_deltas.filter("gained > 0 OR resets > 0")
        .groupBy("week_start", "steam_appid")
        .agg(
            expr("sum(gained) AS minutes_gained"),
            expr("count_if(gained > 0) AS players"),
            expr("sum(resets) AS resets"),
        )
    )


def estimate_tag_reach(store_titles: DataFrame, app_tags: DataFrame) -> DataFrame:
    """Estimate the distinct accounts per tag that own an app, wishlist one, or do either.

    HLL sketches of accounts are built once per app, then merged per tag.
    """
    sketches = store_titles.groupBy("steam_appid").agg(
        hll_sketch_agg(expr("IF(owned, account_id, NULL)"), SKETCH_PRECISION).alias(
            "owners"
        ),
        hll_sketch_agg(expr("IF(owned, NULL, account_id)"), SKETCH_PRECISION).alias(
            "wishers"
        ),
    )
    return (
        sketches.join(app_tags, "steam_appid")
        .selectExpr("owners", "wishers", "explode(tags) AS tag")
        .groupBy("tag")
        .agg(
            expr("count(*) AS app_count"),
            expr("hll_union_agg(owners) AS owning"),
            expr("hll_union_agg(wishers) AS wishing"),
        )
        .selectExpr(
            "tag",
            "app_count",
            "hll_sketch_estimate(owning) AS owners",
            "hll_sketch_estimate(wishing) AS wishers",
            "hll_sketch_estimate(hll_union(owning, wishing)) AS reach",
        )
    )
