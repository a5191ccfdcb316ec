"""Account-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from playlake.functions.times import utc_day
from playlake.operators.app_matching import with_app_game
from playlake.operators.ordering import forward_fill
from playlake.operators.pc_store import enrich_achievements, scan_owned_games
from playlake.skew import skew_join, get_latest_per_key, top_n_per_key, union_all
from playlake.sources.scratch import materialize, materialize_all


def summarize_accounts(
    owned: DataFrame,
    achievements: DataFrame,
    wishlist: DataFrame,
    played: DataFrame,
    trophies: DataFrame,
) -> DataFrame:
    """Summarize library, backlog, wishlist, hours and completion per account on both platforms."""
    pc_stats = (
        enrich_achievements(owned, achievements)
        .groupBy("account_id")
        .agg(
            expr("count(*) AS owned_count"),
            expr("count_if(playtime = 0) AS unplayed_count"),
            expr("sum(playtime) / 60 AS pc_hours"),
            expr(
                "count_if(total_achievements > 0 AND completed_achievements = total_achievements)"
                " AS perfect_count"
            ),
            expr("avg(achievement_progress) AS mean_progress"),
        )
    )
    wishlist_counts = wishlist.groupBy("account_id").agg(
        expr("count(*) AS wished_count")
    )
    title_keys = ["account_id", "ps_np_title_id"]
    console_stats = (
        played.groupBy(*title_keys)
        .agg(expr("max(IF(ps_np_title_id IS NULL, NULL, playtime)) AS playtime"))
        .join(trophies, title_keys, "left")
        .groupBy("account_id")
        .agg(
            expr("count(ps_np_title_id) AS console_count"),
            expr("sum(playtime) / 60 AS console_hours"),
            expr("sum(completed_trophies) AS trophies_earned"),
        )
    )
    metric_cols = [
        "owned_count",
        "unplayed_count",
        "pc_hours",
        "wished_count",
        "console_count",
        "console_hours",
        "trophies_earned",
        "perfect_count",
    ]
    return (
        union_all([pc_stats, wishlist_counts, console_stats])
        .groupBy("account_id")
        .agg(
            *(
                expr(f"coalesce(max({metric}), 0) AS {metric}")
                for metric in metric_cols
            ),
            expr("max(mean_progress) AS mean_progress"),
        )
    )


def find_owned_wishlist_items(
    wishlist: DataFrame, owned: DataFrame, played: DataFrame
) -> DataFrame:
    """Return wishlist entries whose game is owned as the same or another app, or played on console.

    All three inputs must have an `igdb_id` column.
    """
    game_keys = ["account_id", "igdb_id"]
    ownership = (
        union_all([owned.select(*game_keys, "steam_appid"), played.select(*game_keys)])
        .filter("igdb_id IS NOT NULL")
        .groupBy(*game_keys)
        .agg(
            expr("count(steam_appid) AS apps"),
            expr("any(steam_appid IS NULL) AS console"),
        )
    )
    owned_apps = owned.selectExpr("account_id", "steam_appid", "1 AS this_app")
    wishlist_items = wishlist.join(owned_apps, ["account_id", "steam_appid"], "left")
    flagged_items = skew_join(wishlist_items, ownership, *game_keys).selectExpr(
        "account_id",
        "steam_appid",
        "igdb_id",
        "this_app IS NOT NULL AS owns_app",
        "coalesce(apps, 0) > coalesce(this_app, 0) AS owns_other_app",
        "console IS TRUE AS played_on_console",
    )
    return flagged_items.filter("owns_app OR owns_other_app OR played_on_console")


def top_tags_by_playtime(
    owned: DataFrame, app_tags: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each account's top tags by playtime, with their share of its total playtime.

    An app's full playtime is attributed to each of its tags.
    """
    played = owned.filter("playtime > 0")
    account_totals = played.groupBy("account_id").agg(expr("sum(playtime) AS total"))
    tag_totals = (
        skew_join(played, app_tags, "steam_appid", how="inner")
        .selectExpr("account_id", "playtime", "explode(tags) AS tag")
        .groupBy("account_id", "tag")
        .agg(expr("sum(playtime) AS minutes"), expr("count(*) AS app_count"))
    )
    return (
        top_n_per_key(tag_totals, ["account_id"], [desc("minutes"), "tag"], limit)
        .join(account_totals, "account_id")
        .selectExpr(
            "account_id",
            "rank",
            "tag",
            "minutes",
            "app_count",
            "minutes / total AS share",
        )
    )


def join_playtime_as_of_rating(
    ratings: DataFrame, libraries: DataFrame, app_matches: DataFrame
) -> DataFrame:
    """Add PC playtime to each rating, both as of the rating time and from the latest snapshot.

    The as-of join unions ratings and snapshot times into one timeline per account, so each rating
    matches at most one snapshot, and only the required snapshots are exploded.
    """
    snapshot_keys = ["account_id", "fetched_at"]
    snapshots, ratings, app_matches = materialize_all(
        get_latest_per_key(libraries, snapshot_keys, ["response_id"]),
        ratings.drop("entry_count"),
        app_matches.select("steam_appid", "igdb_id"),
    )
    # Snapshots have a null igdb_id, so they sort before ratings with the same timestamp.
    timeline = union_all(
        [
            ratings.selectExpr(
                "account_id", "rated_at AS time", "igdb_id", "personal_rating"
            ),
            snapshots.selectExpr("account_id", "fetched_at AS time", "fetched_at"),
        ]
    )
    filled = forward_fill(
        timeline,
        ["account_id"],
        ["time", "igdb_id"],
        utc_day("time"),
        "fetched_at",
        "snapshot_at",
    )
    latest = snapshots.groupBy("account_id").agg(expr("max(fetched_at) AS latest_at"))
    enriched = materialize(
        skew_join(
            filled.filter("igdb_id IS NOT NULL").drop("time", "fetched_at"),
            latest,
            "account_id",
        )
    )
    required_keys = enriched.selectExpr(
        "account_id", "explode(array(snapshot_at, latest_at)) AS fetched_at"
    )
    snapshots = snapshots.join(required_keys.distinct(), snapshot_keys, "left_semi")
    games = scan_owned_games(snapshots, "fetched_at", "playtime_forever")
    playtime = (
        with_app_game(games, app_matches)
        .groupBy(*snapshot_keys, "igdb_id")
        .agg(expr("sum(playtime_forever)"))
    )
    for time_col, minutes_col in (
        ("snapshot_at", "minutes_then"),
        ("latest_at", "minutes_now"),
    ):
        join_keys = ["account_id", time_col, "igdb_id"]
        enriched = enriched.join(
            playtime.toDF(*join_keys, minutes_col), join_keys, "left"
        )
    return enriched.select(
        "account_id",
        "igdb_id",
        "personal_rating",
        "snapshot_at",
        "minutes_then",
        "minutes_now",
    )
