"""Aggregate the rating log, whose entries set, update or withdraw an account's rating of a game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlake.functions.numbers import finite_or_null

RATING_KEY = ("account_id", "igdb_id")

# The latest entry takes precedence, with ties broken by the highest id.
RATING_ORDER = ("rated_at", "rating_id")

# Shape of the per-game aggregation tree. Existing streaming state depends on these values.
_FAN_OUT = 32
_AGGREGATION_LEVELS = 2
_AGGREGATE_SCHEMA = (
    "struct<seen: bigint, standing: bigint, total: double, latest: timestamp>"
)


def normalize_rating_log(rating_log: DataFrame) -> DataFrame:
    """Normalize log entries so that every kind of withdrawal has a null rating."""
    rating = finite_or_null("personal_rating").alias("personal_rating")
    return rating_log.select(*RATING_KEY, *RATING_ORDER, rating)


def current_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the active rating and log entry count for each account and game."""
    latest_expr = f"max(struct({', '.join(RATING_ORDER)}, personal_rating)) AS latest"
    return (
        normalize_rating_log(rating_log)
        .groupBy(*RATING_KEY)
        .agg(expr(latest_expr), expr("count(DISTINCT rating_id) AS entry_count"))
        .selectExpr(
            *RATING_KEY, "latest.personal_rating", "latest.rated_at", "entry_count"
        )
        .filter("personal_rating IS NOT NULL")
    )


def running_game_ratings(entries: DataFrame) -> DataFrame:
    """Compute the count, mean and latest timestamp of each game's active ratings.

    Supports batch and update-mode streaming. A withdrawal can move the latest timestamp backwards,
    which a simple running aggregate cannot handle, so each game's accounts are hashed to the leaves
    of a small aggregation tree. Leaves store their entries, including withdrawals, and parent nodes
    store their children's latest partial aggregates. A new entry updates one node per level.
    A game whose ratings were all withdrawn has a count of 0.
    """
    entry_expr = f"struct(account_id, {', '.join(RATING_ORDER)}, personal_rating)"
    is_latest_entry = "NOT entry.account_id <=> get(entries, i + 1).account_id"
    leaves = (
        entries.groupBy(
            "igdb_id",
            expr(f"pmod(xxhash64(account_id), {_FAN_OUT**_AGGREGATION_LEVELS}) node"),
        )
        .agg(expr(f"sort_array(collect_set({entry_expr})) AS entries"))
        .selectExpr(
            "*",
            f"""transform(entries, (entry, i) -> IF({is_latest_entry} AND isnotnull(entry.personal_rating),
                (1L, 1L, entry.personal_rating, entry.rated_at)::{_AGGREGATE_SCHEMA},
                (1L, 0L, 0D, NULL)::{_AGGREGATE_SCHEMA})) AS parts""",
        )
    )
    nodes = _aggregate_nodes(leaves)
    for _ in range(_AGGREGATION_LEVELS):
        # The first field of `sums` is the entry count, so `max` picks a child's latest aggregate.
        latest_child_exprs = ", ".join(
            f"max(IF(node % {_FAN_OUT} = {i}, sums, NULL))" for i in range(_FAN_OUT)
        )
        by_parent = nodes.groupBy("igdb_id", expr(f"node DIV {_FAN_OUT} AS parent"))
        child_aggregates = by_parent.agg(
            expr(f"array_compact(array({latest_child_exprs})) AS parts")
        )
        nodes = _aggregate_nodes(child_aggregates.withColumnRenamed("parent", "node"))
    return nodes.selectExpr(
        "igdb_id",
        "sums.standing AS rating_count",
        "try_divide(sums.total, sums.standing) AS mean_rating",
        "sums.latest AS last_rated_at",
    )


def _aggregate_nodes(nodes: DataFrame) -> DataFrame:
    merge_expr = """a.seen + b.seen, a.standing + b.standing, a.total + b.total,
        greatest(a.latest, b.latest)"""
    sums_expr = f"aggregate(parts, (0L, 0L, 0D, NULL)::{_AGGREGATE_SCHEMA}, (a, b) -> ({merge_expr})::{_AGGREGATE_SCHEMA}) AS sums"
    return nodes.selectExpr("igdb_id", "node", sums_expr)
