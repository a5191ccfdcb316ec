"""Collaborative filtering: predictions from other players' behaviour, without game features."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playlake.functions.lists import collection_literal
from playlake.models.features import SEED
from playlake.models.neighbourhoods import build_ball_index
from playlake.models.offsets import fit_offsets
from playlake.models.rating import TOP_N
from playlake.operators.ordering import with_index
from playlake.session import create_local_df
from playlake.skew import skew_join, disable_broadcast, top_n_per_key
from playlake.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)

# Ratings come in steps of 0.5, so predictions need far less precision than the offsets report.
OFFSET_TOLERANCE = 0.01

MIN_PLAYS = 5

# ALS latent factor count, regularization, and confidence added per unit of log playtime in minutes.
ALS_RANK = 8
ALS_REG_PARAM = 1.5
ALS_ALPHA = 4.0
ALS_MAX_ITER = 8

_PLAYS_PER_BLOCK = 2_000_000
_SHELF_APPS = 64

# The first pass scores this multiple of `limit` apps per account, to get a good initial top N.
_FIRST_LISTS = 3
_TOP_APPS_SCHEMA = "account_id bigint, steam_appid bigint, score double, rank int"


def predict_later_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each `test` rating as the global mean plus the learned account and game offsets.

    A row is `cold` if its account or game has no training rating; the missing offset defaults to 0.
    Predictions are clipped to the range of the training ratings. Returns no rows if there are none.
    """
    model = fit_offsets(train, tolerance=OFFSET_TOLERANCE)
    account_offsets = model.accounts.selectExpr("account_id", "offset AS harshness")
    game_offsets = model.games.selectExpr("igdb_id", "offset AS merit")
    raw_prediction = expr("coalesce(harshness, 0) + coalesce(merit, 0)") + model.mean
    clipped = least(greatest(raw_prediction, lit(model.lowest)), lit(model.highest))
    predictions = skew_join(
        skew_join(test, account_offsets, "account_id"), game_offsets, "igdb_id"
    ).select(
        "account_id",
        "igdb_id",
        "personal_rating",
        clipped.alias("pred"),
        expr("harshness IS NULL OR merit IS NULL AS cold"),
    )
    return predictions.limit(0) if model.lowest is None else predictions


def hold_out_latest_plays(owned: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Flag as `hidden` the last played app of each account with at least `min_plays` played apps."""
    latest_plays = (
        owned.filter("playtime > 0")
        .groupBy("account_id")
        .agg(
            expr("count(*) AS plays"),
            expr(
                "max_by(steam_appid, struct(last_played, ~steam_appid)) AS steam_appid"
            ),
        )
        .filter(col("plays") >= min_plays)
    )
    return owned.join(latest_plays, ["account_id", "steam_appid"], "left").selectExpr(
        "account_id", "steam_appid", "playtime", "plays IS NOT NULL AS hidden"
    )


def recommend_apps(
    owned: DataFrame, accounts: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top unowned apps, with `rank` and `score`, for each of `accounts` with playtime."""
    user_factors, item_factors = factorize_plays(owned.filter("playtime > 0"))
    return rank_unowned_apps(
        user_factors.join(accounts, "account_id", "left_semi"),
        item_factors,
        owned,
        limit,
    )


def factorize_plays(plays: DataFrame) -> list[DataFrame]:
    """Fit implicit ALS on all plays and return the account (`taste`) and app (`traits`) factors."""
    accounts = with_index(plays.select("account_id").distinct(), ["account_id"], "user")
    apps = with_index(plays.select("steam_appid").distinct(), ["steam_appid"], "item")
    indexed_plays = skew_join(
        skew_join(plays, accounts, "account_id"), apps, "steam_appid"
    )
    indexed_plays, metrics = materialize_with_metrics(
        indexed_plays.selectExpr("user", "item", "log1p(playtime) AS rating"),
        plays="count(*)",
    )
    user_factors = item_factors = indexed_plays.selectExpr("user", "array(0F)")
    if metrics["plays"]:
        als = ALS(
            rank=ALS_RANK,
            maxIter=ALS_MAX_ITER,
            regParam=ALS_REG_PARAM,
            implicitPrefs=True,
            alpha=ALS_ALPHA,
            seed=SEED,
        )
        model = als.setNumBlocks(metrics["plays"] // _PLAYS_PER_BLOCK + 2).fit(
            indexed_plays
        )
        user_factors = model.userFactors
        item_factors = model.itemFactors
    return materialize_all(
        accounts.join(user_factors.toDF("user", "taste"), "user").drop("user"),
        apps.join(item_factors.toDF("item", "traits"), "item").drop("item"),
    )


def rank_unowned_apps(
    user_factors: DataFrame, item_factors: DataFrame, owned: DataFrame, limit: int
) -> DataFrame:
    """Return each account's top unowned apps by the inner product of `taste` and `traits`.

    The ranking is exact. A ball index clusters apps with similar factors, and each ball is hashed
    into buckets (`shelf`) of bounded size. Each account first probes its most promising balls, then
    only those whose score bound, given their centre and radius, could beat its lowest top-N score.
    """
    if item_factors.isEmpty():
        return create_local_df(item_factors.sparkSession, [], _TOP_APPS_SCHEMA)
    apps, ball_index = build_ball_index(item_factors, "steam_appid", "traits")
    bucket_counts = (ball_index.sizes // _SHELF_APPS + 1).tolist()
    num_buckets = collection_literal(bucket_counts, "array<long>")[col("ball")]
    bucket_keys = ["ball", "shelf"]
    apps = apps.withColumn("shelf", pmod(xxhash64("steam_appid"), num_buckets))
    buckets = apps.groupBy(bucket_keys).agg(
        expr("collect_list(struct(steam_appid, traits)) AS apps")
    )
    owned_by_bucket = materialize(
        skew_join(owned, apps, "steam_appid", how="inner")
        .groupBy("account_id", *bucket_keys)
        .agg(expr("collect_list(steam_appid) AS held"))
    )
    # Unroll the dot product so it uses codegen; a higher-order function would be interpreted.
    terms = (
        f"double(taste[{i}]) * traits[{i}]" for i in range(ball_index.centres.shape[1])
    )
    score_expr = " + ".join(["0D", *terms])

    def score_candidates(queries: DataFrame, ball_ids: Column) -> DataFrame:
        probes = queries.select("account_id", "taste", explode(ball_ids).alias("ball"))
        probes = probes.withColumn("shelf", explode(sequence(lit(0), num_buckets - 1)))
        probes = disable_broadcast(
            probes.join(owned_by_bucket, ["account_id", *bucket_keys], "left")
        )
        return (
            skew_join(probes, buckets, *bucket_keys, how="inner")
            .selectExpr("account_id", "taste", "held", "inline(apps)")
            .filter("array_contains(held, steam_appid) IS NOT TRUE")
            .selectExpr("account_id", "steam_appid", f"{score_expr} AS score")
        )

    owned_counts = owned_by_bucket.groupBy("account_id").agg(
        expr("sum(size(held)) AS size")
    )
    num_candidates_expr = f"coalesce(size, 0) + {_FIRST_LISTS * limit:d} AS wanted"
    queries = user_factors.join(owned_counts, "account_id", "left").selectExpr(
        "*", num_candidates_expr
    )
    initial_top_n = materialize(
        _ranked(score_candidates(queries, ball_index.first("taste", "wanted")), limit)
    )
    queries_with_cutoff = queries.join(
        initial_top_n.filter(col("rank") == limit), "account_id"
    )
    extra_scores = score_candidates(
        queries_with_cutoff, ball_index.further("taste", "wanted", "score")
    )
    return _ranked(initial_top_n.drop("rank").unionByName(extra_scores), limit)


def _ranked(scores: DataFrame, limit: int) -> DataFrame:
    return top_n_per_key(scores, ["account_id"], [desc("score"), "steam_appid"], limit)
