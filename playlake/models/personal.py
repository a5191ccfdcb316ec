"""Per-account gradient-boosted rating models, each trained only on that account's ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    lit,
    transform,
)

from playlake.functions.lists import collection_literal
from playlake.models.boosting import BoostingParams
from playlake.models.features import TRAIN_SHARE, indicator_names
from playlake.models.grouped_trees import (
    SCORED_COLUMNS,
    fit_trees_per_task,
    fit_trees_distributed,
)
from playlake.models.rating import TOP_N, top_recommendations
from playlake.operators.ordering import seeded_random_order, running_sum
from playlake.operators.sheets import GAME_KEY, NUMERIC_FEATURES
from playlake.skew import skew_join, top_n_per_key, union_all
from playlake.sources.scratch import materialize, materialize_with_metrics

MIN_RATED_GAMES = 10

# Accounts with more games than this use distributed training, which produces the same model.
MAX_TASK_GAMES = 50_000

# A low learning rate and shallow trees suit the few dozen ratings of a typical account.
PERSONAL_MODEL_PARAMS = BoostingParams(trees=40, max_depth=3, learning_rate=0.1)

# Candidate split thresholds: hours grow by about 40% per bin, percentages by 5 points.
BIN_EDGES = {
    "playtime_hours": [0, *(round(2 ** (step / 2), 2) for step in range(-4, 27))],
    "achievement_progress": list(range(0, 100, 5)),
    "reviews_percent": list(range(0, 100, 5)),
}


@dataclass(frozen=True)
class PersonalModels:
    """Per-game `predictions`, plus each account's validation `errors` and top `features`."""

    predictions: DataFrame
    errors: DataFrame
    features: DataFrame


def fit_personal_models(
    games: DataFrame,
    params: BoostingParams = PERSONAL_MODEL_PARAMS,
    max_task_games: int = MAX_TASK_GAMES,
) -> PersonalModels:
    """For each account with enough ratings, train on a random 80% of them and score all its games.

    Every label in the training set is a candidate feature. `max_task_games` only affects how work
    is distributed, not the results. Accounts have too few games for early stopping.
    """
    games, metrics = materialize_with_metrics(
        _split_by_account(games, params.seed, max_task_games).select(
            *SCORED_COLUMNS[:-1],
            *NUMERIC_FEATURES,
            "games",
            indicator_names().alias("indicators"),
        ),
        most="coalesce(max(games), 0)",
    )
    featurized = games.select(*SCORED_COLUMNS[:-1], "games", _facts().alias("facts"))
    fits_in_task = col("games") <= max_task_games
    fit_results = fit_trees_per_task(featurized.filter(fits_in_task), params)
    if metrics["most"] > max_task_games:
        fit_results = fit_results.unionByName(
            fit_trees_distributed(featurized.filter(~fits_in_task), params)
        )
    fit_results = materialize(fit_results)

    scored = fit_results.filter("fact IS NULL").select(*SCORED_COLUMNS)
    ranks = top_recommendations(scored).select(*GAME_KEY, "rank")
    errors = scored.groupBy("account_id").agg(
        expr("count_if(split = 'train') AS train_rows"),
        expr("count_if(split = 'validation') AS validation_rows"),
        expr("avg(IF(split = 'validation', abs(personal_rating - pred), NULL)) AS mae"),
    )
    features = _top_features(games, fit_results.filter("fact IS NOT NULL"))
    return PersonalModels(scored.join(ranks, list(GAME_KEY), "left"), errors, features)


def _split_by_account(games: DataFrame, seed: int, games_per_bucket: int) -> DataFrame:
    """Keep accounts with enough ratings, adding `split` and the account's game count, `games`."""
    eligible_accounts = (
        games.groupBy("account_id")
        .agg(expr("count(personal_rating) AS rated"), expr("count(*) AS games"))
        .filter(f"rated >= {MIN_RATED_GAMES}")
    )
    randomized = skew_join(
        games, eligible_accounts, "account_id", how="inner"
    ).withColumns(
        {
            "draw": seeded_random_order(GAME_KEY, seed),
            "counted": expr("int(personal_rating IS NOT NULL)"),
        }
    )
    bucket = floor(col("draw.draw") / 2.0**64 * col("games") / games_per_bucket)
    ranked = running_sum(randomized, ["account_id"], "draw", bucket, "counted", "place")
    is_train = f"place < rated * {TRAIN_SHARE.numerator} DIV {TRAIN_SHARE.denominator}"
    split_expr = f"IF(counted = 0, 'unrated', IF({is_train}, 'train', 'validation'))"
    return ranked.withColumn("split", expr(split_expr))


def _facts() -> Column:
    """Build binary features from indicators and exceeded thresholds, e.g. '>reviews_percent>80.0'."""

    def encode_thresholds(name: str) -> Column:
        exceeded = F.filter(
            collection_literal(BIN_EDGES[name], "array<double>"),
            lambda edge: col(name) > edge,
        )
        return transform(
            exceeded, lambda edge: concat(lit(f">{name}>"), edge.cast("string"))
        )

    return concat("indicators", *map(encode_thresholds, NUMERIC_FEATURES))


def _top_features(games: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each account's top features by normalized gain. Unused features follow by name."""
    feature_names = explode(concat("indicators", lit(list(NUMERIC_FEATURES))))
    feature_expr = (
        "IF(startswith(fact, '>'), split_part(fact, '>', 2), fact) AS feature"
    )
    # Sum gains as integers so the result does not depend on summation order.
    splits = splits.selectExpr(
        "account_id", feature_expr, "CAST(gain AS decimal(38, 0))"
    )
    gains = (
        union_all([games.select("account_id", feature_names.alias("feature")), splits])
        .groupBy("account_id", "feature")
        .agg(expr("double(sum(gain)) AS gain"))
    )
    totals = splits.groupBy("account_id").agg(expr("double(sum(gain)) AS total"))
    importances = skew_join(gains, totals, "account_id").selectExpr(
        "account_id", "feature", "coalesce(try_divide(gain, total), 0) AS importance"
    )
    return top_n_per_key(
        importances, ["account_id"], [desc("importance"), "feature"], TOP_N
    )
