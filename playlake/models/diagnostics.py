"""Training curve and feature importance for the rating model, each in one pass over the games."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    expr,
    when,
)

from playlake.functions.lists import collection_literal
from playlake.models.features import indicator_names
from playlake.models.forest import Forest
from playlake.models.rating import RatingModel, numeric_feature_array
from playlake.operators.ordering import with_index
from playlake.session import create_local_df
from playlake.skew import union_all
from playlake.sources.scratch import materialize

_CURVE_SCHEMA = """tree_count int, train_rows bigint, validation_rows bigint, features_used int,
    train_rmse double, validation_mae double"""
_IMPORTANCE_SCHEMA = """feature string, rated_count bigint, training_gain double, mae_increase double,
    rank int"""


def training_curve(model: RatingModel | None, games: DataFrame) -> DataFrame:
    """Compute train and validation error on the split `games` at each `tree_count`, from 0 to all.

    `train_rmse` never increases. A rising `validation_mae` means the later trees are overfitting.
    """
    if model is None:
        return create_local_df(games.sparkSession, [], _CURVE_SCHEMA)
    forest = model.trees

    def sum_errors(
        values: np.ndarray, ratings: np.ndarray, is_train: np.ndarray
    ) -> list:
        leaf_values = np.pad(forest.leaf_steps(values), ((0, 0), (1, 0)))
        residuals = ratings[:, None] - (forest.base + np.cumsum(leaf_values, axis=1))
        errors = residuals[is_train] ** 2, np.abs(residuals[~is_train])
        return [terms.sum(axis=0) for terms in (*map(np.ones_like, errors), *errors)]

    rated_games = games.filter("split != 'unrated'")
    sums = sum_over_games(
        rated_games, forest, sum_errors, "train", "validation", "squared", "absolute"
    )
    features_used = collection_literal(forest.features_used(), "array<int>")[
        col("place")
    ]
    return sums.withColumn("used", features_used).selectExpr(
        "int(place) AS tree_count",
        "bigint(train) AS train_rows",
        "bigint(validation) AS validation_rows",
        "used AS features_used",
        "sqrt(try_divide(squared, train)) AS train_rmse",
        "try_divide(absolute, validation) AS validation_mae",
    )


def permutation_importance(model: RatingModel | None, games: DataFrame) -> DataFrame:
    """Compute the training gain and permutation importance of every feature in the split `games`.

    `mae_increase` is the increase in validation error when the feature's values are permuted among
    the validation games. It is the exact mean over all permutations, in which every game gets every
    game's value equally often, so no sampling or row shuffling is needed. A high `training_gain`
    with no increase indicates overfitting. `rated_count` counts the rated games where the feature
    is nonzero, and `rank` orders by descending increase, breaking ties by name.
    """
    if model is None:
        return create_local_df(games.sparkSession, [], _IMPORTANCE_SCHEMA)
    forest = model.trees

    def sum_error_deltas(values: np.ndarray, ratings: np.ndarray, _) -> list:
        residuals = (ratings - (forest.base + forest.leaf_steps(values).sum(axis=1)))[
            :, None
        ]
        deltas = (np.abs(residuals - forest.changes(values)) - np.abs(residuals)).sum(
            axis=0
        )
        return [
            np.bincount(forest.ranges(values).ravel(), minlength=len(deltas)),
            deltas,
        ]

    # Safe to collect: one row per value range of each split feature, bounded by the node count.
    range_stats = sum_over_games(
        games.filter("split = 'validation'"), forest, sum_error_deltas, "games", "added"
    )
    range_ids, game_counts, deltas = (
        np.array(sorted(range_stats.collect())).reshape(-1, 3).T
    )
    columns = forest.range_columns[range_ids.astype(int)]
    num_features = len(forest.features)
    pair_counts = np.maximum(np.bincount(columns, game_counts, num_features), 1) ** 2
    increases = np.bincount(columns, game_counts * deltas, num_features) / pair_counts
    gains = forest.importances()
    importance_rows = [
        (name, gains.get(name, 0.0), float(x))
        for name, x in zip(forest.features, increases)
    ]

    nonzero_numeric = (when(col(name) != 0, name) for name in forest.numeric)
    active_feature = explode(
        array_compact(concat(array(*nonzero_numeric), indicator_names()))
    )
    feature_dfs = [
        games.select(active_feature.alias("feature"), "personal_rating"),
        create_local_df(
            games.sparkSession,
            importance_rows,
            "feature string, gain double, increase double",
        ),
    ]
    feature_stats = (
        union_all(feature_dfs)
        .groupBy("feature")
        .agg(
            expr("count(personal_rating) AS rated_count"),
            expr("coalesce(max(gain), 0) AS training_gain"),
            expr("coalesce(max(increase), 0) AS mae_increase"),
        )
    )
    ranked = with_index(
        materialize(feature_stats), [desc("mae_increase"), "feature"], "rank"
    )
    return ranked.withColumn("rank", expr("int(rank + 1)"))


def sum_over_games(
    games: DataFrame, forest: Forest, terms: Callable, *names: str, **chunking: int
) -> DataFrame:
    """Apply `terms` to each chunk of games and sum the returned arrays element-wise.

    The result has one row per array index (`place`) and one column per entry in `names`.
    `terms` receives a chunk's feature values (see `Forest.chunks`), ratings and training mask.
    `chunking` is forwarded to `Forest.chunks`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for batch in batches:
            ratings, is_train = (
                np.array(batch[name]) for name in ("personal_rating", "is_train")
            )
            for rows, values in forest.chunks(
                batch["numbers"], batch["indicators"], **chunking
            ):
                sums = sums + np.array(terms(values, ratings[rows], is_train[rows]))
        if np.ndim(sums):
            yield pa.record_batch([np.arange(sums.shape[1]), *sums], ["place", *names])

    examples = games.select(
        numeric_feature_array(forest.numeric).alias("numbers"),
        indicator_names().alias("indicators"),
        "personal_rating",
        expr("split = 'train' AS is_train"),
    )
    partial_sums = examples.mapInArrow(
        sum_partition, ", ".join(["place long", *(f"{n} double" for n in names)])
    )
    # Decimal addition is order-independent, so equal terms give equal sums at every index.
    sum_exprs = (
        expr(f"double(sum(CAST({name} AS decimal(38, 18)))) AS {name}")
        for name in names
    )
    return partial_sums.groupBy("place").agg(*sum_exprs)
