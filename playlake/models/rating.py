"""Training, scoring, evaluation and explanation of the gradient-boosted rating model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from playlake.models.boosting import BoostingParams, fit_boosted_trees_grid
from playlake.models.features import distinct_indicators, indicator_names
from playlake.models.forest import Forest
from playlake.models.vectors import Vocabulary
from playlake.operators.sheets import GAME_KEY, LABEL_COLUMNS, NUMERIC_FEATURES
from playlake.session import create_local_df
from playlake.skew import top_n_per_key, union_all
from playlake.sources.files import HadoopPath
from playlake.sources.scratch import materialize

# Number of recommended games and top features to return.
TOP_N = 25

# An incremental update costs a tenth of a full retrain.
UPDATE_PARAMS = BoostingParams(trees=10)


@dataclass(frozen=True)
class RatingModel:
    """Trees fitted on the numeric features and on every `feature` of the `vocabulary` table."""

    trees: Forest
    vocabulary: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingModel":
        """Load a model from a folder written by `save`."""
        trees = Forest.from_json(HadoopPath(spark, f"{folder}/trees.json").read_text())
        return cls(trees, spark.read.parquet(f"{folder}/vocabulary"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees and vocabulary to `folder`, which must not already exist."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        HadoopPath(spark, f"{folder}/trees.json").create_text(self.trees.to_json())

    @property
    def numeric(self) -> list[str]:
        return self.trees.numeric

    def predict(self, games: DataFrame) -> DataFrame:
        """Add `pred` to cleaned games, in batch or streaming mode. Unknown labels are ignored."""
        featurized = games.withColumn("indicators", indicator_names())
        return self.predict_from_indicators(featurized).drop("indicators")

    def predict_from_indicators(self, rows: DataFrame) -> DataFrame:
        """Add `pred` to rows that have the numeric features and an `indicators` array of names.

        Only indicators used in tree splits are looked up, so no join is needed.
        """
        pred = self.trees.prediction(
            numeric_feature_array(self.numeric), col("indicators")
        )
        return rows.withColumn("pred", pred)

    def importances(self) -> dict[str, float]:
        """Return each used feature's fraction of the total reduction in training error."""
        return self.trees.importances()


def numeric_feature_array(numeric_cols: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return array(*numeric_cols).cast("array<double>")


def fit_rating_model(
    train: DataFrame,
    params: BoostingParams = BoostingParams(),
    extra_features: Sequence[str] = (),
    weight: str | None = None,
    progress: str | None = None,
) -> RatingModel | None:
    """Regress `personal_rating` on the numeric features and all indicators in the training set.

    `weight` names the sample weight column for the squared error. Completed trees are checkpointed
    to the `progress` folder so an interrupted fit can resume. Returns None if `train` is empty.
    """
    return fit_rating_models(train, [params], extra_features, weight, progress)[0]


def fit_rating_models(
    train: DataFrame,
    param_grid: Sequence[BoostingParams],
    extra_features: Sequence[str] = (),
    weight: str | None = None,
    progress: str | None = None,
) -> list[RatingModel | None]:
    """Fit one model per parameter set, as in `fit_rating_model`, sharing passes over the data."""
    numeric_cols = [*NUMERIC_FEATURES, *extra_features]
    examples = train.select(
        struct(*GAME_KEY).alias("key"),
        col("personal_rating").alias("target"),
        (col(weight) if weight else lit(1)).cast("double").alias("weight"),
        numeric_feature_array(numeric_cols).alias("numbers"),
        indicator_names().alias("indicators"),
    )
    fit_results = fit_boosted_trees_grid(examples, numeric_cols, param_grid, progress)
    return [
        result and RatingModel(result[0], result[1].table) for result in fit_results
    ]


def update_rating_model(
    model: RatingModel | None,
    train: DataFrame,
    params: BoostingParams = UPDATE_PARAMS,
    progress: str | None = None,
) -> RatingModel | None:
    """Return the model extended with trees fitted to its residuals on `train`.

    `train` may differ from the original training set, and new labels are added to the vocabulary.
    Existing trees are preserved. Returns `model` unchanged if it is None or `train` is empty.
    """
    if model is None:
        return None
    residual_col = expr("personal_rating - pred AS personal_rating")
    residuals = model.predict(train).select(
        *GAME_KEY, *model.numeric, *LABEL_COLUMNS, residual_col
    )
    extra_features = model.numeric[len(NUMERIC_FEATURES) :]
    residual_model = fit_rating_model(
        materialize(residuals), params, extra_features, progress=progress
    )
    if residual_model is None:
        return model
    vocabulary = Vocabulary.of(model.vocabulary.unionByName(residual_model.vocabulary))
    return RatingModel(model.trees.followed_by(residual_model.trees), vocabulary.table)


def predict_before_and_after(
    old_model: RatingModel | None, new_model: RatingModel | None, games: DataFrame
) -> DataFrame:
    """Add `earlier_pred` from the old model and `pred` from the new model.

    If the new model extends the old one, their shared trees are evaluated only once.
    """
    if old_model and new_model and new_model.trees.starts_with(old_model.trees):
        features = numeric_feature_array(new_model.numeric), indicator_names()
        predictions = new_model.trees.predictions_since(old_model.trees, *features)
        scored = games.drop("earlier_pred", "pred").withColumn("_both", predictions)
        return scored.selectExpr("* EXCEPT (_both)", "_both.*")
    scored = predict_ratings(old_model, games).withColumnRenamed("pred", "earlier_pred")
    return predict_ratings(new_model, scored)


def predict_ratings(model: RatingModel | None, games: DataFrame) -> DataFrame:
    """Add `pred` to the games. Returns an empty DataFrame if `model` is None."""
    if model is None:
        return games.limit(0).selectExpr("*", "double(NULL) AS pred")
    return model.predict(games)


def with_baseline(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Add `baseline`, the mean rating in the training split of `games`."""
    train_mean = games.filter("split = 'train'").agg(avg("personal_rating"))
    return rows.withColumn("baseline", train_mean.scalar())


def validation_error(model: RatingModel | None, games: DataFrame) -> DataFrame:
    """Return one row with the three split sizes, the feature count and the validation error.

    `mae` is the model's mean absolute error, and `baseline_mae` is that of the training mean.
    `feature_count` includes indicators absent from the training set, which cannot affect the model.
    """
    numeric_count = len(model.numeric if model else NUMERIC_FEATURES)
    indicator_count = distinct_indicators(games).agg(count("*"))
    validation = with_baseline(
        predict_ratings(model, games.filter("split = 'validation'")), games
    )
    errors = validation.agg(struct(*map(expr, _mae_exprs("personal_rating"))))
    split_sizes = games.selectExpr(
        *(
            f"count_if(split = '{s}') AS {s}_rows"
            for s in ("train", "validation", "unrated")
        )
    )
    return split_sizes.withColumns(
        {
            "feature_count": indicator_count.scalar() + numeric_count,
            "errors": errors.scalar(),
        }
    ).selectExpr("* EXCEPT (errors)", "errors.*")


def error_by_label(model: RatingModel | None, games: DataFrame) -> DataFrame:
    """Compute error metrics per indicator to show which preferences the model fits poorly.

    Returns one row per indicator in `games`, with errors computed on the validation split only.
    Unrated games contribute only their indicator names, so they are not scored.
    """
    scored = predict_ratings(model, games.filter("split != 'unrated'"))
    if model:
        scored = union_all([scored, games.filter("split = 'unrated'")])
    exploded = with_baseline(scored, games).select(
        *("split", "personal_rating", "pred", "baseline"),
        explode(indicator_names()).alias("feature"),
    )
    return exploded.groupBy("feature").agg(
        expr("count(personal_rating) AS rated_count"),
        expr("count_if(split = 'train') AS train_count"),
        expr("count_if(split = 'validation') AS validation_count"),
        expr("avg(personal_rating) AS mean_rating"),
        expr("avg(IF(split = 'unrated', NULL, pred)) AS mean_pred"),
        *map(expr, _mae_exprs("IF(split = 'validation', personal_rating, NULL)")),
    )


def top_recommendations(scored: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each account's top unrated games by `pred`, ranked from 1. The lower ID wins ties."""
    unrated = scored.filter("personal_rating IS NULL")
    return top_n_per_key(unrated, ["account_id"], [desc("pred"), "igdb_id"], limit)


def top_features(
    model: RatingModel | None, games: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the most important features, ranked from 1. Unused features follow by name."""
    ranked = []
    if model:
        importances = model.importances()
        if len(importances) < limit:
            indicators = distinct_indicators(games)
            padding_features = [
                row.feature for row in indicators.orderBy("feature").take(limit)
            ]
            importances = (
                dict.fromkeys(padding_features + model.numeric, 0.0) | importances
            )
        ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))[
            :limit
        ]
    rows = [(rank, *feature) for rank, feature in enumerate(ranked, start=1)]
    return create_local_df(
        games.sparkSession, rows, "rank int, feature string, importance double"
    )


def explain_recommendations(
    model: RatingModel | None,
    recommendations: DataFrame,
    train: DataFrame,
    max_reasons: int = 3,
) -> DataFrame:
    """Return the features that most increase each recommendation's prediction, with their `lift`.

    Lift is the drop in the prediction when a feature is ablated: a label is removed, or a numeric
    feature is set to its training mean. A game with no positive lift gets one row with a null
    feature. Explanations are computed without shuffling the recommendations.
    """
    output_cols = ["account_id", "rank", "igdb_id", "title", "pred"]
    if model is None:
        placeholder_exprs = [
            "0 AS reason_rank",
            "string(NULL) AS feature",
            "double(NULL) AS lift",
        ]
        return recommendations.selectExpr(*output_cols, *placeholder_exprs)
    numeric_cols = model.numeric
    train_means = train.agg(*(avg(name).alias(name) for name in numeric_cols)).first()
    losses = model.trees.losses(
        numeric_feature_array(numeric_cols), indicator_names(), train_means
    )
    return (
        recommendations.select(
            *output_cols, F.slice(sort_array(losses), 1, max_reasons).alias("best")
        )
        .selectExpr(*output_cols, "posexplode_outer(best) AS (place, reason)")
        .selectExpr(
            *output_cols,
            "coalesce(place, 0) + 1 AS reason_rank",
            "reason.feature",
            "-reason.loss AS lift",
        )
    )


def _mae_exprs(rating: str) -> list[str]:
    return [
        f"avg(abs({rating} - pred)) AS mae",
        f"avg(abs({rating} - baseline)) AS baseline_mae",
    ]
