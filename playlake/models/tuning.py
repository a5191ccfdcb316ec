"""Cross-validated grid search over the rating model's tree depth and learning rate."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from playlake.models.boosting import BoostingParams
from playlake.models.rating import RatingModel, fit_rating_models
from playlake.operators.sheets import GAME_KEY
from playlake.session import run_concurrently

NUM_FOLDS = 3
MIN_GAMES = 30
DEPTHS = (3, 6)
LEARNING_RATES = (0.1, 0.3)


@dataclass(frozen=True)
class Trial:
    """Out-of-fold error metrics for one hyperparameter combination."""

    settings: BoostingParams
    games: int
    mae: float
    baseline_mae: float


def cross_validate(
    train: DataFrame,
    base_params: BoostingParams = BoostingParams(),
    depths: Sequence[int] = DEPTHS,
    learning_rates: Sequence[float] = LEARNING_RATES,
) -> list[Trial]:
    """Evaluate every combination of depth and learning rate on the same random folds.

    Returns trials sorted by ascending MAE, depth and rate, or an empty list if there are too few games.
    """
    fold = pmod(xxhash64(lit("fold"), lit(base_params.seed), *GAME_KEY), lit(NUM_FOLDS))
    with_folds = train.withColumn("fold", fold)
    fold_stats = (
        with_folds.groupBy("fold").agg(count("*"), F.sum("personal_rating")).collect()
    )
    num_games, rating_sum = (
        sum(row[column] for row in fold_stats) for column in (1, 2)
    )
    if num_games < MIN_GAMES or len(fold_stats) < 2:
        return []
    train_means = {
        fold: (rating_sum - fold_sum) / (num_games - size)
        for fold, size, fold_sum in fold_stats
    }

    def sum_absolute_errors(
        model: RatingModel, holdout_fold: int
    ) -> tuple[float, float]:
        scored = model.predict(with_folds.filter(col("fold") == holdout_fold))
        predictions = (col("pred"), train_means[holdout_fold])
        return scored.agg(
            *(F.sum(F.abs(col("personal_rating") - pred)) for pred in predictions)
        ).first()

    def evaluate_fold(holdout_fold: int) -> list[tuple[float, float]]:
        models = fit_rating_models(
            with_folds.filter(col("fold") != holdout_fold), param_grid
        )
        return run_concurrently(
            spark, lambda model: sum_absolute_errors(model, holdout_fold), models
        )

    spark = train.sparkSession
    param_grid = [
        replace(base_params, max_depth=d, learning_rate=r)
        for d, r in product(depths, learning_rates)
    ]
    errors_by_fold = run_concurrently(spark, evaluate_fold, sorted(train_means))

    def build_trial(params: BoostingParams, *errors: tuple[float, float]) -> Trial:
        model_errors, baseline_errors = zip(*errors)
        return Trial(
            params,
            num_games,
            sum(model_errors) / num_games,
            sum(baseline_errors) / num_games,
        )

    trials = map(build_trial, param_grid, *errors_by_fold)
    return sorted(
        trials, key=lambda t: (t.mae, t.settings.max_depth, t.settings.learning_rate)
    )
