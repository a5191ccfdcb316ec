"""Pipelines that build per-account recommendations from game sheets or raw responses."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playlake.lake import Lake
from playlake.models import rating, shapley
from playlake.models.boosting import BoostingParams
from playlake.models.diagnostics import permutation_importance, training_curve
from playlake.models.features import SEED, prepare_games, train_validation_split
from playlake.models.rating import RatingModel
from playlake.models.tuning import cross_validate
from playlake.operators.app_matching import DEFAULT_AS_OF
from playlake.operators.sheets import TEXT_COLUMNS
from playlake.plans.refresh import GAMES_DATA, consolidate_tables, refresh_tables
from playlake.session import create_local_df
from playlake.sources import schemas
from playlake.sources.files import fingerprint
from playlake.sources.landing import get_table_path
from playlake.sources.store import CommitMetadata, Replace, TableStore

TRAINING_CURVE = "training_curve"
PERMUTATION_IMPORTANCE = "permutation_importance"
SHAPLEY_IMPORTANCE = "shapley_importance"
RECOMMENDATION_BREAKDOWN = "recommendation_breakdown"
MODEL_UPDATE = "model_update"
_MODEL_NAME = "rating_model"
_CHECKPOINT_NAME = "rating_model_progress"
_MODEL_GAMES_TABLE = "rating_model_games"


def recommend(
    games: DataFrame,
    store: TableStore,
    settings: BoostingParams = BoostingParams(),
    extra_features: Sequence[str] = (),
    marks: CommitMetadata | None = None,
) -> RatingModel | None:
    """Train on rated games and publish `recommendations`, `model_error` and `top_features`.

    Completed trees are checkpointed in the store's folder so an interrupted run can resume.

    Args:
        games: Rows in the `games_data` format, with `platforms` and `tags` as arrays or strings.
        store: The destination table store.
        settings: Boosting hyperparameters.
        extra_features: Additional numeric columns of `games` to use as features.
        marks: Progress metadata to commit with the results.

    Returns:
        The model, fitted on the training split only, or None if that split is empty.
    """
    games = train_validation_split(prepare_games(games, extra_features), settings.seed)
    model = _fit_with_checkpoint(games, store, settings, extra_features)
    top_games = rating.top_recommendations(rating.predict_ratings(model, games))
    store.commit(
        Replace(
            "recommendations",
            top_games.select("account_id", "rank", "igdb_id", "title", "pred"),
        ),
        Replace("model_error", rating.validation_error(model, games)),
        Replace("top_features", rating.top_features(model, games)),
        marks=marks,
    )
    return model


def recommend_from_sheets(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: BoostingParams = BoostingParams(),
) -> TableStore:
    """Train on the sheets and publish recommendations, validation error and top features."""
    store = TableStore(spark, output)
    recommend(Lake(spark, landing).sheets, store, settings)
    return store


def refresh_and_recommend(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: BoostingParams = BoostingParams(),
    as_of: int = DEFAULT_AS_OF,
) -> TableStore:
    """Refresh the tables, consolidate them with the rating log, and generate recommendations.

    Each of the three stages commits a fingerprint of its inputs along with its tables. Later runs
    skip stages whose fingerprint is unchanged, so an interrupted run can resume, and only the
    last two stages rerun when ratings are the only new data.
    """

    def fingerprint_tables(*tables: schemas.Source | schemas.TypedTable) -> int:
        return fingerprint(spark, *(get_table_path(landing, table) for table in tables))

    refresh_fingerprint = f"{fingerprint_tables(*schemas.ALL_SOURCES)} as of {as_of}"
    consolidate_fingerprint = (
        f"{refresh_fingerprint} with {fingerprint_tables(schemas.RATINGS)}"
    )
    recommend_fingerprint = f"{consolidate_fingerprint} by {settings}"

    store = TableStore(spark, output)
    if store.mark("refresh") != refresh_fingerprint:
        refresh_tables(
            spark, landing, output, as_of=as_of, marks={"refresh": refresh_fingerprint}
        )
    if store.mark("consolidate") != consolidate_fingerprint:
        ratings = Lake(spark, landing).current_ratings
        consolidate_tables(
            store, ratings, marks={"consolidate": consolidate_fingerprint}
        )
    if store.mark("recommend") != recommend_fingerprint:
        recommend(
            store.read(GAMES_DATA),
            store,
            settings,
            marks={"recommend": recommend_fingerprint},
        )
    return store


def load_and_split_sheets(
    spark: SparkSession, landing: str, seed: int = SEED
) -> DataFrame:
    """Load, clean and deduplicate the sheets, and assign each game a `split`."""
    return train_validation_split(prepare_games(Lake(spark, landing).sheets), seed)


def train_from_sheets(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: BoostingParams = BoostingParams(),
    stop_after: int | None = None,
) -> RatingModel | None:
    """Fit the rating model on the sheets' training split, save it, and publish `training_curve`.

    Trees are checkpointed as they complete. After a crash, or a partial run that exits after
    `stop_after` trees without publishing, the next run fits only the remaining trees. Training
    restarts if the training data or settings have changed. A partial run also checkpoints its
    cleaned games, which later runs reuse until a sheet file changes.

    Returns:
        The saved model, or None for a partial run or an empty training split.
    """
    store = TableStore(spark, output)
    is_partial_run = stop_after is not None and stop_after < settings.trees
    games = train_validation_split(
        _prepare_games_with_checkpoint(landing, store, is_partial_run), settings.seed
    )
    if is_partial_run:
        _fit_with_checkpoint(games, store, replace(settings, trees=stop_after))
        return None
    if model := _fit_with_checkpoint(games, store, settings):
        save_model(model, store)
        model = load_model(store)
    store.commit(Replace(TRAINING_CURVE, training_curve(model, games)))
    return model


def update_from_sheets(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: BoostingParams = rating.UPDATE_PARAMS,
) -> TableStore:
    """Add trees to the saved model using the current sheets, and save it if validation MAE drops.

    `model_update` records the MAE before and after the update, and whether the update was `kept`.
    An interrupted run resumes from its checkpoint. The seed must match the original training seed
    so that split assignments stay the same.
    """
    store = TableStore(spark, output)
    games = load_and_split_sheets(spark, landing, settings.seed)
    saved_model = load_model(store)
    train_df = games.filter("split = 'train'")
    updated_model = rating.update_rating_model(
        saved_model, train_df, settings, f"{store.folder}/{_CHECKPOINT_NAME}"
    )
    predictions = rating.predict_before_and_after(
        saved_model, updated_model, games.filter("split = 'validation'")
    )
    mae_exprs = (
        f"avg(abs(personal_rating - {name}))" for name in ("earlier_pred", "pred")
    )
    validation_count, mae_before, mae_after = predictions.selectExpr(
        "count(*)", *mae_exprs
    ).first()
    if has_improved := validation_count > 0 and mae_after < mae_before:
        save_model(updated_model, store)
    row = (
        len(saved_model.trees.roots),
        len(updated_model.trees.roots),
        validation_count,
        mae_before,
        mae_after,
        has_improved,
    )
    schema = """earlier_trees int, trees int, validation_rows bigint, earlier_mae double,
        mae double, kept boolean"""
    store.commit(Replace(MODEL_UPDATE, create_local_df(spark, [row], schema)))
    return store


def explain_saved_model(
    spark: SparkSession, landing: str, output: str, seed: int = SEED
) -> TableStore:
    """Publish feature importances and SHAP values for the saved model.

    The tables are `permutation_importance`, `shapley_importance` and `recommendation_breakdown`.
    `seed` must match the training seed so that the same games are held out.
    """
    store = TableStore(spark, output)
    model = load_model(store)
    games = load_and_split_sheets(spark, landing, seed)
    explainer = shapley.Explainer.of(model, games.filter("split = 'train'"))
    store.commit(
        Replace(PERMUTATION_IMPORTANCE, permutation_importance(model, games)),
        Replace(SHAPLEY_IMPORTANCE, shapley.shapley_importance(explainer, games)),
        Replace(
            RECOMMENDATION_BREAKDOWN,
            shapley.compute_recommendation_shap_values(model, explainer, games),
        ),
    )
    return store


def tune_from_sheets(
    spark: SparkSession,
    landing: str,
    output: str,
    base: BoostingParams = BoostingParams(),
) -> TableStore:
    """Cross-validate hyperparameters, refit and save the best model, and publish `tuning`."""
    store = TableStore(spark, output)
    train_df = load_and_split_sheets(spark, landing, base.seed).filter(
        "split = 'train'"
    )
    trials = cross_validate(train_df, base)
    rows = [
        (
            trial.settings.max_depth,
            round(100 * trial.settings.learning_rate),
            trial.games,
            trial.mae,
            trial.baseline_mae,
            trial is trials[0],
        )
        for trial in trials
    ]
    schema = """max_depth int, rate_percent int, scored_rows bigint, cv_mae double,
        baseline_mae double, best boolean"""
    if trials:
        save_model(_fit_with_checkpoint(train_df, store, trials[0].settings), store)
    store.commit(Replace("tuning", create_local_df(spark, rows, schema)))
    return store


def save_model(model: RatingModel, store: TableStore) -> None:
    """Write the model to the store's folder, then commit it as the current version."""
    folder = f"{_MODEL_NAME}/{uuid.uuid4().hex}"
    model.save(store.spark, f"{store.folder}/{folder}")
    store.commit(marks={_MODEL_NAME: folder})


def load_model(store: TableStore) -> RatingModel:
    """Load the most recently saved model from the store."""
    folder = store.mark(_MODEL_NAME)
    if folder is None:
        raise LookupError(f"No rating model has been saved in {store.folder}")
    return RatingModel.load(store.spark, f"{store.folder}/{folder}")


def _prepare_games_with_checkpoint(
    landing: str, store: TableStore, keep: bool
) -> DataFrame:
    """Return cleaned games without text columns, checkpointing them for reuse if `keep` is set."""
    spark = store.spark
    checkpoint_store = TableStore(spark, f"{store.folder}/{_MODEL_GAMES_TABLE}")
    sheets_fingerprint = fingerprint(spark, get_table_path(landing, schemas.SHEETS))
    if checkpoint_store.mark(_MODEL_GAMES_TABLE) == sheets_fingerprint:
        return checkpoint_store.read(_MODEL_GAMES_TABLE)
    games = prepare_games(Lake(spark, landing).sheets).drop(*TEXT_COLUMNS)
    if keep:
        checkpoint_store.commit(
            Replace(_MODEL_GAMES_TABLE, games),
            marks={_MODEL_GAMES_TABLE: sheets_fingerprint},
        )
    return games


def _fit_with_checkpoint(
    games: DataFrame,
    store: TableStore,
    settings: BoostingParams,
    extra_features: Sequence[str] = (),
) -> RatingModel | None:
    train_df = games.filter("split = 'train'")
    checkpoint_path = f"{store.folder}/{_CHECKPOINT_NAME}"
    return rating.fit_rating_model(
        train_df, settings, extra_features, progress=checkpoint_path
    )
