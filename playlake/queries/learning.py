"""Queries for game sheet cleaning, feature engineering, and model training and evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlake.lake import Lake
from playlake.models import (
    collaborative,
    diagnostics,
    features,
    genres,
    rating,
    shapley,
    text,
)
from playlake.models.boosting import BoostingParams
from playlake.models.personal import fit_personal_models
from playlake.models.rating import RatingModel
from playlake.models.segments import segment_accounts
from playlake.models.title_matcher import learn_title_matches
from playlake.operators import sheets
from playlake.plans import recommend, refresh
from playlake.plans.backtest import BACKTEST, backtest_recommendations
from playlake.plans.recommend import load_and_split_sheets
from playlake.plans.sheets import mend_sheets
from playlake.queries.flat import flatten_array_columns
from playlake.sources import schemas
from playlake.sources.scratch import materialize, create_scratch_folder
from playlake.sources.store import Replace, TableStore

# Ratings at or after this timestamp are held out to evaluate the collaborative filtering model.
HOLDOUT_START = datetime(2024, 6, 15, tzinfo=UTC)

# Backtest predictions use only data that landed before this timestamp.
BACKTEST_CUTOFF = datetime(2024, 5, 1, tzinfo=UTC)

_RATED_GAME_COLUMNS = ("account_id", "igdb_id", "split", "personal_rating")


def decode_label_lists(spark: SparkSession, landing: str) -> DataFrame:
    """Parse each distinct serialized list in the sheets and normalize its labels."""
    return flatten_array_columns(sheets.profile_list_texts(Lake(spark, landing).sheets))


def games_data_clean(spark: SparkSession, landing: str) -> DataFrame:
    """Clean the sheets to one row per account and game, and report invalid rows."""
    raw_df = Lake(spark, landing).sheets
    store = TableStore(spark, create_scratch_folder(spark))
    store.commit(
        Replace("games", sheets.clean_games(raw_df)),
        Replace("sheet_problems", sheets.find_sheet_problems(raw_df)),
    )
    return flatten_array_columns(store.read("games"))


def sheet_problems(spark: SparkSession, landing: str) -> DataFrame:
    """Return sheet rows that need manual correction for a missing game ID or malformed list."""
    problems = sheets.find_sheet_problems(Lake(spark, landing).sheets)
    return problems.select("problem", *sheets.GAME_KEY, "title", *sheets.LABEL_COLUMNS)


def sheet_catalog_backfill(spark: SparkSession, landing: str) -> DataFrame:
    """Backfill the sheets' missing game IDs, titles, descriptions and labels from the catalog."""
    backfilled_df = sheets.decode_list_columns(
        mend_sheets(spark, landing, create_scratch_folder(spark))
    )
    id_columns = (*sheets.GAME_KEY, "id_source", "steam_appid", "ps_np_title_id")
    return flatten_array_columns(
        backfilled_df.select(
            *id_columns, "title", "description", *sheets.LABEL_COLUMNS, "filled_count"
        )
    )


def games_data_dedupe(spark: SparkSession, landing: str) -> DataFrame:
    """Deduplicate games that an account lists with identical values under different IDs."""
    return flatten_array_columns(
        sheets.report_duplicates(sheets.clean_games(Lake(spark, landing).sheets))
    )


def label_vocabulary(spark: SparkSession, landing: str) -> DataFrame:
    """Return the rating model's platform and tag vocabulary, with indices and counts."""
    games = sheets.dedupe_games(sheets.clean_games(Lake(spark, landing).sheets))
    return features.build_label_vocabulary(games)


def multi_hot_features(spark: SparkSession, landing: str) -> DataFrame:
    """Return each game's numeric features, multi-hot platform and tag indices, and rating."""
    games = features.prepare_games(Lake(spark, landing).sheets)
    return flatten_array_columns(
        features.multi_hot_encode(games, features.build_label_vocabulary(games))
    )


def train_validation_split(spark: SparkSession, landing: str) -> DataFrame:
    """Return an 80/20 train/validation split of rated games, along with the unrated games."""
    return load_and_split_sheets(spark, landing).select(
        "account_id", "igdb_id", "personal_rating", "split"
    )


def rating_model_validation(spark: SparkSession, landing: str) -> DataFrame:
    """Return the boosted model's prediction and the training mean baseline for each rated game."""
    model, games = _fit_default_model(spark, landing)
    predictions = rating.predict_ratings(model, games.filter("split != 'unrated'"))
    return rating.with_baseline(predictions.select(*_RATED_GAME_COLUMNS, "pred"), games)


def rating_model_error(spark: SparkSession, landing: str) -> DataFrame:
    """Return the boosted model's dataset sizes and mean absolute error on the validation split."""
    return rating.validation_error(*_fit_default_model(spark, landing))


def rating_error_by_label(spark: SparkSession, landing: str) -> DataFrame:
    """Return the boosted model's error for each tag and platform, including rare ones."""
    return rating.error_by_label(*_fit_default_model(spark, landing))


def top_features(spark: SparkSession, landing: str) -> DataFrame:
    """Return the boosted model's top 25 features by importance."""
    return rating.top_features(*_fit_default_model(spark, landing))


def permutation_importance(spark: SparkSession, landing: str) -> DataFrame:
    """Compute permutation importance to show which features generalize and which overfit."""
    return diagnostics.permutation_importance(*_fit_default_model(spark, landing))


def shapley_importance(spark: SparkSession, landing: str) -> DataFrame:
    """Return the magnitude and direction of each feature's SHAP contribution, in rating points."""
    model, games = _fit_default_model(spark, landing)
    explainer = shapley.Explainer.of(model, games.filter("split = 'train'"))
    return shapley.shapley_importance(explainer, games)


def resumable_model_training(spark: SparkSession, landing: str) -> DataFrame:
    """Stop training halfway, resume from the checkpoint, and return the training curve."""
    output = create_scratch_folder(spark)
    recommend.train_from_sheets(
        spark, landing, output, stop_after=BoostingParams.trees // 2
    )
    recommend.train_from_sheets(spark, landing, output)
    return TableStore(spark, output).read(recommend.TRAINING_CURVE)


def early_stopped_training(spark: SparkSession, landing: str) -> DataFrame:
    """Return the training curve with early stopping after ten rounds without improvement."""
    output = create_scratch_folder(spark)
    recommend.train_from_sheets(spark, landing, output, BoostingParams(patience=10))
    return TableStore(spark, output).read(recommend.TRAINING_CURVE)


def updated_model_validation(
    spark: SparkSession, landing: str, cut_off: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Train on ratings before `cut_off` and return predictions before and after a model update."""
    store = refresh.consolidate_landing(spark, landing, create_scratch_folder(spark))
    games = features.train_validation_split(
        features.prepare_games(store.read(refresh.GAMES_DATA))
    )
    is_recent = (col("rated_at") >= cut_off).alias("recent")
    recency_flags = Lake(spark, landing).current_ratings.select(
        *sheets.GAME_KEY, is_recent
    )
    rated_games = games.filter("split != 'unrated'").drop(*sheets.TEXT_COLUMNS)
    games = materialize(rated_games.join(recency_flags, list(sheets.GAME_KEY)))
    train_df = games.filter("split = 'train'")
    initial_model = rating.fit_rating_model(train_df.filter("NOT recent"))
    updated_model = rating.update_rating_model(initial_model, train_df)
    predictions = rating.predict_before_and_after(initial_model, updated_model, games)
    return predictions.select(*_RATED_GAME_COLUMNS, "recent", "earlier_pred", "pred")


def recommend_games(spark: SparkSession, landing: str) -> DataFrame:
    """Recommend each account's top 25 unrated games from the sheets."""
    store = recommend.recommend_from_sheets(
        spark, landing, create_scratch_folder(spark)
    )
    return store.read("recommendations")


def refresh_and_recommend(spark: SparkSession, landing: str) -> DataFrame:
    """Recommend each account's top 25 unrated games from raw responses and the rating log."""
    store = recommend.refresh_and_recommend(
        spark, landing, create_scratch_folder(spark)
    )
    return store.read("recommendations")


def recommendation_backtest(
    spark: SparkSession, landing: str, cut_off: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Return point-in-time predictions as of `cut_off` for games rated since then."""
    return backtest_recommendations(
        spark, landing, create_scratch_folder(spark), cut_off
    ).read(BACKTEST)


def recommendation_reasons(spark: SparkSession, landing: str) -> DataFrame:
    """Return the three features that most increase each recommended game's predicted rating."""
    model, games = _fit_default_model(spark, landing)
    recommendations = rating.top_recommendations(rating.predict_ratings(model, games))
    return rating.explain_recommendations(
        model, recommendations, games.filter("split = 'train'")
    )


def recommendation_breakdown(spark: SparkSession, landing: str) -> DataFrame:
    """Decompose each recommended game's predicted rating into a baseline and exact SHAP values."""
    model, games = _fit_default_model(spark, landing)
    explainer = shapley.Explainer.of(model, games.filter("split = 'train'"))
    return shapley.compute_recommendation_shap_values(model, explainer, games)


def rating_model_tuning(spark: SparkSession, landing: str) -> DataFrame:
    """Cross-validate four depth and learning rate combinations, and save the best model."""
    return recommend.tune_from_sheets(
        spark, landing, create_scratch_folder(spark)
    ).read("tuning")


def playtime_weighted_model(spark: SparkSession, landing: str) -> DataFrame:
    """Score rated games with a model trained using playtime-based sample weights."""
    games = load_and_split_sheets(spark, landing).filter("split != 'unrated'")
    games = games.withColumn("weight", features.playtime_weight())
    model = rating.fit_rating_model(games.filter("split = 'train'"), weight="weight")
    return rating.predict_ratings(model, games).select(
        *_RATED_GAME_COLUMNS, "weight", "pred"
    )


def personal_rating_models(spark: SparkSession, landing: str) -> DataFrame:
    """Return predictions and ranks from per-account models, and report errors and top features."""
    results = fit_personal_models(features.prepare_games(Lake(spark, landing).sheets))
    TableStore(spark, create_scratch_folder(spark)).commit(
        Replace("personal_errors", results.errors),
        Replace("personal_features", results.features),
    )
    return results.predictions


def personal_top_features(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top 25 features by importance for each account's rating model."""
    return fit_personal_models(
        features.prepare_games(Lake(spark, landing).sheets)
    ).features


def description_rating_model(spark: SparkSession, landing: str) -> DataFrame:
    """Predict ratings from description, title and labels only, to support cold-start games."""
    return text.predict_from_descriptions(load_and_split_sheets(spark, landing))


def missing_genre_prediction(spark: SparkSession, landing: str) -> DataFrame:
    """Predict a genre for each catalog game from its summary, themes and keywords."""
    catalog_source = schemas.CATALOG_GAMES.only(
        "summary", "genres", "themes", "keywords"
    )
    return flatten_array_columns(
        genres.predict_genres(Lake(spark, landing, catalog_source).catalog_games)
    )


def collaborative_ratings(
    spark: SparkSession, landing: str, hold_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict held-out ratings using collaborative filtering on all earlier ratings."""
    ratings = Lake(spark, landing).current_ratings
    is_train = col("rated_at") < hold_out_from
    return collaborative.predict_later_ratings(
        ratings.filter(is_train), ratings.filter(~is_train)
    )


def playtime_recommendations(spark: SparkSession, landing: str) -> DataFrame:
    """Recommend 25 apps per active account using collaborative filtering on playtime.

    `hit` flags the account's most recently played app, which is held out from training.
    """
    owned_apps = materialize(Lake(spark, landing).owned_games.drop("title"))
    owned_apps = materialize(collaborative.hold_out_latest_plays(owned_apps))
    holdout_df = owned_apps.filter("hidden").drop("playtime")
    recommendations = collaborative.recommend_apps(
        owned_apps.filter("NOT hidden"), holdout_df.select("account_id")
    )
    return recommendations.join(
        holdout_df, ["account_id", "steam_appid"], "left"
    ).selectExpr(
        "account_id", "rank", "steam_appid", "score", "hidden IS NOT NULL AS hit"
    )


def taste_segments(spark: SparkSession, landing: str) -> DataFrame:
    """Cluster accounts into eight segments by the tags of the apps they own."""
    lake = Lake(spark, landing, schemas.OWNED_APPS)
    return segment_accounts(lake.owned_games, lake.app_tags)


def learned_title_matcher(spark: SparkSession, landing: str) -> DataFrame:
    """Predict each linked app's catalog game from its title alone, with a confidence score."""
    lake = Lake(spark, landing, schemas.OWNED_TITLES, schemas.CATALOG_INDEX)
    linked_apps = lake.resolved_apps.selectExpr(
        "steam_appid", "title", "igdb_id AS linked_id"
    ).dropna()
    return learn_title_matches(linked_apps, lake.catalog_games)


def _fit_default_model(
    spark: SparkSession, landing: str
) -> tuple[RatingModel | None, DataFrame]:
    games = load_and_split_sheets(spark, landing)
    return rating.fit_rating_model(games.filter("split = 'train'")), games
