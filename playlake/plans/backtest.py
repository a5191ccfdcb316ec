"""Backtest point-in-time recommendations against later ratings."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession, Window
from pyspark.sql.functions import count, desc, row_number

from playlake.lake import Lake
from playlake.models import rating
from playlake.models.boosting import BoostingParams
from playlake.models.features import prepare_games, train_validation_split
from playlake.models.rating import TOP_N
from playlake.operators.sheets import GAME_KEY
from playlake.plans.refresh import GAMES_DATA, consolidate_tables, refresh_tables
from playlake.sources.scratch import temporary_copy
from playlake.sources.store import Replace, TableStore

BACKTEST = "backtest"
BACKTEST_ERROR = "backtest_error"


def backtest_recommendations(
    spark: SparkSession,
    landing: str,
    output: str,
    cut_off: datetime,
    settings: BoostingParams = BoostingParams(),
) -> TableStore:
    """Build recommendations from data landed before `cut_off` and evaluate them on current ratings.

    Writes to and returns a separate store under `output`, leaving the current tables unchanged.
    `backtest` contains the games that were unrated at the cutoff and are rated now, each with its
    `rank` among the account's candidates. `backtest_error` reports the model and baseline errors on
    those games alongside their validation errors.
    """
    backtest_path = (
        f"{output.rstrip('/')}/backtests/{cut_off.astimezone(UTC):%Y%m%dT%H%M%S}"
    )
    store = refresh_tables(spark, landing, backtest_path, landed_before=cut_off)
    consolidate_tables(
        store, Lake(spark, landing, landed_before=cut_off).current_ratings
    )
    games_df = train_validation_split(
        prepare_games(store.read(GAMES_DATA)), settings.seed
    )
    model = rating.fit_rating_model(games_df.filter("split = 'train'"), settings)

    # Each window partition is bounded by one account's game lists, which landed as single rows.
    account_window = Window.partitionBy("account_id")
    candidates_df = rating.predict_ratings(
        model, games_df.filter("split = 'unrated'")
    ).select(
        *GAME_KEY,
        "pred",
        count("*").over(account_window).alias("candidate_count"),
        row_number()
        .over(account_window.orderBy(desc("pred"), "igdb_id"))
        .alias("rank"),
    )
    newly_rated_df = candidates_df.join(
        Lake(spark, landing).current_ratings, list(GAME_KEY)
    )
    outcomes_df = rating.with_baseline(newly_rated_df, games_df).selectExpr(
        *(*GAME_KEY, "personal_rating AS later_rating", "pred", "baseline"),
        *("candidate_count", "rank", f"rank <= {TOP_N} AS recommended"),
    )
    with temporary_copy(spark, outcomes_df) as outcomes_df:
        metrics_df = outcomes_df.selectExpr(
            """struct(count(*) AS later_rows, avg(abs(later_rating - pred)) AS later_mae,
                avg(abs(later_rating - baseline)) AS later_baseline_mae)"""
        )
        errors_df = rating.validation_error(model, games_df).withColumn(
            "later", metrics_df.scalar()
        )
        store.commit(
            Replace(BACKTEST, outcomes_df),
            Replace(
                BACKTEST_ERROR, errors_df.selectExpr("* EXCEPT (later)", "later.*")
            ),
        )
    return store
