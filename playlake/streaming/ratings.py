"""Streaming jobs that aggregate ratings and score sheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.ratings import normalize_rating_log, running_game_ratings
from playlake.operators.sheets import decode_list_columns, fill_defaults
from playlake.plans.recommend import load_model
from playlake.sources import schemas
from playlake.sources.store import Append, Change, Upsert
from playlake.streaming.runner import StreamRun

GAME_RATINGS = "game_ratings"
GAME_SCORES = "game_scores"

SCORES_SCHEMA = "account_id bigint, igdb_id bigint, title string, pred double"


def track_game_ratings(run: StreamRun) -> StreamingQuery:
    """Upsert the count, mean and latest time of each game's current ratings into `game_ratings`.

    The aggregation relies only on the stream's keyed state, so micro-batches read no stored table.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [
            Upsert(GAME_RATINGS, batch_df, key=["igdb_id"], deleted="rating_count = 0")
        ]

    game_ratings_df = running_game_ratings(
        normalize_rating_log(run.read(schemas.RATINGS))
    )
    return run.publish(game_ratings_df, GAME_RATINGS, build_changes, mode="update")


def score_new_games(run: StreamRun) -> StreamingQuery:
    """Score unrated sheet rows with the store's saved model and append them to `game_scores`."""
    model = load_model(run.store)
    sheets_df = fill_defaults(decode_list_columns(run.read(schemas.SHEETS)))
    unrated_df = sheets_df.filter("igdb_id IS NOT NULL AND personal_rating IS NULL")
    scores_df = model.predict(unrated_df).select(
        "account_id", "igdb_id", "title", "pred"
    )
    return run.publish(
        scores_df, GAME_SCORES, lambda batch_df: [Append(GAME_SCORES, batch_df)]
    )
