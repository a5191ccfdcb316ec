"""Evaluate automatic matches against the games that players entered manually."""

from pyspark.sql import SparkSession

from playlake.lake import Lake
from playlake.operators.app_matching import DEFAULT_AS_OF
from playlake.operators.match_accuracy import evaluate_matches, summarize_verdicts
from playlake.operators.title_matching import with_title_game
from playlake.sources import schemas
from playlake.sources.scratch import temporary_copy
from playlake.sources.store import Replace, TableStore

MATCH_VERDICTS = "match_verdicts"
MATCH_SHARES = "match_shares"


def report_match_accuracy(
    spark: SparkSession, landing: str, output: str, as_of: int = DEFAULT_AS_OF
) -> TableStore:
    """Publish `match_verdicts` per app and console title, and `match_shares` per platform.

    The sheets serve only as ground truth for evaluation and never affect matching.
    """
    sources = schemas.OWNED_APPS, schemas.CATALOG_INDEX, schemas.PLAYED_NAMES
    lake = Lake(spark, landing, *sources, as_of=as_of)
    store = TableStore(spark, output)
    titles_df = lake.played_titles.select("ps_np_title_id", "title").dropna().distinct()
    resolved_titles_df = with_title_game(titles_df, lake.title_matches)
    with temporary_copy(
        spark, evaluate_matches(lake.resolved_apps, resolved_titles_df, lake.sheets)
    ) as verdicts_df:
        store.commit(
            Replace(MATCH_VERDICTS, verdicts_df),
            Replace(MATCH_SHARES, summarize_verdicts(verdicts_df)),
        )
    return store
