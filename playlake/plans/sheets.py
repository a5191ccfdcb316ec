"""Publish a backfilled copy of the manually maintained sheets."""

from pyspark.sql import DataFrame, SparkSession

from playlake.lake import Lake
from playlake.operators.app_matching import best_link_match
from playlake.operators.backfill import backfill_from_catalog, backfill_game_ids
from playlake.sources.scratch import release_materialized, materialize, materialize_all
from playlake.sources.store import Replace, TableStore

BACKFILLED_SHEETS = "mended_sheets"
UNMATCHED_SHEETS = "sheets_without_game"


def mend_sheets(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Backfill the sheets' missing game IDs, titles, descriptions and labels from the catalog.

    Publishes `mended_sheets` in the original sheet schema, and rows still missing a game ID as
    `sheets_without_game`. Returns all rows with their `id_source` and `filled_count`.
    """
    lake = Lake(spark, landing)
    catalog, links = materialize_all(
        lake.catalog_games.drop("storyline"), lake.store_links
    )
    matches = best_link_match(links, catalog)
    backfilled_df = materialize(
        backfill_from_catalog(backfill_game_ids(lake.sheets, matches, catalog), catalog)
    )
    release_materialized(catalog, links)
    sheets = backfilled_df.select(lake.sheets.columns)
    TableStore(spark, output).commit(
        Replace(BACKFILLED_SHEETS, sheets),
        Replace(UNMATCHED_SHEETS, sheets.filter("igdb_id IS NULL")),
    )
    return backfilled_df
