"""Queries that run batch jobs, each writing its tables to a new scratch folder.

To persist the tables, call the job in `playlake.plans` with your own output folder.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from playlake.lake import Lake
from playlake.operators.app_matching import resolve_apps
from playlake.plans import (
    accounts,
    catch_up,
    crawl,
    export,
    incremental,
    legacy,
    refresh,
)
from playlake.queries.flat import flatten_array_columns
from playlake.skew import union_all
from playlake.sources import schemas
from playlake.sources.landing import read_landed
from playlake.sources.scratch import materialize, create_scratch_folder
from playlake.sources.store import TableStore

# Incremental queries use the data that landed before this cutoff as their initial load.
FIRST_LOAD_END = datetime(2024, 4, 1, tzinfo=UTC)

# The account refresh updates accounts with a response that landed at or after this timestamp.
LAST_FULL_REFRESH = datetime(2024, 6, 24, tzinfo=UTC)


def refresh_all_tables(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild the five tables; return their sizes and those of the rejects and violations."""
    return refresh.compute_table_sizes(
        refresh.refresh_tables(spark, landing, create_scratch_folder(spark))
    )


def refresh_accounts(
    spark: SparkSession, landing: str, last_full_refresh: datetime = LAST_FULL_REFRESH
) -> DataFrame:
    """Refresh accounts with new responses and count the rows added and removed per account."""
    output = create_scratch_folder(spark)
    store = refresh.refresh_tables(
        spark, landing, output, landed_before=last_full_refresh
    )
    baseline = {table: store.read(table) for table in accounts.COMPARED_TABLES}
    updated_accounts = accounts.accounts_landed_since(spark, landing, last_full_refresh)
    accounts.refresh_accounts(spark, landing, output, updated_accounts)
    return accounts.count_row_changes(
        baseline, {table: store.read(table) for table in baseline}
    )


def catch_up_tables(
    spark: SparkSession, landing: str, last_full_refresh: datetime = LAST_FULL_REFRESH
) -> DataFrame:
    """Apply all newly landed data to the tables and count rows added and removed per account."""
    output = create_scratch_folder(spark)
    store = refresh.refresh_tables(
        spark, landing, output, landed_before=last_full_refresh
    )
    baseline = {table: store.read(table) for table in accounts.COMPARED_TABLES}
    catch_up.catch_up(spark, landing, output, since=last_full_refresh)
    return accounts.count_row_changes(
        baseline, {table: store.read(table) for table in baseline}
    )


def publish_current_tables(
    spark: SparkSession, landing: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Return published table sizes after an initial load, a console refresh and a full refresh."""
    output, sizes = create_scratch_folder(spark), []
    run_options = (
        {"landed_before": first_load_end},
        {"tables": ["ps_played_titles"]},
        {},
    )
    for run_number, options in enumerate(run_options, start=1):
        run_sizes = refresh.compute_table_sizes(
            refresh.publish_tables(spark, landing, output, **options)
        )
        sizes.append(
            materialize(run_sizes).selectExpr(f"{run_number} AS run_number", "*")
        )
    return union_all(sizes)


def legacy_table_import(spark: SparkSession, landing: str) -> DataFrame:
    """Import legacy database dumps and report how they differ from refreshed tables."""
    return flatten_array_columns(
        legacy.import_dumps(spark, landing, create_scratch_folder(spark)).read(
            legacy.DIFFERENCES
        )
    )


def refresh_library(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild and return the PC libraries, with achievement progress and store-page data."""
    return _refresh_single_table(spark, landing, "steam_library")


def refresh_wishlist(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild and return the wishlists, with store-page data, using the library schema."""
    return _refresh_single_table(spark, landing, "steam_wishlist")


def refresh_played_titles(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild and return the console titles, with playtime, dates and trophies."""
    return _refresh_single_table(spark, landing, "ps_played_titles")


def refresh_id_mapping(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild and return each account's crosswalk of games, store apps and console titles."""
    return _refresh_single_table(spark, landing, "id_mapping")


def refresh_catalog_data(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild and return the catalog data for every game in the crosswalk."""
    return _refresh_single_table(spark, landing, "igdb_data")


def consolidate_games(spark: SparkSession, landing: str) -> DataFrame:
    """Merge both platforms, the catalog and the ratings into one row per account and game."""
    store = refresh.consolidate_landing(spark, landing, create_scratch_folder(spark))
    return flatten_array_columns(store.read(refresh.GAMES_DATA))


def export_flat_tables(spark: SparkSession, landing: str) -> DataFrame:
    """Refresh the tables, export them as validated flat files and count the exported labels."""
    store = refresh.refresh_tables(spark, landing, create_scratch_folder(spark))
    return export.label_counts(
        export.export_tables(store, create_scratch_folder(spark))
    )


def response_routing(spark: SparkSession, landing: str) -> DataFrame:
    """Classify landed responses as kept, skipped or failed, with reasons; quarantine failures."""
    return crawl.route_landing(spark, landing, create_scratch_folder(spark)).read(
        "routing"
    )


def refetch_worklist(spark: SparkSession, landing: str) -> DataFrame:
    """List the requests needed to complete the crawl, with their failed attempts so far."""
    return crawl.plan_refetch(spark, landing, create_scratch_folder(spark)).read(
        "refetch_worklist"
    )


def landing_compaction(spark: SparkSession, landing: str) -> DataFrame:
    """Compact the achievement responses and reconcile row counts by landing date."""
    return crawl.compact_landing(spark, landing, create_scratch_folder(spark)).read(
        "compaction_report"
    )


def library_merge(
    spark: SparkSession, landing: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Load the libraries, merge later data by month and report the changes to each owned app."""
    store = TableStore(spark, create_scratch_folder(spark))
    initial_load, increments = _split_at_timestamp(
        read_landed(spark, landing, schemas.OWNED), first_load_end
    )
    incremental.merge_library_batch(store, initial_load)
    baseline = incremental.read_owned_games(store)
    incremental.merge_by_month(
        store, increments, incremental.LIBRARIES, incremental.merge_library_batch
    )
    return incremental.diff_libraries(baseline, incremental.read_owned_games(store))


def catalog_history(
    spark: SparkSession, landing: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Return each game's name, category and rating history after an initial load and a merge."""
    store = TableStore(spark, create_scratch_folder(spark))
    for batch in _split_at_timestamp(
        read_landed(spark, landing, schemas.CATALOG_GAMES), first_load_end
    ):
        incremental.merge_catalog_batch(store, batch)
    return store.read(incremental.CATALOG_HISTORY)


def app_resolution_changes(
    spark: SparkSession, landing: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Return apps whose matched game changed in later catalog crawls, with account counts."""
    initial_lake = Lake(
        spark, landing, schemas.CATALOG_INDEX, landed_before=first_load_end
    )
    current_lake = Lake(spark, landing, schemas.CATALOG_INDEX, schemas.OWNED_APPS)
    account_count = expr("count(DISTINCT account_id) AS account_count")
    apps = materialize(
        current_lake.store_titles.groupBy("steam_appid").agg(account_count)
    )
    store = TableStore(spark, create_scratch_folder(spark))
    incremental.upsert_app_matches(store, resolve_apps(apps, initial_lake.app_matches))
    changes = incremental.update_app_matches(
        store, resolve_apps(apps, current_lake.app_matches)
    )
    return changes.join(apps, "steam_appid")


def _refresh_single_table(spark: SparkSession, landing: str, table: str) -> DataFrame:
    return flatten_array_columns(
        refresh.refresh_tables(
            spark, landing, create_scratch_folder(spark), [table]
        ).read(table)
    )


def _split_at_timestamp(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("landed_at") < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
