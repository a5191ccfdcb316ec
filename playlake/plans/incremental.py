"""Incrementally merge batches into the stored tables without a full rebuild.

Each merge is a single commit and is idempotent.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, trunc, unix_micros

from playlake.functions.times import utc_day
from playlake.lake import Lake
from playlake.operators.app_matching import DEFAULT_AS_OF
from playlake.operators.history import (
    TRACKED_COLUMNS,
    catalog_observations,
    build_catalog_versions,
    observations_before,
)
from playlake.operators.pc_store import scan_owned_games
from playlake.skew import skew_join, union_all
from playlake.sources import routing, schemas
from playlake.sources.landing import read_landed
from playlake.sources.routing import FETCH_ORDER
from playlake.sources.scratch import materialize, temporary_copy
from playlake.sources.store import CommitMetadata, ReplaceGroups, TableStore, Upsert

LIBRARIES = "libraries"
CATALOG_HISTORY = "catalog_history"
APP_MATCHES = "app_matches"
_OBSERVATIONS = "catalog_observations"

_MATCH_COLUMNS = ("igdb_id", "link_count", "outcome")

# Merges one batch of raw responses into a store, writing the metadata in the same commit.
BatchMerge = Callable[[TableStore, DataFrame, CommitMetadata], None]


def merge_libraries(spark: SparkSession, landing: str, output: str) -> TableStore:
    """Merge unprocessed months of library responses into `libraries`."""
    store = TableStore(spark, output)
    merge_by_month(
        store,
        read_landed(spark, landing, schemas.OWNED),
        LIBRARIES,
        merge_library_batch,
    )
    return store


def merge_catalog(spark: SparkSession, landing: str, output: str) -> TableStore:
    """Merge unprocessed months of catalog crawls into `catalog_history`."""
    store = TableStore(spark, output)
    raw_df = read_landed(spark, landing, schemas.CATALOG_GAMES)
    merge_by_month(store, raw_df, CATALOG_HISTORY, merge_catalog_batch)
    return store


def rematch_apps(
    spark: SparkSession, landing: str, output: str, as_of: int = DEFAULT_AS_OF
) -> TableStore:
    """Update `app_matches` from all landed data."""
    store = TableStore(spark, output)
    lake = Lake(spark, landing, schemas.OWNED_APPS, schemas.CATALOG_INDEX, as_of=as_of)
    if APP_MATCHES in store.tables():
        update_app_matches(store, lake.resolved_apps)
    else:
        upsert_app_matches(store, lake.resolved_apps)
    return store


def build_library_upsert(routed_df: DataFrame) -> Upsert:
    """Build the `libraries` upsert for a batch of routed library responses.

    Each library is stored as one row with its fetch timestamp. A newer response therefore inserts,
    updates and deletes the account's games in one step. A late-arriving older response is ignored,
    even if the stored library is empty.
    """
    usable_df = routing.filter_usable_responses(routed_df, schemas.OWNED)
    libraries_df = routing.get_latest_responses(usable_df, schemas.OWNED).drop("route")
    return Upsert(LIBRARIES, libraries_df, key=["account_id"], order=FETCH_ORDER)


def read_owned_games(store: TableStore) -> DataFrame:
    """Read the stored libraries as one row per account and app, including `fetched_at`."""
    return scan_owned_games(store.read(LIBRARIES), "fetched_at")


def merge_library_batch(
    store: TableStore, raw: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Merge raw library responses into the stored libraries."""
    routed_df = routing.route_responses(
        routing.filter_by_status(raw, schemas.OWNED), schemas.OWNED
    )
    store.commit(build_library_upsert(routed_df), marks=marks)


def merge_by_month(
    store: TableStore, raw: DataFrame, table: str, merge_batch: BatchMerge
) -> None:
    """Merge raw responses into `table` in batches by UTC landing month, oldest first.

    Each merged month's row count is saved as commit metadata. A restarted run skips those months
    unless more rows have landed in them since.
    """
    monthly_counts_df = raw.groupBy(trunc(utc_day("landed_at"), "month")).count()
    for month, row_count in sorted(monthly_counts_df.collect()):
        metadata_key = f"{table}/{month:%Y-%m}"
        if store.mark(metadata_key) != row_count:
            merge_batch(
                store, raw.filter(_landed_in_month(month)), {metadata_key: row_count}
            )


def diff_libraries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify the change for each account and app between two owned-games snapshots."""
    join_keys = ["account_id", "steam_appid"]
    values_expr = "struct(title, playtime, last_played)"
    old_df = before.selectExpr(*join_keys, f"{values_expr} AS old")
    new_df = after.selectExpr(*join_keys, f"{values_expr} AS new")
    action_expr = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
        WHEN old <=> new THEN 'same' ELSE 'update' END AS action"""
    return old_df.join(new_df, join_keys, "full").selectExpr(
        *join_keys,
        action_expr,
        "old.playtime AS old_playtime",
        "new.playtime AS new_playtime",
    )


def merge_catalog_batch(
    store: TableStore, raw: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Merge raw catalog responses into `catalog_history`.

    Versions are recomputed for the games in the batch, so a late-arriving response can split,
    extend or renumber existing versions. History before the batch's earliest fetch is derived from
    the stored versions. Observations are stored sorted by time, and only those at or after that
    fetch are read.
    """
    responses_df = routing.read_usable_responses(
        raw, schemas.CATALOG_GAMES.only(*TRACKED_COLUMNS)
    )
    with temporary_copy(store.spark, catalog_observations(responses_df)) as batch_df:
        observation_dfs = [batch_df]
        if CATALOG_HISTORY in store.tables():
            (min_micros,) = batch_df.selectExpr("unix_micros(min(fetched_at))").first()
            batch_start = lit(min_micros).cast("long")
            game_ids_df = batch_df.select("igdb_id").distinct()
            recent_df, versions_df = (
                skew_join(store.read(table), game_ids_df, "igdb_id", how="left_semi")
                for table in (_OBSERVATIONS, CATALOG_HISTORY)
            )
            recent_df = recent_df.filter(col("micros") >= batch_start).drop("micros")
            observation_dfs += [
                recent_df,
                observations_before(
                    versions_df, recent_df, timestamp_micros(batch_start)
                ),
            ]
        # Use epoch microseconds: Parquet has statistics for numbers, not Spark-written timestamps.
        sorted_df = batch_df.withColumn("micros", unix_micros("fetched_at")).orderBy(
            "micros"
        )
        store.commit(
            Upsert(
                _OBSERVATIONS, sorted_df, ["igdb_id", "micros"], order=["response_id"]
            ),
            ReplaceGroups(
                CATALOG_HISTORY,
                build_catalog_versions(union_all(observation_dfs)),
                key=["igdb_id"],
            ),
            marks=marks,
        )


def upsert_app_matches(store: TableStore, resolved_df: DataFrame) -> None:
    """Upsert the resolved apps' matches into `app_matches`."""
    store.commit(
        Upsert(
            APP_MATCHES,
            resolved_df.select("steam_appid", *_MATCH_COLUMNS),
            key=["steam_appid"],
        )
    )


def update_app_matches(store: TableStore, resolved_df: DataFrame) -> DataFrame:
    """Upsert only new or changed apps into `app_matches`.

    Returns the apps whose `igdb_id` changed, with a `change_kind` of 'gained' (newly matched),
    'lost' (no longer matched) or 'moved' (matched to a different game).
    """
    match_expr = f"struct({', '.join(_MATCH_COLUMNS)})"
    existing_df = store.read(APP_MATCHES).selectExpr(
        "steam_appid", f"{match_expr} AS old"
    )
    joined_df = resolved_df.join(existing_df, "steam_appid", "left")
    changed_df = materialize(joined_df.filter(f"NOT old <=> {match_expr}"))
    upsert_app_matches(store, changed_df)
    return changed_df.filter("NOT old.igdb_id <=> igdb_id").selectExpr(
        "steam_appid",
        "old.igdb_id AS old_igdb_id",
        "igdb_id AS new_igdb_id",
        "IF(old.igdb_id IS NULL, 'gained', IF(igdb_id IS NULL, 'lost', 'moved')) AS change_kind",
    )


def _landed_in_month(month: date) -> Column:
    """Build a range predicate on `landed_at` so the scan can skip other months' files."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (col("landed_at") >= start) & (col("landed_at") < end)
