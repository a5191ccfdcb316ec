"""Rebuild the five stored tables and the consolidated table from raw responses."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from playlake.lake import Lake
from playlake.operators import crosswalk, pc_store
from playlake.operators.app_matching import DEFAULT_AS_OF, with_app_game
from playlake.operators.console import enrich_trophies
from playlake.operators.consolidate import build_games_data
from playlake.operators.constraints import require_empty, require_unique
from playlake.operators.title_matching import with_title_game
from playlake.session import run_concurrently, create_local_df
from playlake.skew import union_all
from playlake.sources import schemas
from playlake.sources.accounts import allow_bucketed_joins
from playlake.sources.named_folders import FolderPerTableStore
from playlake.sources.schemas import Source
from playlake.sources.scratch import materialize
from playlake.sources.store import CommitMetadata, Replace, Sharding, TableStore

TABLES = tuple(schemas.STORED_SCHEMAS)
PUBLISHED_TABLES = (*TABLES, "rejects", "violations")
STEAM_TABLES = ("steam_library", "steam_wishlist")
GAMES_DATA = "games_data"

# Metadata key for the high-water mark: the landing time, in epoch microseconds, up to which the
# stored tables are complete.
CATCH_UP_MARKER = "caught_up"

# Tables and reports that are sharded and sorted by account.
ACCOUNT_KEYED_TABLES = (
    *("steam_library", "steam_wishlist", "ps_played_titles", "id_mapping"),
    *("violations", "apps_without_stats", "title_games"),
)

MAPPING_SOURCES = (
    schemas.OWNED_TITLES,
    schemas.WISHLIST,
    schemas.ACHIEVEMENT_COUNTS,
    schemas.PLAYED_NAMES,
    schemas.CATALOG_INDEX,
    schemas.CATALOG_LINKS,
    schemas.TITLE_SEARCHES,
)
_SOURCES_BY_TABLE = {
    "steam_library": (schemas.OWNED, schemas.ACHIEVEMENT_COUNTS, schemas.STORE_PAGES),
    "steam_wishlist": (schemas.WISHLIST, schemas.STORE_PAGES),
    "ps_played_titles": (schemas.PLAYED, schemas.TROPHIES),
    "id_mapping": MAPPING_SOURCES,
    "igdb_data": (*MAPPING_SOURCES, schemas.CATALOG_GAMES),
}


class RebuildResult(NamedTuple):
    """Rebuilt `tables` and reports by name, `rejects` by source, and `violations` by table."""

    tables: dict[str, DataFrame]
    rejects: dict[str, DataFrame]
    violations: dict[str, DataFrame]
    sharding: Sharding


def refresh_tables(
    spark: SparkSession,
    landing: str,
    output: str,
    tables: Sequence[str] = TABLES,
    strict: bool = False,
    as_of: int = DEFAULT_AS_OF,
    landed_before: datetime | None = None,
    marks: CommitMetadata | None = None,
) -> TableStore:
    """Rebuild `tables` from the landing folder and publish them atomically to the output folder.

    Each source is parsed once. The run also publishes `rejects` (failed responses with their
    bodies), `violations` (accounts excluded for violating table constraints) and, when the related
    tables are rebuilt, `apps_without_stats`, `unmatched`, `title_games`, `mapped_games` and
    `uncatalogued`. Rejects and violations from sources the run does not read are preserved.
    A failed run leaves the previous tables in place and is safe to retry.

    Args:
        spark: The Spark session.
        landing: Path to the landing folder.
        output: Path to the table store.
        tables: Which of the five tables to rebuild.
        strict: Raise `DataQualityError` on any reject or violation, before writing to `output`.
        as_of: The release date assumed for undated games, in epoch seconds.
        landed_before: Exclude data that arrived at or after this timestamp.
        marks: Progress metadata to commit with the tables.
    """
    store = TableStore(spark, output)
    result = rebuild_tables(
        spark, landing, tables, strict, as_of=as_of, landed_before=landed_before
    )
    changes = [
        Replace(
            name, df, sharding=result.sharding if name in ACCOUNT_KEYED_TABLES else None
        )
        for name, df in _build_refresh_outputs(store, result).items()
    ]
    if landed_before:
        marks = {**(marks or {}), CATCH_UP_MARKER: None}
    with allow_bucketed_joins(spark):
        store.commit(*changes, marks=marks)
    return store


def publish_tables(
    spark: SparkSession,
    landing: str,
    output: str,
    tables: Sequence[str] = TABLES,
    strict: bool = False,
    as_of: int = DEFAULT_AS_OF,
    landed_before: datetime | None = None,
) -> FolderPerTableStore:
    """Refresh `tables` as plain Parquet folders, named after each table, for external tools.

    See `refresh_tables` for the arguments. The only reports are `rejects` and `violations`.
    """
    store = FolderPerTableStore(spark, output)
    options = {"as_of": as_of, "landed_before": landed_before}
    result = rebuild_tables(
        spark, landing, tables, strict, crosswalk_reports=False, **options
    )
    table_dfs = _build_refresh_outputs(store, result)
    with allow_bucketed_joins(spark):
        store.commit(
            *(
                Replace(name, df)
                for name, df in table_dfs.items()
                if name in PUBLISHED_TABLES
            )
        )
    return store


def rebuild_tables(
    spark: SparkSession,
    landing: str,
    tables: Sequence[str],
    strict: bool,
    crosswalk_reports: bool = True,
    **options,
) -> RebuildResult:
    """Stage the required sources in a `Lake` with `options` and build DataFrames for `tables`.

    Write the results inside `allow_bucketed_joins`. If `strict`, raise on any reject or violation.
    Disable `crosswalk_reports` for jobs that do not store any `id_mapping` reports.
    """
    sources = get_required_sources(tables)
    lake = Lake.staged(spark, landing, *sources, **options)
    sources_to_validate = [
        source for source in sources if source.is_per_account or not lake.accounts
    ]
    rejects = {source.name: lake.rejects(source) for source in sources_to_validate}
    violations = validate_sources(lake, rejects, strict)

    table_dfs = build_platform_tables(lake, tables)
    if "id_mapping" in tables or "igdb_data" in tables:
        table_dfs |= build_mapping_tables(lake, tables, crosswalk_reports)
    conformed_dfs = {
        name: conform_to_schema(name, df) for name, df in table_dfs.items()
    }
    return RebuildResult(
        conformed_dfs, rejects, violations, Sharding("account_id", lake.buckets)
    )


def resolve_platform_rows(
    read_table: Callable[[str], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the refreshed PC store and console rows with `igdb_id` resolved per account.

    Accounts refreshed at different times may map the same app to different games. Console rows
    are joined on title because a single title ID can have two names.
    """
    join_keys = ["account_id", "steam_appid"]
    app_games = (
        read_table("id_mapping").select(*join_keys, "igdb_id").dropna().distinct()
    )
    apps = (
        read_table("steam_library")
        .unionByName(read_table("steam_wishlist"))
        .join(app_games, join_keys, "left")
    )
    return apps, read_table("ps_played_titles").join(
        read_table("title_games"), ["account_id", "title"], "left"
    )


def consolidate_tables(
    store: TableStore, ratings: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Publish `games_data`, one row per account and game, from the store's refreshed tables."""
    # Repartition each table by account once so downstream joins and aggregations reuse the shuffle.
    apps, titles = resolve_platform_rows(
        lambda table: store.read(table).repartition("account_id")
    )
    pages = store.read("steam_library").unionByName(store.read("steam_wishlist"))
    page_hash = xxhash64("all_reviews_percent", "tags")
    catalog = store.read("igdb_data")
    apps = apps.withColumn("page", page_hash)
    pages = pages.withColumn("page", page_hash)
    games = build_games_data(
        apps, titles, pages, catalog, ratings.repartition("account_id")
    )
    store.commit(
        Replace(GAMES_DATA, games, audit=_require_one_row_per_game), marks=marks
    )


def consolidate_landing(
    spark: SparkSession, landing: str, output: str, as_of: int = DEFAULT_AS_OF
) -> TableStore:
    """Publish `games_data`, one row per account and game, directly from the landing folder."""
    lake = Lake.staged(spark, landing, *get_required_sources(TABLES), as_of=as_of)
    lake.stage_matches()
    titles = enrich_trophies(lake.console_rows, lake.trophy_totals)
    games = build_games_data(
        lake.by_account(with_app_game(lake.store_rows, lake.app_matches)),
        lake.by_account(with_title_game(titles, lake.title_matches)),
        lake.store_pages,
        lake.catalog_games,
        lake.by_account(lake.current_ratings),
    )
    store = TableStore(spark, output)
    store.commit(Replace(GAMES_DATA, games, audit=_require_one_row_per_game))
    return store


def compute_table_sizes(
    store: TableStore | FolderPerTableStore, tables: Sequence[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Return each stored table's row count and, where applicable, distinct account count."""
    table_dfs = {name: store.read(name) for name in tables}
    # Add one placeholder row per table, excluded from the counts, so empty tables are listed too.
    placeholder_rows = [
        (name, "account_id" in df.columns, None) for name, df in table_dfs.items()
    ]
    schema = "table_name string, has_accounts boolean, account_id bigint"
    parts = [create_local_df(store.spark, placeholder_rows, schema)]
    for name, df in table_dfs.items():
        account_columns = [column for column in df.columns if column == "account_id"]
        parts.append(df.select(lit(name).alias("table_name"), *account_columns))
    return (
        union_all(parts)
        .groupBy("table_name")
        .agg(
            expr("count(*) - 1 AS row_count"),
            expr(
                "IF(any(has_accounts), count(DISTINCT account_id), NULL) AS account_count"
            ),
        )
    )


def get_required_sources(tables: Sequence[str]) -> list[Source]:
    """Return the sources required by `tables`, using the widest requested projection of each."""
    required_sources = [
        source for table in tables for source in _SOURCES_BY_TABLE[table]
    ]
    sorted_sources = sorted(required_sources, key=lambda source: len(source.fields))
    return list({source.name: source for source in sorted_sources}.values())


def validate_sources(
    lake: Lake, rejects: dict[str, DataFrame], strict: bool
) -> dict[str, DataFrame]:
    """Return constraint violations by table for the sources in `rejects`.

    If `strict`, raise on any reject or violation.
    """
    violations = {}
    if schemas.OWNED.name in rejects:
        violations["steam_library"] = lake.library_violations
    if schemas.WISHLIST.name in rejects:
        lake.stage_wishlist_violations()
        violations["steam_wishlist"] = lake.wishlist_violations
    if schemas.PLAYED.name in rejects:
        violations["ps_played_titles"] = lake.console_violations
    if strict:
        require_empty(union_all(rejects.values()).drop("body"), "Some responses failed")
        require_empty(
            union_all(violations.values()), "Some accounts break a table's rules"
        )
    return violations


def build_platform_tables(lake: Lake, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Build the requested PC store and console tables and their associated report."""
    table_dfs = {}
    if "steam_library" in tables:
        owned_apps = lake.library_rows.selectExpr("*", "true AS owned")
        table_dfs["steam_library"] = pc_store.enrich_store_pages(
            owned_apps, lake.store_pages
        )
        skipped_apps = lake.sound_library_rows.filter("skipped")
        table_dfs["apps_without_stats"] = skipped_apps.select(
            "account_id", "steam_appid", "title"
        )
    if "steam_wishlist" in tables:
        wishlist_apps = pc_store.align_wishlist(lake.wishlist_rows)
        table_dfs["steam_wishlist"] = pc_store.enrich_store_pages(
            wishlist_apps, lake.store_pages
        )
    if "ps_played_titles" in tables:
        table_dfs["ps_played_titles"] = enrich_trophies(
            lake.console_rows, lake.trophy_totals
        )
    return table_dfs


def build_mapping_tables(
    lake: Lake, tables: Sequence[str], crosswalk_reports: bool = True
) -> dict[str, DataFrame]:
    """Build the requested crosswalk and catalog tables and their associated reports."""
    apps = lake.store_apps
    titles = lake.console_rows.select("account_id", "ps_np_title_id", "title")
    lake.stage_matches()
    resolved_dfs = with_app_game(apps, lake.app_matches), with_title_game(
        titles, lake.title_matches
    )
    with allow_bucketed_joins(lake.spark):
        apps, titles = run_concurrently(lake.spark, lake.bucketed, resolved_dfs)
    table_dfs, mapped_dfs = {}, [apps, titles]
    if "id_mapping" in tables:
        table_dfs["id_mapping"] = crosswalk.build_crosswalk(apps, titles)
    if "id_mapping" in tables and crosswalk_reports:
        table_dfs["unmatched"] = crosswalk.report_unmatched(apps, titles)
        table_dfs["title_games"] = (
            titles.select("account_id", "title", "igdb_id").dropna().distinct()
        )
        table_dfs["mapped_games"] = crosswalk.count_accounts_per_game(apps, titles)
    if "igdb_data" in tables:
        require_unique(lake.catalog_games, "igdb_id")
        if "mapped_games" in table_dfs:
            # This report lists every mapped game, so reuse it to avoid rescanning account rows.
            table_dfs["mapped_games"] = materialize(table_dfs["mapped_games"])
            mapped_dfs = [table_dfs["mapped_games"]]
        game_ids = crosswalk.distinct_game_ids(*mapped_dfs)
        table_dfs["igdb_data"] = crosswalk.select_mapped_games(
            lake.catalog_games, game_ids
        )
        table_dfs["uncatalogued"] = crosswalk.report_uncatalogued(
            lake.catalog_games, game_ids
        )
    return table_dfs


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select, reorder and cast columns to the table's schema. Reports are returned unchanged."""
    schema = schemas.STORED_SCHEMAS.get(table)
    return df.to(StructType.fromDDL(schema)) if schema else df


def _build_refresh_outputs(
    store: TableStore | FolderPerTableStore, result: RebuildResult
) -> dict[str, DataFrame]:
    """Return the new contents of every table and report that a refresh overwrites."""
    return result.tables | {
        "rejects": _merge_report_parts(store, "rejects", "source", result.rejects),
        "violations": _merge_report_parts(
            store, "violations", "table_name", result.violations
        ),
    }


def _merge_report_parts(
    store: TableStore | FolderPerTableStore,
    report: str,
    key_column: str,
    new_parts: dict[str, DataFrame],
) -> DataFrame:
    """Union `new_parts` with existing report rows whose `key_column` value is not in `new_parts`."""
    existing_dfs = [store.read(report)] if report in store.tables() else []
    return union_all(
        [
            *new_parts.values(),
            *(df.filter(~col(key_column).isin(*new_parts)) for df in existing_dfs),
        ]
    )


def _require_one_row_per_game(games: DataFrame) -> None:
    require_unique(games, "account_id", "igdb_id")
