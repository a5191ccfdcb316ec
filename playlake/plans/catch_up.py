"""Incrementally refresh the stored tables, skipping responses from unchanged accounts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playlake.lake import Lake
from playlake.operators import pc_store
from playlake.operators.app_matching import DEFAULT_AS_OF
from playlake.plans import refresh
from playlake.plans.accounts import (
    accounts_landed_since,
    read_account_landing_times,
    build_rejects_append,
)
from playlake.session import run_concurrently
from playlake.skew import union_all
from playlake.sources.accounts import AccountSelection, allow_bucketed_joins
from playlake.sources.store import Replace, Sharding, TableStore

_EPOCH = datetime.fromtimestamp(0, UTC)


def catch_up(
    spark: SparkSession,
    landing: str,
    output: str,
    since: datetime | None = None,
    strict: bool = False,
    as_of: int = DEFAULT_AS_OF,
) -> TableStore:
    """Publish the same result as a full refresh, parsing only accounts with new responses.

    Account responses make up nearly all landed data, and most are long superseded. Accounts with no
    new response since the last run have the same owned, wishlisted and played games, so those rows
    are read from the stored tables. Store pages, matches and the catalog can change for any
    account, so they are rejoined to all rows. The tables and the high-water mark are committed
    atomically, and the job is idempotent. The first run against an output path is a full refresh.

    Args:
        spark: Spark session.
        landing: Path to the landing tables. Responses must arrive in `landed_at` order.
        output: Path to the table store.
        since: Time before which all landed data is already in the stored tables. Set it to resume
            from a plain refresh or to pick up out-of-order responses.
        strict: Raise `DataQualityError` on any reject or violation in the data this run parses.
        as_of: Release date assumed for undated games, in epoch seconds.
    """
    store = TableStore(spark, output)
    if (
        since is None
        and (high_water_mark := store.mark(refresh.CATCH_UP_MARKER)) is not None
    ):
        since = _EPOCH + timedelta(microseconds=high_water_mark)
    # Capture the high-water mark first so the next run rereads anything that lands during this one.
    max_landed_row = (
        read_account_landing_times(spark, landing)
        .selectExpr("unix_micros(max(landed_at))")
        .first()
    )
    marks = {refresh.CATCH_UP_MARKER: max_landed_row[0]}
    if since is None:
        options = {"strict": strict, "as_of": as_of, "marks": marks}
        return refresh.refresh_tables(spark, landing, output, **options)

    changed_accounts = AccountSelection(
        spark, accounts_landed_since(spark, landing, since)
    )
    sources = refresh.get_required_sources(refresh.TABLES)

    def stage_sources(accounts: AccountSelection | None) -> Lake:
        selected_sources = (
            source for source in sources if source.is_per_account == bool(accounts)
        )
        return Lake.staged(
            spark, landing, *selected_sources, as_of=as_of, accounts=accounts
        )

    account_lake, shared_lake = run_concurrently(
        spark, stage_sources, [changed_accounts, None]
    )
    rejects = {
        s.name: (account_lake if s.is_per_account else shared_lake).rejects(s)
        for s in sources
    }
    violations_df = union_all(
        refresh.validate_sources(account_lake, rejects, strict).values()
    )

    account_lake.store_pages = shared_lake.store_pages
    rebuilt_tables = refresh.build_platform_tables(account_lake, refresh.TABLES) | {
        "violations": violations_df
    }
    tables = {
        name: _with_current_store_pages(
            name, changed_accounts.others(store.read(name)), shared_lake
        ).unionByName(refresh.conform_to_schema(name, df))
        for name, df in rebuilt_tables.items()
    }
    sharding = Sharding("account_id", Lake(spark, landing, *sources).buckets)
    steam_dfs = [
        changed_accounts.others(store.read(name)) for name in refresh.STEAM_TABLES
    ] + [account_lake.store_rows]
    shared_lake.hold(union_all(steam_dfs), tables["ps_played_titles"], sharding.shards)
    tables |= refresh.build_mapping_tables(shared_lake, refresh.TABLES)
    sharding_by_table = dict.fromkeys(refresh.ACCOUNT_KEYED_TABLES, sharding)
    changes = [
        Replace(
            name,
            refresh.conform_to_schema(name, df),
            sharding=sharding_by_table.get(name),
        )
        for name, df in tables.items()
    ]
    with allow_bucketed_joins(spark):
        store.commit(*changes, build_rejects_append(store, rejects), marks=marks)
    return store


def _with_current_store_pages(table: str, df: DataFrame, lake: Lake) -> DataFrame:
    """Update the store page columns with current values, if the table has them."""
    if table not in refresh.STEAM_TABLES:
        return df
    stale_columns = lake.store_pages.drop("steam_appid").columns
    return pc_store.enrich_store_pages(df.drop(*stale_columns), lake.store_pages)
