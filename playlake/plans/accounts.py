"""Refresh selected accounts in the stored tables without rebuilding other accounts' rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playlake.operators import crosswalk
from playlake.operators.app_matching import DEFAULT_AS_OF
from playlake.plans import refresh
from playlake.skew import union_all
from playlake.sources import schemas
from playlake.sources.accounts import AccountSelection, allow_bucketed_joins
from playlake.sources.landing import read_landed
from playlake.sources.scratch import materialize, materialize_all
from playlake.sources.store import Append, Replace, ReplaceShards, TableStore

ACCOUNT_CHANGES = "account_changes"
COMPARED_TABLES = (*refresh.TABLES, "violations")

# Rebuilt tables that are materialized because both the write and the diff read them.
_REUSED_TABLES = tuple(
    table for table in COMPARED_TABLES if table in refresh.ACCOUNT_KEYED_TABLES
)


def refresh_accounts(
    spark: SparkSession,
    landing: str,
    output: str,
    accounts: Sequence[int] | DataFrame,
    strict: bool = False,
    as_of: int = DEFAULT_AS_OF,
) -> TableStore:
    """Rebuild the given accounts' rows as a full refresh would, leaving other accounts unchanged.

    Parses only these accounts' responses and the store pages and title searches their games need,
    and rewrites only the shards containing them. Their games get current catalog data, and games no
    longer mapped by any account are deleted from `igdb_data`. Failed responses are appended to
    `rejects`, and `account_changes` records the counts of added and removed rows. The commit is
    atomic and the job is idempotent.

    Args:
        spark: Spark session.
        landing: Path to the landing tables.
        output: Path to a table store already populated by a full refresh.
        accounts: Account IDs, or a DataFrame with an `account_id` column.
        strict: Raise `DataQualityError` before writing if the accounts have rejects or violations.
        as_of: Release date assumed for undated games, in epoch seconds.
    """
    store = TableStore(spark, output)
    selection = AccountSelection(spark, accounts)
    shards = store.shards_holding(selection.ids, refresh.ACCOUNT_KEYED_TABLES)
    shard_dfs = {
        name: store.read(name, shards[name]) for name in refresh.ACCOUNT_KEYED_TABLES
    }
    old = {name: selection.own(df) for name, df in shard_dfs.items()}

    rebuilt = refresh.rebuild_tables(
        spark, landing, refresh.TABLES, strict, as_of=as_of, accounts=selection
    )
    new = rebuilt.tables | {"violations": union_all(rebuilt.violations.values())}
    with allow_bucketed_joins(spark):
        new |= dict(
            zip(
                _REUSED_TABLES, materialize_all(*(new[name] for name in _REUSED_TABLES))
            )
        )

    shared_tables = _rebuild_shared_tables(store, old, new)
    changes_df = count_row_changes(
        old | {"igdb_data": store.read("igdb_data")}, new | shared_tables
    )
    with allow_bucketed_joins(spark):
        store.commit(
            *(
                ReplaceShards(
                    name, selection.others(df).unionByName(new[name]), shards[name]
                )
                for name, df in shard_dfs.items()
            ),
            *(Replace(name, df) for name, df in shared_tables.items()),
            build_rejects_append(store, rebuilt.rejects),
            Replace(ACCOUNT_CHANGES, changes_df),
        )
    return store


def build_rejects_append(store: TableStore, rejects: Mapping[str, DataFrame]) -> Append:
    """Build an append of the rejects that are not already in the `rejects` table."""
    incoming_df = union_all(rejects.values())
    join_keys = ["source", "response_id"]
    existing_df = store.read("rejects").filter(col("source").isin(*rejects))
    # Use a left join: Spark would run an anti join once per source, rescanning the stored rejects.
    flagged_df = incoming_df.join(
        existing_df.selectExpr(*join_keys, "true AS known"), join_keys, "left"
    )
    return Append(
        "rejects", flagged_df.filter("known IS NULL").select(*incoming_df.columns)
    )


def read_account_landing_times(spark: SparkSession, landing: str) -> DataFrame:
    """Read `account_id` and `landed_at` for every response from the per-account sources."""
    sources = (source for source in schemas.ALL_SOURCES if source.is_per_account)
    landed_df = union_all(read_landed(spark, landing, source) for source in sources)
    return landed_df.select("account_id", "landed_at")


def accounts_landed_since(
    spark: SparkSession, landing: str, since: datetime
) -> DataFrame:
    """Return accounts with any response, including failures, that landed at or after `since`."""
    landed_df = read_account_landing_times(spark, landing)
    return landed_df.filter(col("landed_at") >= since).select("account_id").distinct()


def read_accounts(
    store: TableStore, table: str, accounts: Sequence[int] | DataFrame
) -> DataFrame:
    """Read the given accounts' rows from a refreshed table, scanning only their shards."""
    selection = AccountSelection(store.spark, accounts)
    return selection.own(
        store.read(table, store.shards_holding(selection.ids, [table])[table])
    )


def count_row_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the new `row_count` and the added and removed row counts per table and account.

    An updated row counts as both added and removed, and duplicates are counted. `account_id` is
    null for `igdb_data`.
    """

    def diff_table(table: str) -> DataFrame:
        columns = after[table].columns
        signed_dfs = [
            before[table].selectExpr("*", "-1 sign"),
            after[table].selectExpr("*", "1 sign"),
        ]
        account_expr = (
            "account_id" if "account_id" in columns else "bigint(NULL) AS account_id"
        )
        return (
            union_all(signed_dfs)
            .groupBy(columns)
            .agg(expr("count_if(sign = 1) AS copies"), expr("sum(sign) AS gained"))
            .selectExpr(f"'{table}' AS table_name", account_expr, "copies", "gained")
        )

    return (
        union_all(map(diff_table, COMPARED_TABLES))
        .groupBy("table_name", "account_id")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(greatest(gained, 0)) AS rows_added"),
            expr("sum(greatest(-gained, 0)) AS rows_removed"),
        )
    )


def _rebuild_shared_tables(
    store: TableStore, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Rebuild shared tables, replacing the refreshed accounts' `old` contribution with `new`."""

    def update_counts(
        table: str, old_counts_df: DataFrame, *count_columns: str
    ) -> DataFrame:
        negated_df = old_counts_df.withColumns(
            {name: -col(name) for name in count_columns}
        )
        return (
            union_all([store.read(table), negated_df, new[table]])
            .groupBy(
                [name for name in old_counts_df.columns if name not in count_columns]
            )
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .filter("account_count > 0")
        )

    apps_df, titles_df = refresh.resolve_platform_rows(old.__getitem__)
    resolved_dfs = materialize_all(
        apps_df.select("account_id", "steam_appid", "title", "igdb_id"),
        titles_df.select("account_id", "ps_np_title_id", "title", "igdb_id"),
    )
    old_mapped_df = crosswalk.count_accounts_per_game(*resolved_dfs)
    old_unmatched_df = crosswalk.report_unmatched(*resolved_dfs)
    mapped_df = materialize(
        update_counts("mapped_games", old_mapped_df, "account_count")
    )
    other_games_df = _anti_join(store.read("igdb_data"), new["mapped_games"], "igdb_id")
    games_df = materialize(
        crosswalk.select_mapped_games(other_games_df, mapped_df).unionByName(
            new["igdb_data"]
        )
    )
    return {
        "igdb_data": games_df,
        "mapped_games": mapped_df,
        "unmatched": update_counts(
            "unmatched", old_unmatched_df, "row_count", "account_count"
        ),
        "uncatalogued": crosswalk.report_uncatalogued(
            games_df, mapped_df.select("igdb_id")
        ),
    }


def _anti_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    return left.join(right.select(*join_keys), list(join_keys), "left_anti").select(
        *left.columns
    )
