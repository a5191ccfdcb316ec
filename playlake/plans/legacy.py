"""Import flat-file dumps from legacy single-account databases."""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import dumps
from playlake.plans.refresh import TABLES, refresh_tables
from playlake.skew import skew_join, union_all
from playlake.sources import schemas
from playlake.sources.landing import read_landed
from playlake.sources.scratch import release_materialized, materialize, materialize_all
from playlake.sources.store import Replace, TableStore

DIFFERENCES = "differences"


def import_dumps(spark: SparkSession, landing: str, output: str) -> TableStore:
    """Load legacy dumps into the five table schemas and reconcile them against a full refresh.

    The refresh is written to `output`. The import goes to a separate store, which is returned. It
    contains the five tables, a `_rejects` table for each, and `differences` for the accounts that
    have a dump. Each import overwrites the previous one.
    """
    refresh_store = refresh_tables(spark, landing, output)
    raw_dfs = {
        table: read_landed(spark, landing, schemas.LEGACY_DUMPS[table])
        for table in TABLES
    }
    accounts_df = materialize(
        union_all(df.select("account_id") for df in raw_dfs.values()).distinct()
    )
    validated_dfs = materialize_all(
        *(dumps.validate_dump(table, df) for table, df in raw_dfs.items())
    )

    changes, diff_dfs = [], []
    for table, df in zip(raw_dfs, validated_dfs):
        refreshed_df = skew_join(
            _get_account_rows(refresh_store, table),
            accounts_df,
            "account_id",
            how="left_semi",
        )
        if table == "igdb_data":
            refreshed_df = skew_join(
                refreshed_df, refresh_store.read(table), "igdb_id", how="inner"
            )
        diff_dfs.append(dumps.compare_dump(table, df, refreshed_df))
        changes.append(Replace(table, dumps.get_valid_rows(df)))
        changes.append(Replace(f"{table}_rejects", dumps.get_rejected_rows(df)))
    import_store = TableStore(spark, f"{refresh_store.folder}/imported")
    import_store.commit(Replace(DIFFERENCES, union_all(diff_dfs)), *changes)
    release_materialized(accounts_df, *validated_dfs)
    return import_store


def _get_account_rows(store: TableStore, table: str) -> DataFrame:
    """Return a table's rows, or distinct account and game ID pairs for the shared catalog."""
    if table == "igdb_data":
        return store.read("id_mapping").select("account_id", "igdb_id").distinct()
    return store.read(table)
