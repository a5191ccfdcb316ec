"""Helpers for filtering by account and joining tables that are bucketed by account."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playlake.session import session_settings, create_local_df
from playlake.skew import broadcast_if_small, skew_join
from playlake.sources.scratch import materialize_with_metrics

# Up to this many IDs use an IN filter, which allows Parquet predicate pushdown. More use a join.
MAX_LISTED_ACCOUNTS = 1000


class AccountSelection:
    """An account filter built from a sequence of IDs or an `account_id` DataFrame of any size."""

    def __init__(self, spark: SparkSession, accounts: Sequence[int] | DataFrame):
        if not isinstance(accounts, DataFrame):
            accounts = create_local_df(
                spark, [(account_id,) for account_id in accounts], "account_id bigint"
            )
        distinct_ids = accounts.select("account_id").dropna().distinct()
        self.ids, metrics = materialize_with_metrics(distinct_ids, accounts="count(*)")
        self.count: int = metrics["accounts"]
        self._listed = None
        if 0 < self.count <= MAX_LISTED_ACCOUNTS:
            id_literals = ", ".join(
                f"{account_id:d}L" for (account_id,) in self.ids.collect()
            )
            self._listed = expr(f"account_id IN ({id_literals})")

    def own(self, df: DataFrame) -> DataFrame:
        """Keep only the rows that belong to the selected accounts."""
        return (
            self._joined(df, "left_semi")
            if self._listed is None
            else df.filter(self._listed)
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Exclude the rows that belong to the selected accounts."""
        if self._listed is None:
            return self._joined(df, "left_anti")
        return df.filter(~self._listed)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(self.ids, self.count)
        return skew_join(df, ids, "account_id", how=how).select(*df.columns)


def allow_bucketed_joins(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let account-bucketed DataFrames join on account and other keys without a shuffle.

    By default, Spark reshuffles both sides unless they are partitioned by all of the join keys.
    """
    return session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
