"""Export stored tables as flat text files and verify that the export is lossless."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import ArrayType

from playlake.operators.constraints import require_empty
from playlake.plans.refresh import TABLES
from playlake.skew import union_all
from playlake.sources.flat_files import FlatFileStore
from playlake.sources.store import Replace, TableStore


def export_tables(
    store: TableStore, export_path: str, tables: Sequence[str] = TABLES
) -> FlatFileStore:
    """Overwrite the export at `export_path` after a round-trip check against the source tables."""

    def build_validated_replace(name: str) -> Replace:
        df = store.read(name)
        error_message = f"The export of {name} differs from the table"
        return Replace(
            name,
            df,
            lambda exported_df: require_empty(
                symmetric_difference(df, exported_df), error_message
            ),
        )

    export_store = FlatFileStore(store.spark, export_path)
    export_store.commit(*map(build_validated_replace, tables))
    return export_store


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the two DataFrames, using a single shuffle."""
    signed_df = left.selectExpr("*", "1 AS surplus").union(right.selectExpr("*", "-1"))
    net_counts_df = signed_df.groupBy(*left.columns).agg(
        expr("sum(surplus) AS surplus")
    )
    return net_counts_df.filter("surplus != 0")


def label_counts(store: TableStore, tables: Sequence[str] = TABLES) -> DataFrame:
    """Count each label's occurrences, and the rows containing it, per array column."""
    # Arrays repeat across accounts, so aggregate identical arrays before exploding them.
    unpivoted_dfs = []
    for name in tables:
        df = store.read(name)
        array_columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        if array_columns:
            table_name_column = lit(name).alias("table_name")
            unpivoted_dfs.append(
                df.unpivot([table_name_column], array_columns, "column_name", "labels")
            )
    return (
        union_all(unpivoted_dfs)
        .groupBy("table_name", "column_name", "labels")
        .agg(expr("count(*) AS copies"))
        .selectExpr(
            "*",
            "stack(2, labels, true, array_distinct(labels), false) AS (list, repeats)",
        )
        .selectExpr("*", "explode(list) AS label")
        .groupBy("table_name", "column_name", "label")
        .agg(
            expr("sum(IF(repeats, copies, 0)) AS occurrences"),
            expr("sum(IF(repeats, 0, copies)) AS row_count"),
        )
    )
