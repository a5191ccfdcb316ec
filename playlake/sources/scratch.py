"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playlake.session import run_concurrently
from playlake.sources.files import TemporaryFolder

_SCRATCH_PREFIX = "playlake"

# Parquet skips whole pages, so a filter on sorted data reads up to one extra page at each end.
_SORTED_PAGE_ROWS = 1000

# The temporary folder backing each materialized DataFrame.
_FOLDERS_BY_DF: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage for the lifetime of the Spark application."""
    return TemporaryFolder.inside(
        spark, get_checkpoint_dir(spark), _SCRATCH_PREFIX
    ).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and return a DataFrame that reads them.

    This truncates lineage and lets multiple consumers reuse the result. Unlike an RDD checkpoint,
    Parquet supports column pruning and gives the planner accurate size statistics.
    """
    return _write_and_read_back(rows.sparkSession, rows)


def materialize_bucketed(
    rows: DataFrame, num_buckets: int, bucket_key: str, sort_column: str | None = None
) -> DataFrame:
    """Materialize `rows` bucketed by `bucket_key`, so joins and aggregations on it need no shuffle.

    Each task writes one file per bucket it has rows for, so its rows should span few buckets. The
    catalog table is dropped as soon as the DataFrame is created. A filter on `sort_column` scans
    little more than the matching rows.
    """
    spark = rows.sparkSession
    table_name = f"{_SCRATCH_PREFIX}_{uuid.uuid4().hex}"
    folder = TemporaryFolder.inside(spark, get_checkpoint_dir(spark), _SCRATCH_PREFIX)
    writer = rows.write.bucketBy(num_buckets, bucket_key)
    if sort_column:
        writer = writer.sortBy(sort_column).option(
            "parquet.page.row.count.limit", _SORTED_PAGE_ROWS
        )
    writer.saveAsTable(table_name, "parquet", path=f"{folder.path}/rows")
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _FOLDERS_BY_DF[materialized_df] = folder
    return materialized_df


def release_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards."""
    for materialized_df in materialized_dfs:
        _FOLDERS_BY_DF.pop(materialized_df).remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named SQL aggregates over the result."""
    materialized_df = materialize(rows)
    metrics_df = materialized_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in aggregates.items())
    )
    return materialized_df, metrics_df.first().asDict()


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit. Intended for long-running jobs."""
    materialized_df = _write_and_read_back(spark, rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


def _write_and_read_back(spark: SparkSession, rows: DataFrame) -> DataFrame:
    folder = TemporaryFolder.inside(spark, get_checkpoint_dir(spark), _SCRATCH_PREFIX)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _FOLDERS_BY_DF[materialized_df] = folder
    return materialized_df
