"""Readers that load tables from a landing folder using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.files import HadoopPath
from playlake.sources.schemas import Source, TypedTable

# Spark assigns each task at least 4 MB of Parquet, which here decompresses to about 50 MB of text.
MIN_SPLIT_BYTES = 4 << 20
PARSE_TASK_BYTES = 192 << 10


def get_table_path(folder: str, table: Source | TypedTable) -> str:
    """Return the path of a landed table, which may be a single Parquet file or a folder."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_landed(
    spark: SparkSession, folder: str, table: Source | TypedTable
) -> DataFrame:
    """Read all rows of a landed table."""
    return spark.read.schema(table.schema).parquet(get_table_path(folder, table))


def read_for_parsing(
    spark: SparkSession, folder: str, table: Source | TypedTable
) -> DataFrame:
    """Read a table of large text payloads, repartitioning small inputs to parallelize parsing.

    Large tables are split by the scan itself and are not shuffled.
    """
    df = read_landed(spark, folder, table)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = HadoopPath(spark, get_table_path(folder, table)).usage().bytes
    num_partitions = min(num_cores, size_bytes // PARSE_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * (size_bytes // MIN_SPLIT_BYTES + 1)
        else df
    )
