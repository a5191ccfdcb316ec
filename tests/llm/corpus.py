"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlake.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key cell word bits digest id rank count score size position positions component_id "
    "version lines runs segment partition rows target label draw shard block original full"
).split()


def documents(spark: SparkSession, texts, partitions: int = 2) -> DataFrame:
    """Create a (doc_id, text) DataFrame from tuples, or from strings with IDs assigned from 0."""
    records = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_local_df(spark, records, "doc_id bigint, text string").coalesce(
        partitions
    )


def make_invalid_utf8_df(spark: SparkSession) -> DataFrame:
    """Create a single document whose text contains an invalid UTF-8 byte."""
    return spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def prose(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def run_sql_on_table(data_dir: str, table: str, query: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in `data_dir`."""
    conn = duckdb.connect()
    path = Path(data_dir) / f"{table}.parquet"
    conn.read_parquet(str(path / "*.parquet" if path.is_dir() else path)).create_view(
        table
    )
    return conn.sql(query).to_arrow_table()
