"""Ingest catalog dumps: directories of JSON Lines files with one game record per line."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playlake.skew import union_all
from playlake.sources.routing import parse_bodies
from playlake.sources.schemas import CATALOG_GAMES
from playlake.sources.store import Append, Change, TableStore
from playlake.streaming.runner import BATCH_BYTES, StreamRun, create_file_stream_reader

RECORDS_TABLE = "catalog_dump"
REJECTS_TABLE = "catalog_dump_rejects"


def load_catalog_dump(spark: SparkSession, dump: str, output: str) -> TableStore:
    """Incrementally load new files under `dump` into the store at `output`.

    Each line containing one complete JSON object with an ID becomes a typed row in `catalog_dump`.
    Other lines are written unchanged to `catalog_dump_rejects`. Both tables record the source
    `file` and `folder`. The stream stops once all available files are processed, and its checkpoint
    tracks which files have been loaded.
    """
    run = StreamRun(spark, dump, output)
    is_valid = "well_formed AND doc.id IS NOT NULL"
    raw_df = create_file_stream_reader(spark, maxBytesPerTrigger=BATCH_BYTES).text(
        dump, recursiveFileLookup=True
    )
    lines_df = raw_df.selectExpr("_metadata.file_path AS file", "value AS body")
    parsed_df = parse_bodies(lines_df, CATALOG_GAMES.body_schema).selectExpr(
        "split_part(file, '/', -2) AS folder",
        "file",
        f"IF({is_valid}, doc, NULL) AS record",
        f"IF({is_valid}, NULL, body) AS line",
    )
    if RECORDS_TABLE not in run.store.tables():
        run.store.commit(
            *_build_appends(spark.range(0).select().to(parsed_df.schema.toNullable()))
        )
    job_name = f"{RECORDS_TABLE}-{uuid.uuid5(uuid.NAMESPACE_URL, dump.rstrip('/'))}"
    run.publish(parsed_df, job_name, _build_appends, reread=True).awaitTermination()
    return run.store


def _build_appends(parsed: DataFrame) -> list[Change]:
    return [
        Append(
            RECORDS_TABLE,
            parsed.filter("line IS NULL").select("folder", "file", "record.*"),
        ),
        Append(REJECTS_TABLE, parsed.filter("line IS NOT NULL").drop("record")),
    ]


def summarize_catalog_dump(store: TableStore) -> DataFrame:
    """Count total, loaded and rejected lines, distinct games and keywords per dump folder."""
    records_df = store.read(RECORDS_TABLE).selectExpr(
        "folder", "id", "array_size(keywords) AS keywords"
    )
    return (
        union_all([records_df, store.read(REJECTS_TABLE).select("folder")])
        .groupBy("folder")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(id) AS good_count"),
            expr("count_if(id IS NULL) AS rejected_count"),
            expr("count(DISTINCT id) AS game_count"),
            expr("coalesce(sum(keywords), 0) AS keyword_count"),
        )
    )
