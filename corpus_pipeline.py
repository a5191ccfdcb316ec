"""Convert raw documents to packed training sequences, materializing one table per stage.

    python corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `labels.parquet`. Each stage takes the session, the previous
stage's output, and that directory. All stages except the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract

from playlake.llm.curriculum import order_by_curriculum
from playlake.llm.exact_dedup import drop_exact_duplicates
from playlake.llm.jaccard_join import drop_near_duplicates
from playlake.llm.packing import pack_documents
from playlake.llm.queries import (
    read_table,
    assign_source_schedules,
    train_toxicity_model,
)
from playlake.llm.toxicity import drop_toxic
from playlake.session import build_session
from playlake.sources.scratch import release_materialized, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as empty, and duplicate rows get the same result. See `drop_toxic`.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest id.

    Null and empty texts are equal, and duplicate rows are kept once. See `drop_exact_duplicates`.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with blank text or a null id are always kept. See `drop_near_duplicates`.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training.

    Null counts as its own source, and texts without words are dropped. See `order_by_curriculum`.
    """
    return order_by_curriculum(docs, assign_source_schedules(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, using each input part file as a segment.

    Spark numbers a sorted table's part files in order. Rows not read from a part file go to segment
    0. Null text yields only the end token, and duplicate rows are all packed. See `pack_documents`.
    """
    file_number = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    return pack_documents(docs, segment=file_number)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized)
        materialized = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
