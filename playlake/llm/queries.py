"""Queries that run the corpus operators with production settings on a directory of tables."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    size,
)

from playlake.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from playlake.llm.curriculum import plan_curriculum
from playlake.llm.exact_dedup import find_exact_duplicates
from playlake.llm.html_extraction import extract_main_text
from playlake.llm.jaccard_join import similarity_components
from playlake.llm.line_dedup import remove_repeated_lines
from playlake.llm.lm_scoring import fit_language_model, score_texts
from playlake.llm.packing import pack_documents
from playlake.llm.text import configure_arrow_batch_size
from playlake.llm.token_alignment import align_documents, tokenize_with_both
from playlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from playlake.llm.vector_codes import compress_vectors, with_group_error
from playlake.llm.vector_search import build_index, quantize, top_inner_products
from playlake.operators.ordering import with_index

# Source weights at the start, middle and end of training, assigned to sources round-robin.
# The schedules average 5, 2 and 1; low-weight sources gain weight as training progresses.
SOURCE_SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session's Arrow batch size for text and read a Parquet table from `data_dir`."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def assign_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_SCHEDULES` round-robin to the sources, in code point order with nulls last."""
    sources = with_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    schedules = array(*(lit(list(weights)) for weights in SOURCE_SCHEDULES))
    schedule_index = (col("place") % len(SOURCE_SCHEDULES)).cast("int")
    return sources.select("source", get(schedules, schedule_index).alias("weights"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in packed sequences of 128 to 1,024 tokens."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"))
    return chunks.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "tier", "step_id", "rank"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 75% Jaccard similarity of five-word shingles."""
    return similarity_components(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled amount and training positions in a mix of 150% of the words."""
    docs = read_table(spark, data_dir, "documents")
    return plan_curriculum(docs, assign_source_schedules(docs)).selectExpr(
        *("doc_id", "size", "source_size", "target", "taken", "source"),
        *(
            "array_min(positions) AS first_position",
            "array_max(positions) AS last_position",
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, unless they are blank."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_runs", size("runs")).drop("runs")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other embeddings by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), 5
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            lit(model.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's multilingual byte-level BPE token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    bpe = ByteBpe.load()
    return decode_ids(encode_texts(docs, bpe), bpe).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level BPE and SentencePiece tokens of each document."""
    return align_documents(
        tokenize_with_both(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        *("IF(n_a = 0, '', sha2(groups, 256)) AS groups_sha256", "n_group_links"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding as 16 indices into 64-entry codebooks and report the quantization error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", "label", quantize(col("embedding")).alias("vector")
    )
    codes = compress_vectors(vectors, parts=16, entries=64, rounds=2)
    serialized_codebooks = ",".join(map(str, codes.codebooks.ravel()))
    return with_group_error(codes.rows.drop("vector"), "label", "label_error").select(
        "vec_id",
        expr(
            "array_join(transform(code, i -> lower(lpad(hex(i), 2, '0'))), '') AS code"
        ),
        *("error", "label_error"),
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
