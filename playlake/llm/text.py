"""Shared text utilities for column selection, Arrow batching, word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A task processes this many bytes of text at a time, or one document if that is larger.
SLICE_BYTES = 2 << 20
_BATCH_BYTES = 7 << 20


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i is `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the columns as `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def text_or_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def row_as_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(_BATCH_BYTES)))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices of up to roughly `max_bytes` of `text`."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            boundaries = np.linspace(
                0, end_offsets[-1], -(-end_offsets[-1] // max_bytes) + 1
            )
            for start, stop in pairwise(
                np.unique(np.searchsorted(end_offsets, boundaries, "right"))
            ):
                yield batch.slice(start, stop - start)
    # Workers are reused across tasks, and Arrow would otherwise retain all the memory it allocated.
    pa.default_memory_pool().release_unused()


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of ASCII-lowercased words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Only blank texts produce an empty string when split.
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts with `flatten_words` and dictionary-encode the words."""
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
    return splitmix64(hashes + np.uint64(seed)) if seed else hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, a bijective mix of unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
