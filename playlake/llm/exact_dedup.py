"""Exact deduplication in two passes around a Bloom filter, in built-in functions only.

A text's hash names one 64-bit word of a blocked Bloom filter and four bits in it. The first pass
merges the tasks' words, and keeps the bits that were set twice. The second pass probes those. A row
that misses is certainly unique and passes straight through; only the others are shuffled and
compared by SHA-256. A false hit costs one shuffled row and never changes a result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    sha2,
    shiftright,
    xxhash64,
)

from playlake.llm.text import select_id_and_text, text_or_empty, row_as_struct
from playlake.skew import skew_join, top_n_per_key
from playlake.sources.scratch import materialize

# The filter of repeats is broadcast, so it is folded into this many words at most. That gives some
# 30 million repeated texts 3% of false hits; with more of them, more unique rows are shuffled.
MAX_FILTER_WORDS = 1 << 22

# Empty words are never stored or sent, so the first pass can afford many.
_WORDS_PER_ROW = 4

# A hash sets one bit in each of these quarters of its word.
_HASH_SHIFTS = range(0, 64, 16)

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


@dataclass(frozen=True)
class RepeatFilter:
    """A blocked Bloom filter of the values that may occur twice: one `bits` row per `word`."""

    table: DataFrame
    words: int

    @classmethod
    def build(cls, rows: DataFrame, value: Column, max_words: int) -> "RepeatFilter":
        """Enter every `value`. A task sends each word that it touched once, however hot it is."""
        words = 1 << (rows.count() * _WORDS_PER_ROW).bit_length()
        hashed = col("hash")
        merged = (
            rows.select(xxhash64(value).alias("hash"))
            .groupBy(pmod(hashed, lit(words)).alias("word"))
            .agg(
                bit_or(_bloom_mask(hashed)),
                bit_xor(_bloom_mask(hashed)),
                count("*") * len(_HASH_SHIFTS),
            )
            .toDF("word", "seen", "odd", "hits")
        )
        # If no bit of a word was set three times, those set twice are those with an even count.
        twice = expr(
            "IF(hits = bit_count(seen) + bit_count(seen ^ odd), seen ^ odd, seen)"
        )
        quarters = (
            shiftright(twice, shift).bitwiseAND(0xFFFF) for shift in _HASH_SHIFTS
        )
        folded = min(words, 1 << max_words.bit_length() - 1)
        table = (
            merged.filter(least(*quarters) > 0)
            .groupBy((col("word") % folded).alias("word"))
            .agg(bit_or(twice).alias("bits"))
        )
        return cls(materialize(table), folded)

    def split(self, rows: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose `value` is certainly unique, and the rest. Neither is shuffled."""
        hashed = col("hash")
        placed = rows.withColumn("hash", xxhash64(value))
        placed = placed.withColumn("word", pmod(hashed, lit(self.words)))
        probed = placed.join(broadcast(self.table), "word", "left")
        hit = coalesce("bits", lit(0)).bitwiseAND(_bloom_mask(hashed)) == _bloom_mask(
            hashed
        )
        return probed.filter(~hit).select(rows.columns), probed.filter(hit).select(
            rows.columns
        )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """For every row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal only if identical, whatever their length; null counts as empty. Of equal texts
    the largest id stays, and a null id loses to every other. A row that is repeated is counted and
    reported each time, with the same verdict. Other columns are ignored; no rows give no rows.
    The texts are read once: both passes run over their digests.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    digests = materialize(
        texts.select("doc_id", sha2("text", 256).alias("text_sha256"))
    )
    digest = col("text_sha256")
    unique, suspects = RepeatFilter.build(digests, digest, max_filter_words).split(
        digests, digest
    )
    groups = suspects.groupBy(digest).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    alone = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return alone.unionByName(skew_join(suspects, groups, "text_sha256")).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """One row of each text, the one with the largest id, with all its columns unchanged.

    Texts and ids are compared as in `find_exact_duplicates`. Of rows equal in both, one stays.
    Each task shuffles one row per repeated text at most.
    """
    rows = docs.select(row_as_struct())
    text = text_or_empty(f"row.{text_column}")
    unique, suspects = RepeatFilter.build(rows, text, max_filter_words).split(
        rows, text
    )
    keyed = suspects.select(
        "row", sha2(text, 256).alias("digest"), col(f"row.{id_column}").alias("id")
    )
    kept = top_n_per_key(keyed, ["digest"], [desc("id")], 1)
    return unique.unionByName(kept.select("row")).select("row.*")


def _bloom_mask(hashed: Column) -> Column:
    """The bits that a hash sets. They come from its top, and their word from its bottom."""
    places = (
        shiftright(hashed, 48 + shift // 4).bitwiseAND(15) + shift
        for shift in _HASH_SHIFTS
    )
    bits = (
        call_function("shiftleft", expr("1L"), place.cast("int")) for place in places
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
