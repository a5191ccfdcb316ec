"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

A tokenization is a sparse token-by-byte incidence matrix. The product A·Bᵀ has an entry for
each pair of tokens whose byte spans overlap: the 'overlap' links. Shared token boundaries split a
text into groups, and the product of the two token-by-group matrices gives the 'group' links.

Texts are tokenized once, within their input partitions, and stored in size-bounded blocks that
Spark buckets. Each block emits its distinct id pairs and is cogrouped with their corpus-wide
counts, so tokens are never shuffled and the counts are never collected or broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_valid_utf8, shiftleft, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.sparse_rows import Csr
from playlake.llm.text import select_id_and_text, lengths_to_offsets, iter_text_slices
from playlake.llm.token_ids import (
    SentencePieceEncoder,
    TextEncoder,
    add_prefix_space,
    resolve_vocabulary_path,
)
from playlake.llm.word_cache import buffers, concat_by_offsets, pieces
from playlake.session import get_shuffle_partitions
from playlake.skew import skew_join
from playlake.sources.scratch import materialize, materialize_bucketed

LinkKind = Literal["overlap", "group"]

# A block id packs the partition id into the high bits and a block index into this many low bits.
_BLOCK_BITS = 32
_TEXT_SLICE_BYTES = 4 << 20
_ID_SLICE_BYTES = 128 << 10

_COUNT_COLUMNS = (
    "doc_id n_a n_b n_groups n_links n_best count_sum n_group_links".split()
)
_SUMMARY_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _COUNT_COLUMNS), ("groups", pa.string())]
)
_PAIRS_SCHEMA = pa.schema(
    {"block": pa.int64(), "pair": pa.int64(), "count": pa.int64()}
)
_LINKS_SCHEMA = pa.schema(
    (name, pa.int64()) for name in "doc_id a_place b_place a_id b_id weight".split()
)


@dataclass(frozen=True)
class DualTokenization:
    """Materialized `rows` (`block`, `doc_id`, packed ids `a` and `b`) and per-id byte `lengths`."""

    rows: DataFrame
    lengths: tuple[np.ndarray, np.ndarray]


class _TokenBatch(NamedTuple):
    """Concatenated token `ids`, per-document `offsets` into them, and per-token byte `bounds`."""

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def tokenize_with_both(
    docs: DataFrame,
    byte_level_file: str | None = None,
    sentencepiece_file: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 16 << 20,
) -> DualTokenization:
    """Tokenize each text with both A and B, adding a prefix space for A (B adds its own).

    The files default to `byte_bpe_50k.json` and `piece_bpe_32k.model` in TOKENIZER_DIR. Special
    tokens are treated as plain text. A text has no tokens if it is null or empty, or if it does
    not round-trip through both tokenizers. Long texts are not truncated, and invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows and null ids are kept, and other columns are ignored.
    Empty input produces empty output. `block_bytes` does not affect the results.
    """
    spark = docs.sparkSession
    tokenizer_json = resolve_vocabulary_path(
        byte_level_file, "byte_bpe_50k.json"
    ).read_text(encoding="utf-8")
    model_proto = resolve_vocabulary_path(
        sentencepiece_file, "piece_bpe_32k.model"
    ).read_bytes()
    tokenizers_bc = spark.sparkContext.broadcast((tokenizer_json, model_proto))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _build_encoders(*tokenizers_bc.value)
        bytes_seen = 0
        for chunk in iter_text_slices(batches, _TEXT_SLICE_BYTES):
            # Count each row as at least 100 bytes so that empty rows also fill blocks.
            starts = bytes_seen + lengths_to_offsets(
                np.maximum(pc.binary_length(chunk["text"]), 100)
            )
            block_ids = chunk["task"].to_numpy() + starts[:-1] // block_bytes
            bytes_seen = starts[-1]
            columns = [
                block_ids,
                chunk["doc_id"],
                *_encode_lossless(chunk["text"], *encoders),
            ]
            yield pa.record_batch(columns, ["block", "doc_id", "a", "b"])

    texts = select_id_and_text(docs, id_column, text_column).select(
        shiftleft(spark_partition_id().cast("long"), _BLOCK_BITS).alias("task"),
        "doc_id",
        make_valid_utf8("text").alias("text"),
    )
    tokenized = texts.mapInArrow(
        tokenize, "block long, doc_id long, a binary, b binary"
    )
    lengths = (
        pc.binary_length(encoder.spellings).to_numpy()
        for encoder in _build_encoders(tokenizer_json, model_proto)
    )
    bucketed = materialize_bucketed(tokenized, get_shuffle_partitions(spark), "block")
    return DualTokenization(
        bucketed, tuple(byte_lengths.astype(np.int32) for byte_lengths in lengths)
    )


def token_links(tokens: DualTokenization, kind: LinkKind = "overlap") -> DataFrame:
    """Return one row per link between an A token and a B token.

    The columns are `doc_id`, the token positions `a_place` and `b_place`, `a_id`, `b_id` and
    `weight`. The weight is the number of shared bytes for overlap links and 1 for group links.
    """
    lengths = tokens.lengths
    build_incidence = _INCIDENCE_BUILDERS[kind]

    def generate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, a, b in _unpack_token_batches(batches, lengths):
            left, right = build_incidence(a, b)
            for row_offset, block in left.product_blocks(right.transposed()):
                i, j = row_offset + block.rows, block.columns
                doc_indices = np.searchsorted(a.offsets, i, "right") - 1
                positions = i - a.offsets[doc_indices], j - b.offsets[doc_indices]
                columns = [
                    doc_ids.take(doc_indices),
                    *positions,
                    a.ids[i],
                    b.ids[j],
                    block.values,
                ]
                yield pa.record_batch(columns, _LINKS_SCHEMA)

    return tokens.rows.mapInArrow(generate_links, from_arrow_schema(_LINKS_SCHEMA))


def link_counts(tokens: DualTokenization, kind: LinkKind = "overlap") -> DataFrame:
    """Return the link `count` and an `is_best` flag for each linked (`a_id`, `b_id`) pair.

    `is_best` marks the pairs with the highest count for their B id, including ties.
    """
    counts = _aggregate_corpus_counts(_count_links_by_block(tokens, kind))
    id_exprs = ("shiftright(pair, 32) AS a_id", "pair & 4294967295 AS b_id")
    return counts.selectExpr(*id_exprs, "count", "is_best")


def align_documents(tokens: DualTokenization) -> DataFrame:
    """Summarize each document's alignment and the corpus frequency of its overlap links.

    Each row has `doc_id`, the token counts `n_a` and `n_b`, and the group and link counts. Of the
    `n_links` overlap links, `n_best` are marked `is_best` by `link_counts`; `count_sum` totals the
    corpus counts of all of them. `groups` lists the token ids, e.g. 'a1,a2|b1;a3|b2,b3'. Documents
    without tokens get zeros and an empty string.
    """
    lengths = tokens.lengths

    def summarize_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        pair_counts = counts.to_pandas().set_index("pair")
        id_strings = _build_id_strings(max(map(len, lengths)))
        chunks = _unpack_token_batches(block.to_batches(), lengths)
        summaries = [
            _summarize_alignment(*chunk, pair_counts, id_strings) for chunk in chunks
        ]
        return pa.Table.from_batches(summaries, _SUMMARY_SCHEMA)

    block_counts = materialize(_count_links_by_block(tokens, "overlap"))
    corpus_counts = skew_join(
        block_counts.drop("count"), _aggregate_corpus_counts(block_counts), "pair"
    )
    cogrouped = tokens.rows.groupBy("block").cogroup(corpus_counts.groupBy("block"))
    return cogrouped.applyInArrow(summarize_block, from_arrow_schema(_SUMMARY_SCHEMA))


def _build_encoders(
    tokenizer_json: str, model_proto: bytes
) -> tuple[TextEncoder, SentencePieceEncoder]:
    return TextEncoder(tokenizer_json, special_as_text=True), SentencePieceEncoder(
        model_proto
    )


def _id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size - 1)


def _encode_lossless(
    texts: pa.Array, a: TextEncoder, b: SentencePieceEncoder
) -> list[pa.Array]:
    """Return each text's packed A and B ids; empty unless both decode to the space-prefixed text."""
    prefixed, is_lossless, packed = add_prefix_space(texts), True, []
    for encoder, (ids, offsets) in ((a, a.encode(prefixed)), (b, b.encode(texts))):
        decoded = concat_by_offsets(encoder.spellings.take(ids), offsets)
        is_lossless = pc.and_(
            is_lossless, pc.equal(decoded, prefixed.cast(decoded.type))
        )
        packed.append(pieces(ids.astype(_id_dtype(len(encoder.spellings))), offsets))
    return [pc.if_else(is_lossless, ids.cast(pa.binary()), b"") for ids in packed]


def _unpack_token_batches(
    batches, lengths: tuple
) -> Iterator[tuple[pa.Array, _TokenBatch, _TokenBatch]]:
    """Yield the document ids and both unpacked tokenizations in small chunks."""

    def unpack(packed: pa.Array, byte_lengths: np.ndarray) -> _TokenBatch:
        ids, offsets = buffers(packed, _id_dtype(len(byte_lengths)))
        return _TokenBatch(
            ids.astype(np.int64), offsets, lengths_to_offsets(byte_lengths.take(ids))
        )

    for batch in batches:
        byte_offsets = buffers(batch["a"])[1]
        splits = np.searchsorted(
            byte_offsets, np.arange(0, byte_offsets[-1], _ID_SLICE_BYTES)
        )
        for start, stop in pairwise(np.unique([0, *splits, len(batch)])):
            chunk = batch.slice(start, stop - start)
            yield chunk["doc_id"], unpack(chunk["a"], lengths[0]), unpack(
                chunk["b"], lengths[1]
            )


def _byte_incidence(a: _TokenBatch, b: _TokenBatch) -> tuple[Csr, Csr]:
    return Csr.of_runs(a.bounds), Csr.of_runs(b.bounds)


def _group_incidence(a: _TokenBatch, b: _TokenBatch) -> tuple[Csr, Csr]:
    return tuple(Csr.of_runs(starts).transposed() for starts in _group_offsets(a, b))


_INCIDENCE_BUILDERS: dict[str, Callable] = {
    "overlap": _byte_incidence,
    "group": _group_incidence,
}


def _group_offsets(a: _TokenBatch, b: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, for A and B, each group's first token index followed by the total token count."""
    boundary_counts = np.zeros(a.bounds[-1] + 1, np.int8)
    boundary_counts[a.bounds] = 1
    boundary_counts[b.bounds] += 1
    return np.flatnonzero(boundary_counts[a.bounds] == 2), np.flatnonzero(
        boundary_counts[b.bounds] == 2
    )


def _overlap_links(a: _TokenBatch, b: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed id pair of every overlap link and per-document offsets into them."""
    left, right = _byte_incidence(a, b)
    links = left @ right.transposed()
    return a.ids[links.rows] << 32 | b.ids[links.columns], links.offsets[a.offsets]


def _count_overlap_pairs(
    a: _TokenBatch, b: _TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_overlap_links(a, b)[0], return_counts=True)


def _count_group_pairs(a: _TokenBatch, b: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count group links by id pair, pre-aggregating ids per group to avoid enumerating links."""
    left, right = (
        Csr.of_terms(
            tokens.ids,
            matrix.columns,
            matrix.values,
            tokens.ids.max(initial=0) + 1,
            matrix.width,
        )
        for tokens, matrix in zip((a, b), _group_incidence(a, b))
    )
    counts = left @ right.transposed()
    return counts.rows << 32 | counts.columns, counts.values


def _count_links_by_block(tokens: DualTokenization, kind: LinkKind) -> DataFrame:
    """Count links by `block` and `pair`, where `pair` is `a_id << 32 | b_id`."""
    lengths = tokens.lengths
    count_pairs = {"overlap": _count_overlap_pairs, "group": _count_group_pairs}[kind]

    def count_block_links(block: pa.Table) -> pa.Table:
        partial_counts = [
            count_pairs(a, b)
            for _, a, b in _unpack_token_batches(block.to_batches(), lengths)
        ]
        pairs, counts = map(np.concatenate, zip(*partial_counts))
        totals = pd.Series(counts).groupby(pairs, sort=False).sum()
        block_ids = pa.repeat(block["block"][0], len(totals))
        return pa.table(
            [block_ids, totals.index.to_numpy(), totals.to_numpy()],
            schema=_PAIRS_SCHEMA,
        )

    return tokens.rows.groupBy("block").applyInArrow(
        count_block_links, from_arrow_schema(_PAIRS_SCHEMA)
    )


def _aggregate_corpus_counts(block_counts: DataFrame) -> DataFrame:
    counts = materialize(
        block_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    )
    counts = counts.withColumn("b_id", expr("pair & 4294967295"))
    max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    return skew_join(counts, max_counts, "b_id").selectExpr(
        "pair", "count", "count = highest AS is_best"
    )


def _summarize_alignment(
    doc_ids: pa.Array,
    a: _TokenBatch,
    b: _TokenBatch,
    pair_counts: pd.DataFrame,
    id_strings: pa.Array,
) -> pa.RecordBatch:
    def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[offsets])

    pairs, link_offsets = _overlap_links(a, b)
    pair_indices = pair_counts.index.get_indexer(pairs)
    a_starts, b_starts = _group_offsets(a, b)
    group_offsets = np.searchsorted(a_starts, a.offsets)
    columns = [
        *map(np.diff, (a.offsets, b.offsets, group_offsets, link_offsets)),
        *(
            sum_segments(pair_counts[name].to_numpy()[pair_indices], link_offsets)
            for name in ("is_best", "count")
        ),
        sum_segments(np.diff(a_starts) * np.diff(b_starts), group_offsets),
        _listed(a, b, a_starts, b_starts, id_strings),
    ]
    return pa.record_batch([doc_ids, *columns], _SUMMARY_SCHEMA)


# The delimiter after an id: within a list, after a group's A ids, after its B ids, at document end.
_DELIMITERS = (",", "|", ";", "")


def _build_id_strings(num_ids: int) -> pa.Array:
    return pa.array(
        [f"{i}{delimiter}" for i in range(num_ids) for delimiter in _DELIMITERS],
        pa.large_binary(),
    )


def _listed(
    a: _TokenBatch,
    b: _TokenBatch,
    a_starts: np.ndarray,
    b_starts: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Format each document's groups as a delimited string."""
    run_lengths = np.stack([np.diff(a_starts), np.diff(b_starts)], axis=1).ravel()
    is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    indices = np.empty(len(is_b), np.int64)
    offsets = a.offsets + b.offsets
    indices[np.flatnonzero(~is_b)], indices[np.flatnonzero(is_b)] = a.ids, b.ids
    indices *= len(_DELIMITERS)
    indices[a_starts[1:] + b_starts[:-1] - 1] += _DELIMITERS.index("|")
    indices[a_starts[1:] + b_starts[1:] - 1] += _DELIMITERS.index(";")
    indices[np.unique(offsets)[1:] - 1] += _DELIMITERS.index("") - _DELIMITERS.index(
        ";"
    )
    return concat_by_offsets(id_strings.take(indices), offsets).cast(pa.string())
