"""Byte-level BPE encoding and decoding of whole texts, with tiktoken-compatible token ids.

Each task opens its own in-process DuckDB. Encoding expands words into token-position rows and
applies the merge table in a recursive query; decoding is an ordered aggregation (see
`bpe_queries`). Each task caches results for words and id sequences, so each distinct value is
queried once. Nothing is shuffled, and only the vocabulary is broadcast.
"""

import base64
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from playlake.llm.bpe_queries import TOKEN_ID_DTYPE, MergeTable
from playlake.llm.text import lengths_to_offsets, text_or_empty
from playlake.llm.token_ids import resolve_vocabulary_path
from playlake.llm.word_cache import (
    WordCache,
    buffers,
    find_byte_level_splits,
    concat_by_offsets,
    pieces,
)

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ByteBpe:
    """Token ranks, which also serve as ids, and a `pattern` whose matches are encoded separately."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token.")

    @classmethod
    def load(cls, file: str | None = None, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Read a rank file, by default `byte_bpe_multi_50k.tiktoken` in TOKENIZER_DIR."""
        fields = (
            resolve_vocabulary_path(file, "byte_bpe_multi_50k.tiktoken")
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


def encode_texts(
    df: DataFrame, bpe: ByteBpe, *, text_column: str = "text", ids_column: str = "ids"
) -> DataFrame:
    """Encode each text as a token id array in `ids_column`, replacing the column if it exists.

    There are no special tokens, and the leftmost pair merges first on ties. Null or empty text
    yields an empty array. Texts and words are never truncated. Invalid UTF-8 is read as U+FFFD.
    All rows, including duplicates, and other columns are preserved; empty input gives empty output.
    """
    bpe_broadcast = df.sparkSession.sparkContext.broadcast((bpe.ranks, bpe.pattern))

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(BpeCodec(ByteBpe(*bpe_broadcast.value))) as codec:
            yield from map(codec.encode, batches)

    return df.withColumn(
        ids_column, encode_batches(make_valid_utf8(text_or_empty(text_column)))
    )


def decode_ids(
    df: DataFrame,
    bpe: ByteBpe,
    *,
    ids_column: str = "ids",
    bytes_column: str = "decoded"
) -> DataFrame:
    """Decode each token id array to bytes in `bytes_column`, replacing the column if it exists.

    A null or empty array decodes to empty bytes, and a null or unknown id decodes to U+FFFD.
    All rows, including duplicates, and other columns are preserved; empty input gives empty output.
    """
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(bpe.ranks)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(BpeCodec(ByteBpe(ranks_broadcast.value))) as codec:
            yield from map(codec.decode, batches)

    return df.withColumn(
        bytes_column, decode_batches(col(ids_column).try_cast("array<int>"))
    )


class BpeCodec:
    """A task-local codec with a merge table and caches of encoded words and decoded sequences."""

    def __init__(self, bpe: ByteBpe):
        self._table = MergeTable(bpe.ranks)
        self._pattern = regex.compile(bpe.pattern)
        self._words, self._runs = WordCache(), WordCache()
        # Ids can be split anywhere; splitting before whitespace or punctuation improves cache hits.
        self._opens_run = np.zeros(max(bpe.ranks.values()) + 1, bool)
        self._opens_run[
            [rank for token, rank in bpe.ranks.items() if token[0] in b" .,\n"]
        ] = True

    def close(self) -> None:
        self._table.close()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as a list of token ids."""
        encoded = [
            self._words.apply(self._encode_words, chunk, self._cuts(chunk))
            for chunk in _slice_by_bytes(texts)
        ]
        ids, offsets = buffers(pa.concat_arrays(encoded), TOKEN_ID_DTYPE)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = []
        for chunk in _slice_by_bytes(
            pieces(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
            )
        ):
            sequence_starts = np.flatnonzero(
                self._opens_run.take(buffers(chunk, TOKEN_ID_DTYPE)[0], mode="clip")
            )
            decoded.append(
                self._runs.apply(
                    self._table.spell, chunk, sequence_starts * TOKEN_ID_DTYPE.itemsize
                )
            )
        return pa.concat_arrays(decoded).cast(pa.binary())

    def _cuts(self, texts: pa.Array) -> np.ndarray:
        """Return guaranteed split offsets, so the regex scans each distinct segment only once."""
        is_default_pattern = self._pattern.pattern == SPLIT_PATTERN
        return (
            find_byte_level_splits(buffers(texts)[0])
            if is_default_pattern
            else np.empty(0, int)
        )

    def _encode_words(self, segments: pa.Array) -> pa.Array:
        words, offsets = [], [0]
        for segment in segments.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            words += [match[0] for match in self._pattern.finditer(segment) if match[0]]
            offsets.append(len(words))
        dict_encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        return concat_by_offsets(
            self._table.encode(dict_encoded.dictionary).take(dict_encoded.indices),
            offsets,
        )


def _slice_by_bytes(values: pa.Array) -> list[pa.Array]:
    """Split a string or binary array into one or more size-bounded slices, keeping values whole."""
    offsets = buffers(values)[1]
    split_indices = np.unique(
        np.searchsorted(offsets, np.arange(_SLICE_BYTES, offsets[-1], _SLICE_BYTES))
    )
    return [
        values[start:stop] for start, stop in pairwise([0, *split_indices, len(values)])
    ]
