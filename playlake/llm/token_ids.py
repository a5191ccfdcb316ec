"""Batch encoding of texts to token ids, running the tokenizer only on uncached words."""

import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playlake.llm.text import lengths_to_offsets
from playlake.llm.word_cache import (
    IS_NON_SPACE_BYTE,
    SPACE,
    WordCache,
    find_punctuation_after_letters,
    buffers,
    find_byte_level_splits,
    pieces,
)

TOKEN_DTYPE = np.dtype("<u4")

# The symbol SentencePiece uses to represent a space.
_METASPACE = "▁"
_WORDS_PER_CALL = 48


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` under TOKENIZER_DIR."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class _CachingEncoder(ABC):
    """Base encoder that splits at guaranteed token boundaries and encodes each distinct word once.

    Falls back to encoding whole texts if the tokenizer has no known safe split points.
    """

    def __init__(self, by_word: bool):
        self._by_word, self._cache = by_word, WordCache()

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The decoded bytes of each token, indexed by id."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning concatenated token ids and per-text offsets."""
        if not self._by_word:
            return buffers(self._encode_each(texts), TOKEN_DTYPE)
        return buffers(
            self._cache.apply(self._encode_words, *self._cut(texts)), TOKEN_DTYPE
        )

    @abstractmethod
    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized texts and split offsets that never fall inside a token."""

    @abstractmethod
    def _encode(self, text: str) -> list[int]:
        """Encode a whole text or a segment between two split points."""

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = buffers(words)
        is_prefixed = (np.diff(offsets) > 1) & (data[offsets[:-1]] == SPACE)
        is_prefixed &= IS_NON_SPACE_BYTE[data.take(offsets[:-1] + 1, mode="clip")]
        ids = self._encode_together(words.filter(is_prefixed)), self._encode_each(
            words.filter(~is_prefixed)
        )
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(~is_prefixed, kind="stable"))
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Batch-encode words that have a single leading space, then split the ids by word."""
        data, offsets = buffers(words)
        chunks = pieces(data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1]))
        ids = np.fromiter(
            chain.from_iterable(map(self._encode, _to_string_list(chunks))), TOKEN_DTYPE
        )
        token_offsets = lengths_to_offsets(
            pc.binary_length(self.spellings).to_numpy()[ids]
        )
        return pieces(ids, np.searchsorted(token_offsets, offsets))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [
            np.array(self._encode(text), TOKEN_DTYPE).tobytes()
            for text in _to_string_list(texts)
        ]
        return pa.array(encoded, pa.large_binary())


class TextEncoder(_CachingEncoder):
    """Caching encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`.

    Special token strings in the input are encoded as special tokens unless `special_as_text` is set.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._names = [
            token.content
            for token in added_tokens
            if not (token.special and special_as_text)
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        super().__init__(
            by_word=self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    @cached_property
    def spellings(self) -> pa.Array:
        # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
        remapped_bytes = (
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        )
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        decoded = [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]
        return pa.array(decoded, pa.large_binary())

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = buffers(texts)
        splits = find_byte_level_splits(data)
        # Don't split texts with added tokens, which change how preceding whitespace is tokenized.
        for added_token in self._names:
            if added_token.encode() in data.tobytes():
                has_token = pc.match_substring(texts, added_token).to_numpy(
                    zero_copy_only=False
                )
                splits = splits[
                    ~has_token[np.searchsorted(offsets, splits, "right") - 1]
                ]
        return texts, splits

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class SentencePieceEncoder(_CachingEncoder):
    """Caching encoder whose ids match `SentencePieceProcessor.encode(text)`."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        probe = " a  B\t\nＡé "
        crosses_split = pc.match_substring_regex(self.spellings, r"[^ ] |[A-Za-z][.,]")
        super().__init__(
            by_word=self._model.normalize(probe).replace(_METASPACE, " ") == f" {probe}"
            and self._model.is_byte(self._model.piece_to_id("<0x00>"))
            and not pc.any(crosses_split).as_py()
        )
        # SentencePiece prepends a space to its input; a dummy letter before the segment absorbs it.
        self._lead = "a" if self._by_word else ""
        self._lead_ids = len(self._model.encode(self._lead))

    @cached_property
    def spellings(self) -> pa.Array:
        def decode_piece(piece: str) -> bytes:
            byte_match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            return (
                bytes.fromhex(byte_match[1])
                if byte_match
                else piece.replace(_METASPACE, " ").encode()
            )

        tokens = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        return pa.array(map(decode_piece, tokens), pa.large_binary())

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if _METASPACE.encode() in buffers(texts)[0].tobytes():
            texts = pc.replace_substring(texts, _METASPACE, " ")
        texts = add_prefix_space(texts)
        data, _ = buffers(texts)
        space_starts = np.flatnonzero((data[1:] == SPACE) & (data[:-1] != SPACE)) + 1
        return texts, np.concatenate(
            [space_starts, find_punctuation_after_letters(data)]
        )

    def _encode(self, text: str) -> list[int]:
        return self._model.encode(self._lead + text)[self._lead_ids :]


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to every non-empty text."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), empty, space)
    return pc.binary_join_element_wise(prefix, texts, empty)


def _to_string_list(values: pa.Array) -> list[str]:
    return values.cast(pa.large_string()).to_pylist()
