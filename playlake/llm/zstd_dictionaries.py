"""Train zstandard dictionaries on toxic and ordinary text, and compare how well they compress.

An insult is only a few bytes of an otherwise ordinary text, so two techniques keep random matches
from masking the signal. First, words are hashed to fixed-width codes, so short and long words have
equal weight, only whole stems and words match, and a phrase matches more than its words do
separately. Second, both dictionaries are trained only on the text that separates the classes: the
toxic one on spans that are far more frequent in toxic texts, and the ordinary one on how ordinary
texts use the words in those spans. Words that are benign on their own therefore cost the same with
either dictionary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from playlake.llm.text import hash_strings, splitmix64, split_words, iter_text_slices

_STEM_LETTERS = 4
_CODE_BYTES = 8

# Each word has one code for its stem and one for each n-gram ending at it, up to this length.
_PHRASE_WORDS = 3

# Windows overlap so that every short span is fully contained in one of them. In longer windows,
# zstandard would skip ahead so far that finding a match becomes unreliable.
WINDOW_WORDS = 32
WINDOW_STRIDE = 27
BEST_WINDOWS = 4

_MAX_DICTIONARY_BYTES = 1 << 20
_SAMPLE_BYTES = 1024

# zstandard stores a window uncompressed unless it saves enough bytes, which would hide a single
# match without this compressible prefix.
PRIMING_BYTES = bytes(64)

# A discriminative code must be at least this many times as frequent in toxic documents as others.
_MIN_ODDS_RATIO = 20
# A toxic document covered by this many selected codes no longer counts as support for others.
_CODES_PER_DOCUMENT = 4


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two dictionaries. Both apply to documents encoded by `encode_texts`."""

    toxic: bytes = b""
    ordinary: bytes = b""

    @classmethod
    def train(cls, toxic: pa.Array, ordinary: pa.Array) -> "Dictionaries":
        """Train both dictionaries. Without discriminative codes, both are empty and save nothing."""
        discriminative_codes = _find_discriminative_codes(toxic, ordinary)
        if not len(discriminative_codes):
            return cls()
        toxic_codes = np.concatenate(
            [
                codes[_discriminative_span_mask(codes, discriminative_codes)]
                for codes in _iter_code_batches(toxic)
            ]
        )
        benign_codes = np.setdiff1d(toxic_codes, discriminative_codes)
        ordinary_codes = np.concatenate(
            [
                codes[_is_in(codes, benign_codes)]
                for codes in _iter_code_batches(ordinary)
            ]
        )
        dict_size = min(
            8 * _CODE_BYTES * (len(discriminative_codes) + len(benign_codes)) + 1024,
            _MAX_DICTIONARY_BYTES,
        )
        return cls(
            _train_dictionary(toxic_codes, dict_size),
            _train_dictionary(ordinary_codes, dict_size),
        )

    def savings(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Return the bytes the toxic dictionary saves over the ordinary one per encoded document.

        Only the `BEST_WINDOWS` windows with the largest savings are counted.
        """
        compress_toxic, compress_ordinary = (
            build_compressor(content).compress
            for content in (self.toxic, self.ordinary)
        )

        def compute_savings(codes: np.ndarray) -> int:
            starts = range(
                0, max(len(codes) - (WINDOW_WORDS - WINDOW_STRIDE), 1), WINDOW_STRIDE
            )
            windows = (
                PRIMING_BYTES + codes[start : start + WINDOW_WORDS].tobytes()
                for start in starts
            )
            window_savings = (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            )
            return sum(nlargest(BEST_WINDOWS, window_savings))

        return np.fromiter(map(compute_savings, documents), float)


def encode_texts(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as one row of codes per word, ignoring case and surrounding punctuation."""
    words = split_words(texts)
    trim_pattern = r"^[^\pL\pN]+|[^\pL\pN]+$"
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, trim_pattern, "")
    )
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LETTERS)
    codes = [
        hash_strings(stems, seed=1)[words.codes],
        hash_strings(normalized)[words.codes],
    ]
    for _ in range(1, _PHRASE_WORDS):
        prefix_codes = np.append(np.uint64(0), codes[-1])
        prefix_codes[words.offsets] = 0
        codes.append(splitmix64(prefix_codes[:-1]) ^ codes[1])
    return np.split(np.column_stack(codes), words.offsets[1:-1])


def log2_length_buckets(documents: Sequence[np.ndarray]) -> np.ndarray:
    """Return log2 of each document's length in windows, rounded to the nearest 0.5."""
    return (
        np.round(2 * np.log2([len(codes) // WINDOW_WORDS + 1 for codes in documents]))
        / 2
    )


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, so match costs are equal across classes."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=21,
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + PRIMING_BYTES, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _train_dictionary(codes: np.ndarray, dict_size: int) -> bytes:
    """Train a dictionary of `dict_size` bytes, or return the input bytes if too few to train on."""
    data = codes.tobytes()
    if len(data) <= max(2 * dict_size, 8 * _SAMPLE_BYTES):
        return data
    samples = [
        data[start : start + _SAMPLE_BYTES]
        for start in range(0, len(data), _SAMPLE_BYTES)
    ]
    return zstandard.train_dictionary(
        dict_size, samples, k=4 * _CODE_BYTES, d=_CODE_BYTES, split_point=1.0
    ).as_bytes()


def _encode_in_batches(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Encode texts in batches, since codes use several times as much memory as their texts."""
    return (
        encode_texts(batch["text"])
        for batch in iter_text_slices([pa.record_batch({"text": texts})])
    )


def _iter_code_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    return map(np.concatenate, _encode_in_batches(texts))


def _distinct_codes(codes: np.ndarray) -> np.ndarray:
    sorted_codes = np.sort(codes, axis=None)
    return np.delete(
        sorted_codes, np.flatnonzero(sorted_codes[1:] == sorted_codes[:-1])
    )


def _is_in(codes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(codes.ravel(), pa.array(value_set))).reshape(codes.shape)


def _discriminative_span_mask(
    codes: np.ndarray, discriminative_codes: np.ndarray
) -> np.ndarray:
    """Return a mask of the discriminative codes and the words and shorter n-grams within them."""
    mask = _is_in(codes, discriminative_codes)
    for ngram_size in range(_PHRASE_WORDS, 1, -1):
        mask[:, ngram_size - 1] |= mask[:, ngram_size] | np.roll(
            mask[:, ngram_size], -1
        )
    return mask


def _find_discriminative_codes(toxic: pa.Array, ordinary: pa.Array) -> np.ndarray:
    """Find the codes that are significantly overrepresented in toxic documents."""
    toxic_documents = [
        _distinct_codes(codes) for batch in _encode_in_batches(toxic) for codes in batch
    ]
    flat_codes = np.concatenate([np.empty(0, np.uint64), *toxic_documents])
    flat_codes.sort()
    codes, duplicate_counts = np.unique(
        flat_codes[1:][flat_codes[1:] == flat_codes[:-1]], return_counts=True
    )
    toxic_counts = duplicate_counts + 1
    ordinary_counts = np.zeros(len(codes), int)
    toxic_total = len(flat_codes)
    ordinary_total = 0
    for batch in _encode_in_batches(ordinary):
        flat_codes = np.concatenate(list(map(_distinct_codes, batch)))
        ordinary_counts += np.bincount(
            pc.index_in(flat_codes, pa.array(codes)).drop_null(), minlength=len(codes)
        )
        ordinary_total += len(flat_codes)
    if not toxic_total or not ordinary_total:
        return codes[:0]
    toxic_prior = toxic_total / (toxic_total + ordinary_total)
    doc_counts = toxic_counts + ordinary_counts
    llr = toxic_counts * np.log(toxic_counts / (doc_counts * toxic_prior))
    llr += ordinary_counts * np.log(
        np.maximum(ordinary_counts, 1) / (doc_counts * (1 - toxic_prior))
    )
    # Correct for multiple testing: the log-likelihood ratio (LLR) threshold grows with the number
    # of codes that are at least as frequent.
    num_comparisons = len(doc_counts) - np.searchsorted(np.sort(doc_counts), doc_counts)
    meets_odds_ratio = (
        toxic_counts * (1 - toxic_prior)
        >= _MIN_ODDS_RATIO * ordinary_counts * toxic_prior
    )
    candidates = np.flatnonzero(meets_odds_ratio & (llr > np.log(num_comparisons)))
    return (
        _prune_redundant_codes(codes[candidates], llr[candidates], toxic_documents)
        if len(candidates)
        else codes[:0]
    )


def _prune_redundant_codes(
    codes: np.ndarray, scores: np.ndarray, documents: list[np.ndarray]
) -> np.ndarray:
    """Greedily keep codes found in at least two documents not yet covered by higher-scoring codes.

    `codes` must be sorted in ascending order. Without pruning, near-duplicates of one toxic
    document would make all its rare words look discriminative.
    """
    postings = [[] for _ in codes]
    for doc_index, doc_codes in enumerate(documents):
        code_indices = np.searchsorted(codes, doc_codes)
        for code_index in code_indices[
            codes.take(code_indices, mode="clip") == doc_codes
        ].tolist():
            postings[code_index].append(doc_index)
    coverage = np.zeros(len(documents), int)
    selected_indices = []
    for code_index in np.argsort(-scores, kind="stable"):
        if np.count_nonzero(coverage[postings[code_index]] < _CODES_PER_DOCUMENT) >= 2:
            coverage[postings[code_index]] += 1
            selected_indices.append(code_index)
    return codes[selected_indices]
