"""Convert texts word by word, caching the result for each distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

# UTF-8 byte class lookup tables. Non-ASCII whitespace starts with one of these four lead bytes.
_BYTE_VALUES = np.arange(256)
IS_NON_SPACE_BYTE = (_BYTE_VALUES > SPACE) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER_BYTE = np.isin(_BYTE_VALUES | 0x20, np.arange(ord("a"), ord("z") + 1))

_MAX_WORDS = 500_000
_MAX_CACHE_BYTES = 16 << 20


class WordCache:
    """A size-bounded cache of per-word `convert` results.

    `convert` takes distinct words and returns one result per word, both as `large_binary` arrays.
    """

    def __init__(self):
        self._words = self._results = pa.array([], pa.large_binary())

    def apply(
        self, convert: Callable, texts: pa.Array, split_offsets: np.ndarray
    ) -> pa.Array:
        """Split each text into words, convert them, and concatenate the results.

        `split_offsets` are byte offsets into the concatenated texts.
        """
        data, text_offsets = buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[split_offsets] = is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = pieces(data, split_offsets).dictionary_encode()
        cache_indices = self._remember(convert, words.dictionary)
        results = self._results.take(cache_indices[words.indices.to_numpy()])
        return concat_by_offsets(results, np.searchsorted(split_offsets, text_offsets))

    def _remember(self, convert: Callable, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, converting and storing any cache misses."""
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        num_within_byte_limit = (
            np.searchsorted(buffers(self._words)[1], _MAX_CACHE_BYTES) - 1
        )
        num_retained = min(num_within_byte_limit, _MAX_WORDS)
        hit_indices = pc.index_in(self._words[:num_retained], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hit_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            hit_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = num_retained + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words[:num_retained], misses])
        self._results = pa.concat_arrays(
            [self._results[:num_retained], convert(misses) if len(misses) else misses]
        )
        return cache_indices


def find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the offsets of periods and commas that follow an ASCII letter."""
    offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return offsets[_IS_LETTER_BYTE[data[offsets - 1]]]


def find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level BPE pre-tokenizer splits regardless of context."""
    space_offsets = np.flatnonzero(data[:-1] == SPACE)
    return np.concatenate(
        [
            space_offsets[IS_NON_SPACE_BYTE[data[space_offsets + 1]]],
            find_punctuation_after_letters(data),
        ]
    )


def pieces(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of `data` between consecutive offsets as a `large_binary` array."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def buffers(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data viewed as `dtype`, and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive offsets into `large_binary` values (zero-copy)."""
    data, byte_offsets = buffers(values)
    return pieces(data, byte_offsets[offsets])
