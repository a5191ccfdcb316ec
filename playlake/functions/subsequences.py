"""Vectorized longest common subsequence (LCS) lengths for batches of string pairs.

Implements the bit-vector algorithm of Crochemore et al. (2001), with one NumPy row per pair. Each
row holds one bit per character of the first string, packed into 64-bit words. Each iteration
advances all rows by one character of their second strings.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BITS = 64
_ALL_ONES = np.uint64(2**_WORD_BITS - 1)

# Batches are split in half until the match mask table fits in this many words.
_MAX_TABLE_WORDS = 1 << 22


def common_lengths(firsts: pa.Array, seconds: pa.Array) -> np.ndarray:
    """Return the LCS length, in code points, of each pair of non-null strings."""
    word_counts = -(-pc.utf8_length(firsts).to_numpy() // _WORD_BITS)
    longest_first = np.argsort(-pc.utf8_length(seconds).to_numpy())
    lengths = np.zeros(len(firsts), np.int32)
    for width in np.unique(word_counts[word_counts > 0]).tolist():
        indices = longest_first[word_counts[longest_first] == width]
        lengths[indices] = _bit_parallel_lcs(
            firsts.take(indices), seconds.take(indices), width
        )
    return lengths


def _bit_parallel_lcs(firsts: pa.Array, seconds: pa.Array, width: int) -> np.ndarray:
    """Compute LCS lengths with `width`-word bit vectors. `seconds` must be sorted longest first."""
    encoded_firsts = firsts.dictionary_encode()
    first_chars, first_starts, first_lengths = _to_code_points(
        encoded_firsts.dictionary
    )
    second_chars, second_starts, second_lengths = _to_code_points(seconds)
    # Characters that do not occur in `firsts` all map to symbol 0.
    is_present = (
        np.bincount(first_chars, minlength=int(second_chars.max(initial=0)) + 1) > 0
    )
    symbols = np.cumsum(is_present) * is_present
    alphabet_size = int(is_present.sum()) + 1
    if (
        len(first_lengths) > 1
        and len(first_lengths) * alphabet_size * width > _MAX_TABLE_WORDS
    ):
        halves = slice(len(firsts) // 2), slice(len(firsts) // 2, None)
        return np.concatenate(
            [_bit_parallel_lcs(firsts[half], seconds[half], width) for half in halves]
        )

    text_idx = np.repeat(np.arange(len(first_lengths)), first_lengths)
    word_idx, bit_idx = np.divmod(
        np.arange(len(first_chars)) - first_starts[text_idx], _WORD_BITS
    )
    match_masks = np.zeros((len(first_lengths) * alphabet_size, width), np.uint64)
    flat_idx = (text_idx * alphabet_size + symbols[first_chars]) * width + word_idx
    np.add.at(
        match_masks.reshape(-1), flat_idx, np.uint64(1) << bit_idx.astype(np.uint64)
    )

    mask_offsets = encoded_firsts.indices.to_numpy().astype(np.int64) * alphabet_size
    second_chars = symbols.take(second_chars)
    unmatched = np.full((len(firsts), width), _ALL_ONES)
    for step, num_active in enumerate(
        np.searchsorted(-second_lengths, -np.arange(second_lengths[0]))
    ):
        active = unmatched[:num_active]
        matches = active & match_masks.take(
            mask_offsets[:num_active]
            + second_chars.take(second_starts[:num_active] + step),
            axis=0,
        )
        active[:] = _add_multiword(active, matches) | (active ^ matches)
    return np.bitwise_count(~unmatched).sum(axis=1)


def _add_multiword(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add multiword integers stored one per row, least significant word first."""
    sums = left + right
    if sums.shape[1] > 1:
        # A carry propagates through all-ones words, so it comes from the last word with a zero bit.
        carry_sources = np.maximum.accumulate(
            (sums != _ALL_ONES) * np.arange(sums.shape[1]), axis=1
        )
        sums[:, 1:] += np.take_along_axis(sums < left, carry_sources[:, :-1], axis=1)
    return sums


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, with their start offsets and lengths."""
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts)
    joined = pc.binary_join(text_list, pa.scalar("", texts.type))[0].as_py()
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<i4"),
        np.cumsum(lengths) - lengths,
        lengths,
    )
