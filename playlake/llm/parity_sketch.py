"""Shingle sets and parity sketches used by the tasks of the Jaccard join.

A parity sketch is an array of buckets, and each shingle's hash is XORed into one of them. A shingle
shared by two sets changes both sketches identically, so the Hamming distance between the sketches
is a lower bound on the size of the sets' symmetric difference. 64-bit buckets are selective enough
to use as join keys, while one-bit buckets make sketches fast to compare.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playlake.llm.text import (
    hash_strings,
    offsets_to_parent_indices,
    splitmix64,
    split_words,
)

_MIN_BLOCKS = 128
_BITS_PER_SHINGLE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in `words` and the minimum Jaccard similarity for a match in `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text shorter than the shingle size yields a single shingle.
        """
        words = split_words(texts)
        padding = self.words - 1
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
        positions = np.arange(len(words.codes)) + padding * offsets_to_parent_indices(
            words.offsets
        )
        padded[positions] = hash_strings(words.vocabulary)[words.codes]
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.words):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[shift : shift + len(hashes)]
        hashes = splitmix64(hashes)
        sets = []
        for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
            offset = start + padding * row
            length = stop - start
            shingles = np.sort(
                hashes[offset : offset + max(length - padding, min(length, 1))]
            )
            duplicates = np.flatnonzero(shingles[1:] == shingles[:-1])
            sets.append(
                np.delete(shingles, duplicates) if len(duplicates) else shingles
            )
        return sets

    def max_difference(self, total_size):
        """Return the maximum symmetric difference of two matching sets with this combined size."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def banded_blocks(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (band, slack, blocking keys) for each size band where a non-empty set can match.

        Band b covers pairs whose larger set has more than 2^(b-1) and at most 2^b shingles. The
        blocking keys are the non-zero 64-bit buckets of the set's sketch. A matching set lacks at
        most `slack` of them, so by the pigeonhole principle it shares one of any `slack + 1`. In
        the rare case that a set has fewer keys than that, zero is added as a key too.
        """
        size = len(shingles)
        max_match_size = size * 100 // self.percent
        for band in range(
            (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        ):
            slack = self.max_difference(size + min(max_match_size, 1 << band))
            sketch = np.zeros(
                max(_MIN_BLOCKS, self.max_difference(2 << band) * 7 // 4), np.uint64
            )
            np.bitwise_xor.at(sketch, _bit_indices(shingles, len(sketch)), shingles)
            keys = sketch[sketch != 0]
            yield band, slack, (
                keys if len(keys) > slack else np.append(keys, np.uint64(0))
            )

    def links(
        self,
        sets: Sequence[np.ndarray],
        components: np.ndarray,
        sides: np.ndarray,
        spanning: bool,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (i, j, Jaccard similarity) for matching sets in different `components` and `sides`.

        Pairs are pruned by size difference and one-bit sketch distance, and the remaining
        candidates are verified nearest first. If `spanning` is set, pairs already connected by
        earlier matches are also skipped.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        width = 64 * (_BITS_PER_SHINGLE * int(sizes.mean()) // 64 + 1)
        parities = (
            np.bincount(_bit_indices(shingles, width), minlength=width) & 1
            for shingles in sets
        )
        sketches = np.stack([np.packbits(bits).view(np.uint64) for bits in parities])
        components = components.copy()
        for i in range(1, len(sets)):
            is_eligible = (components[:i] != components[i]) & (sides[:i] != sides[i])
            candidates = np.flatnonzero(is_eligible)
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=int
            )
            distances = np.maximum(distances, abs(sizes[candidates] - sizes[i]))
            within_bound = distances <= self.max_difference(
                sizes[candidates] + sizes[i]
            )
            candidates = candidates[within_bound][
                np.argsort(distances[within_bound], kind="stable")
            ]
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
                overlap = np.count_nonzero(merged[1:] == merged[:-1])
                if 100 * overlap < self.percent * (len(merged) - overlap):
                    continue
                yield i, j, overlap / (len(merged) - overlap)
                if spanning:
                    components[components == components[i]] = components[j]
                    candidates = candidates[components[candidates] != components[i]]


def _bit_indices(shingles: np.ndarray, width: int) -> np.ndarray:
    return (shingles % np.uint64(width)).view(np.int64)
