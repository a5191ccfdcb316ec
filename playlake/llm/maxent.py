"""Task-local implementation of a hashed maximum-entropy language model with hierarchical softmax.

The vocabulary is recursively split into `width` classes until every token is a leaf. A token's
probability is the product of one softmax per level, following Goodman (2001), so the number of
classes scales with the vocabulary and frequent tokens have short paths. A context's n-gram and
skip-gram features are hashed to rows of one weight table (Mikolov et al., 2011), so a softmax costs
a few row lookups. The logits start from the unigram distribution: the model with zero weights.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import exp, gcd, log, prod
from operator import imul
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.text import flatten_words, splitmix64

# End-of-text token. It cannot collide with a word, because words are never empty.
END_TOKEN = ""
_END_RANK = 0

_BATCH_TOKENS = 2048
_CACHE_LINE_FLOATS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
# Cap on all features' combined contribution to a logit, which keeps products within float range.
_MAX_LOGIT = 40


@dataclass(frozen=True)
class MaxEntConfig:
    """Model hyperparameters. A feature is a tuple of lags: (1, 2) is a trigram, (2,) a skip-gram."""

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 32
    table_bits: int = 17
    listed_tokens: int = 1 << 17
    learning_rate: float = 0.6
    # Added to a row's squared gradients, so that rarely seen features get only small updates.
    damping: float = 100.0

    def new_weights(self) -> np.ndarray:
        return np.zeros((1 << self.table_bits, self.width), np.float32)


class TokenBatch(NamedTuple):
    """Texts encoded as vocabulary indices. Text i is `ranks[offsets[i]:offsets[i + 1]]`."""

    ranks: np.ndarray
    offsets: np.ndarray
    unlisted: pa.ListArray


class Vocabulary(NamedTuple):
    """The listed tokens, most frequent first, then hash buckets for all others from index `rest`.

    A token's weight is its count + 1. A bucket's weight is the sum of its tokens' weights, plus 1
    for an unknown token. Tokens in the same bucket split its probability by weight. See
    `_build_class_hierarchy` for the other fields.
    """

    tokens: pa.Array
    log_weights: np.ndarray
    cells: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: pa.Array,
        counts: np.ndarray,
        bucket_weights: np.ndarray,
        width: int,
    ) -> Self:
        """Build from `tokens`, starting with `END_TOKEN`, and each bucket's total token weight."""
        weights = np.append(counts, bucket_weights) + 1
        # Less frequent tokens with a common prefix tend to behave alike, so they share classes.
        num_frequent = min(len(tokens), width * width // 2)
        order = np.arange(len(weights))
        order[num_frequent : len(tokens)] = (
            num_frequent + pc.sort_indices(tokens[num_frequent:]).to_numpy()
        )
        return cls(
            tokens, np.log10(weights), *_build_class_hierarchy(weights, order, width)
        )

    @property
    def rest(self) -> int:
        return len(self.tokens)

    def read(self, texts: pa.Array) -> TokenBatch:
        """Encode each non-null text as its words followed by the end token."""
        words, offsets = flatten_words(texts)
        ranks = np.array(pc.index_in(words, self.tokens).fill_null(self.rest))
        unlisted_indices = np.flatnonzero(ranks == self.rest)
        unlisted = pa.ListArray.from_arrays(
            unlisted_indices.searchsorted(offsets), words.take(unlisted_indices)
        )
        unlisted_bytes = unlisted.values.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(crc32, unlisted_bytes), np.int64, len(unlisted_indices)
        )
        ranks[unlisted_indices] += hashes % (len(self.log_weights) - self.rest)
        ranks_with_end = np.insert(ranks, offsets[1:], _END_RANK)
        return TokenBatch(ranks_with_end, offsets + np.arange(len(offsets)), unlisted)


class Predictor:
    """Scores tokens with a weight table and trains that table.

    Weights are stored exponentiated, so that a softmax is a product of a few rows.
    """

    def __init__(
        self, config: MaxEntConfig, vocabulary: Vocabulary, weights: np.ndarray
    ):
        self._shape, self._vocabulary = config, vocabulary
        self._bound = _MAX_LOGIT / len(config.features)
        self._factors = weights.clip(
            -self._bound, self._bound, out=_allocate_aligned(weights.shape)
        )
        np.exp(self._factors, out=self._factors)
        # A feature's hash is a sum of random codes, one for the token at each of its lags.
        feature_lags = [(lags, lag) for lags in config.features for lag in lags]
        codes = splitmix64(
            np.arange(len(feature_lags) * len(vocabulary.log_weights), dtype=np.uint64)
        )
        self._codes = dict(
            zip(feature_lags, codes.astype(np.uint32).reshape(len(feature_lags), -1))
        )

    @property
    def weights(self) -> np.ndarray:
        return np.log(self._factors.clip(exp(-self._bound), exp(self._bound)))

    def log_probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return log10 P(token | context). Unlisted tokens get their hash bucket's probability."""
        probs = np.ones(len(tokens.ranks))
        ones = np.ones(self._shape.width, np.float32)
        row_offsets = np.arange(_BATCH_TOKENS) * self._shape.width
        batches = (
            slice(start, start + _BATCH_TOKENS)
            for start in range(0, len(probs), _BATCH_TOKENS)
        )
        for positions, _, exp_logits, targets in self._softmaxes(tokens, batches):
            probs[positions] *= exp_logits.take(
                row_offsets[: len(targets)] + targets
            ) / (exp_logits @ ones)
        return np.log(probs) / log(10)

    def learn(
        self, tokens: TokenBatch, squared_grads: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one pass of sparse mini-batch AdaGrad, accumulating `squared_grads` per row in place.

        The gradient is the target outcome minus the expected one. A single sample from the softmax
        is an unbiased estimate of that expectation, so each token updates only two weights per row.
        """
        config = self._shape
        factors = self._factors.ravel()
        # A batch takes tokens at a fixed stride, so that no single text dominates a step.
        stride = -(-len(tokens.ranks) // _BATCH_TOKENS)
        batches = (slice(start, None, stride) for start in range(stride))
        for _, rows, exp_logits, targets in self._softmaxes(tokens, batches):
            samples = _sample_categorical(exp_logits, rng)
            mismatches = np.flatnonzero(samples != targets)
            rows = rows.take(mismatches, axis=1)
            old_squared_grads = squared_grads.take(rows)
            np.add.at(squared_grads, rows.ravel(), np.float32(1))
            new_squared_grads = squared_grads.take(rows)
            # Cap the change in a logit at 1, however many tokens in the batch share a context.
            min_inverse_lr = (new_squared_grads - old_squared_grads) * len(rows)
            inverse_lr = np.maximum(
                np.sqrt(new_squared_grads + config.damping) / config.learning_rate,
                min_inverse_lr,
            )
            steps = np.exp(1 / inverse_lr).ravel()
            rows = rows * config.width
            np.multiply.at(factors, (rows + targets[mismatches]).ravel(), steps)
            np.divide.at(factors, (rows + samples[mismatches]).ravel(), steps)

    def _softmaxes(
        self, tokens: TokenBatch, batches: Iterable[slice]
    ) -> Iterator[tuple]:
        """Yield token positions, weight rows, exponentiated logits and targets per batch and level."""
        config = self._shape
        contexts = self._contexts(tokens)
        for batch in batches:
            positions = np.arange(*batch.indices(len(tokens.ranks)))
            context = contexts[:, batch].copy()
            paths = self._vocabulary.cells[tokens.ranks[batch]]
            for cells in paths.T:
                if not len(active := np.flatnonzero(cells >= 0)):
                    break
                class_ids, targets = np.divmod(cells[active], config.width)
                hashes = (
                    context.take(active, axis=1) + class_ids.astype(np.uint32)
                ) * _HASH_MULTIPLIER
                rows = (hashes >> np.uint32(32 - config.table_bits)).astype(np.int64)
                exp_logits = reduce(imul, map(self._fetch, rows))
                exp_logits *= self._vocabulary.priors.take(class_ids, axis=0)
                yield positions[active], rows, exp_logits, targets

    def _fetch(self, rows: np.ndarray) -> np.ndarray:
        # Prefetch every cache line so that memory stalls overlap, which they do not during a copy.
        row_offsets = rows * self._shape.width
        flat_factors = self._factors.ravel()
        for line_offset in range(0, self._shape.width, _CACHE_LINE_FLOATS):
            flat_factors[line_offset:].take(row_offsets, mode="clip")
        return self._factors.take(rows, axis=0, mode="clip")

    def _contexts(self, tokens: TokenBatch) -> np.ndarray:
        """Compute each feature's hash at each token, left-padding texts with end tokens."""
        features = self._shape.features
        ranks = tokens.ranks
        contexts = np.zeros((len(features), len(ranks)), np.uint32)
        for lag in range(1, max(map(max, features)) + 1):
            ranks = np.roll(ranks, 1)
            ranks[tokens.offsets[:-1]] = _END_RANK
            for context, lags in zip(contexts, features):
                if lag in lags:
                    context += self._codes[lags, lag].take(ranks)
        return contexts


def _build_class_hierarchy(
    weights: np.ndarray, order: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the ordered tokens into contiguous classes of similar weight until each is a leaf.

    Returns each token's cell at every level (-1 below its leaf) and each cell's prior probability
    within its class. A cell is encoded as the class id times `width`, plus the child index.
    """
    class_ids = np.zeros(len(order), np.int64)
    levels = []
    priors = []
    while len(order):
        token_weights = weights[order]
        _, class_starts, class_ids, class_sizes = np.unique(class_ids, True, True, True)
        prefix_sums = np.cumsum(token_weights) - token_weights
        class_weights = np.add.reduceat(token_weights, class_starts)
        midpoints = (
            prefix_sums - prefix_sums[class_starts][class_ids] + token_weights / 2
        ) / class_weights[class_ids]
        index_in_class = np.arange(len(order)) - class_starts[class_ids]
        child_indices = np.where(
            class_sizes[class_ids] <= width,
            index_in_class,
            (midpoints * width).astype(np.int64),
        )
        cells = class_ids * width + child_indices
        levels.append(np.full(len(weights), -1, np.int32))
        levels[-1][order] = cells + width * sum(map(len, priors))
        level_priors = np.bincount(
            cells, token_weights / class_weights[class_ids], len(class_sizes) * width
        )
        priors.append(level_priors.reshape(-1, width))
        needs_split = np.bincount(cells)[cells] > 1
        order = order[needs_split]
        class_ids = cells[needs_split]
    return np.column_stack(levels), np.vstack(priors, dtype=np.float32)


def _sample_categorical(exp_logits: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample one outcome per row, weighted by `exp_logits`: first a block, then an index in it."""

    def sample_block(weights: np.ndarray, block_size: int) -> np.ndarray:
        cumulative = (
            np.tri(weights.shape[1], dtype=np.float32)[
                block_size - 1 :: block_size
            ].copy()
            @ weights.T
        )
        thresholds = cumulative[-1] * rng.random(len(weights), np.float32)
        return (
            (cumulative[:-1] <= thresholds)
            .sum(axis=0, dtype=np.uint16)
            .astype(np.int64)
        )

    block_size = gcd(exp_logits.shape[1], 8)
    block_ids = sample_block(exp_logits, block_size)
    flat_block_ids = (
        np.arange(0, exp_logits.size // block_size, exp_logits.shape[1] // block_size)
        + block_ids
    )
    return block_ids * block_size + sample_block(
        exp_logits.reshape(-1, block_size).take(flat_block_ids, axis=0, mode="clip"), 1
    )


def _allocate_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized cache-aligned array, so rows span as few cache lines as possible."""
    buffer = np.empty(prod(shape) + _CACHE_LINE_FLOATS, np.float32)
    start = -buffer.ctypes.data // buffer.itemsize % _CACHE_LINE_FLOATS
    return buffer[start : start + prod(shape)].reshape(shape)
