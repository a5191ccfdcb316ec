"""Train a maximum-entropy language model on a corpus and score texts with it.

Every token in the corpus is counted, and the counts stay in a DataFrame. Only two objects of
bounded size are broadcast: the vocabulary, in which all but the most frequent tokens are hashed,
and the hashed weights. Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in
each step, every worker runs gradient descent from the current weights over its shard of the texts,
and Spark aggregates the weight deltas. Each text is trained on once, with its worker, step and
order determined by a hash. During scoring, rare tokens get their exact counts through a join; hot
keys are all among the frequent tokens, so they are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from playlake.llm.maxent import END_TOKEN, MaxEntConfig, Predictor, Vocabulary
from playlake.llm.text import (
    SLICE_BYTES,
    flatten_words,
    select_id_and_text,
    lengths_to_offsets,
    iter_text_slices,
    word_count,
)
from playlake.skew import skew_join, disable_broadcast
from playlake.sources.scratch import materialize, materialize_with_metrics

# Each worker returns a full table of weight deltas, so use few workers with many tokens each.
_TOKENS_PER_WORKER = 3_000_000
_MIN_WORKERS = 3
_MAX_WORKERS = 4096

# Number of updates that takes a weight row about two thirds of the way to convergence.
_CONVERGENCE_UPDATES = 200
# A weight's combined delta is clipped to the larger of this and the largest single-worker delta.
_MAX_SAFE_DELTA = 0.25
_NUM_BLOCKS = 256

_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<string>"

# Computes everything except the model score, holding out one seventh of the ids by CRC-32.
UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE crc(doc_id, bits, state) AS (
    SELECT doc_id, 0, CAST(4294967295 AS BIGINT) FROM documents
    UNION ALL
    SELECT doc_id, bits + 1, xor(state >> 1, 3988292384 * (
        xor(state, ascii(CAST(doc_id AS VARCHAR)[bits // 8 + 1]) >> (bits % 8)) & 1))
    FROM crc WHERE bits < 8 * length(CAST(doc_id AS VARCHAR))
), folds AS (
    SELECT doc_id, xor(arg_max(state, bits), 4294967295) % 7 = 2 AS held_out
    FROM crc GROUP BY doc_id
), texts AS (
    SELECT doc_id, held_out, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: all token `counts`, the broadcast `vocabulary` fields, and the `weights`."""

    shape: MaxEntConfig
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Broadcast
    weights: np.ndarray

    @property
    def total(self) -> int:
        """The add-one smoothing denominator, including one unknown token."""
        return self.train_tokens + self.distinct_tokens + 1


def fit_language_model(
    docs: DataFrame,
    config: MaxEntConfig = MaxEntConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    mixing_steps: int = 3,
) -> LanguageModel:
    """Train on the full text of every row, including duplicates and treating nulls as empty.

    Tokens are the words, with A to Z lowercased, followed by one end token. With empty input, every
    token has probability 1. The model depends only on the rows, not on their order, partitioning or
    the number of cores. Ids, including nulls, only serve to spread identical texts across workers.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    partial_counts = texts.select("text").mapInArrow(_tallies, "token string, n long")
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")),
        train_tokens="coalesce(sum(n), 0)",
        distinct_tokens="count(*)",
    )
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(_vocabulary(counts, config))
    )
    model = LanguageModel(
        config,
        counts,
        **metrics,
        vocabulary=vocabulary_bc,
        weights=config.new_weights(),
    )

    squared_grads = np.zeros(len(model.weights), np.float32)
    num_workers = model.train_tokens // (mixing_steps * _TOKENS_PER_WORKER)
    num_workers = min(max(num_workers, _MIN_WORKERS), _MAX_WORKERS)
    hashed_texts = texts.select(xxhash64("doc_id", "text").alias("draw"), "text")
    worker_id = pmod(shiftright("draw", 16), lit(num_workers)).cast("int")
    for step in range(mixing_steps if model.train_tokens else 0):
        step_texts = hashed_texts.filter(pmod("draw", lit(mixing_steps)) == step)
        partitioned = step_texts.repartitionById(
            num_workers, worker_id
        ).sortWithinPartitions("draw")
        deltas = _aggregate_weight_deltas(partitioned, model, squared_grads)
        model.weights[:] += deltas[:, :-1]
        squared_grads += deltas[:, -1]
    return model


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known`, and two log10 probabilities of its text.

    `score` comes from the model and `base_score` from an add-one smoothed unigram baseline. A token
    is known if it appeared in training. A null or empty text has only the end token, and long texts
    are scored in full. Duplicate rows and null ids are scored like any other. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    if not model.train_tokens:
        doc_lengths = texts.select(
            "doc_id", (word_count(col("text")) + 1).alias("n_tokens")
        )
        return doc_lengths.selectExpr(
            "*", "0L AS n_known", "0D AS base_score", "0D AS score"
        )
    config = model.shape
    vocabulary_bc = model.vocabulary
    total = model.total
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocabulary_bc.value)
        predictor = Predictor(config, vocabulary, weights_bc.value)
        for batch in iter_text_slices(batches):
            yield _score_slice(batch, vocabulary, predictor, total)

    scored = texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )
    scored = materialize(scored)
    rare_tokens = disable_broadcast(
        scored.select("row", explode("rare").alias("token"))
    )
    log_prob = F.log10(coalesce("n", lit(0)) + 1) - log10(model.total)
    rare_scores = skew_join(rare_tokens, model.counts, "token").groupBy("row")
    rare_scores = rare_scores.agg(
        count("n").alias("rare_known"), F.sum(log_prob).alias("rare_score")
    )
    return scored.join(rare_scores, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(rare_known, 0) AS n_known",
        "base + coalesce(rare_score, 0) AS base_score",
        "score + coalesce(rare_score, 0) AS score",
    )


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, 8 << 20):
        tokens, counts = flatten_words(batch["text"])[0].value_counts().flatten()
        yield pa.record_batch({"token": tokens, "n": counts})
        yield pa.record_batch(
            {"token": pa.array([END_TOKEN], tokens.type), "n": [len(batch)]}
        )


def _vocabulary(counts: DataFrame, config: MaxEntConfig) -> Vocabulary:
    """Build a vocabulary of the most frequent tokens, hashing the rest into up to as many buckets."""
    frequent = counts.orderBy(col("token") != END_TOKEN, desc("n"), "token")
    frequent = frequent.limit(config.listed_tokens)
    listed = frequent.toArrow()
    bucket_weights = np.zeros(
        min(max(counts.count() - len(listed), 1), config.listed_tokens), np.int64
    )
    rare = counts.join(broadcast(frequent), "token", "left_anti")
    buckets = (
        rare.groupBy(crc32("token") % len(bucket_weights))
        .agg(F.sum(col("n") + 1))
        .toArrow()
    )
    bucket_weights[buckets[0].to_numpy()] = buckets[1].to_numpy()
    tokens = listed["token"].combine_chunks()
    return Vocabulary.of(tokens, listed["n"].to_numpy(), bucket_weights, config.width)


def _iter_training_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the texts in bounded-size slices that are independent of Spark's batch boundaries."""

    def iter_indexed_chunks(byte_offset: int = 0) -> Iterator[tuple[int, pa.Array]]:
        for batch in batches:
            offsets = byte_offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + 1
            )
            slice_ids = offsets[:-1] // SLICE_BYTES
            byte_offset = offsets[-1]
            for slice_id, start, size in zip(
                *np.unique(slice_ids, True, return_counts=True)
            ):
                yield slice_id, batch["text"].slice(start, size)

    for _, chunks in groupby(iter_indexed_chunks(), lambda chunk: chunk[0]):
        yield pa.concat_arrays([texts for _, texts in chunks])
    pa.default_memory_pool().release_unused()


def _aggregate_weight_deltas(
    texts: DataFrame, model: LanguageModel, squared_grads: np.ndarray
) -> np.ndarray:
    """Return the workers' combined weight deltas, with the `squared_grads` delta as the last column.

    Deltas are summed for rows that the workers rarely updated, and averaged for rows that each
    updated often enough to converge, so many workers learn about as much as one would. They are
    aggregated in blocks of rows as they stream in, and use half precision so that their sums are
    exact in any order.
    """
    config = model.shape
    vocabulary_bc = model.vocabulary
    state_bc = texts.sparkSession.sparkContext.broadcast((model.weights, squared_grads))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, initial_squared_grads = state_bc.value
        # An unpickled array has its own dtype object, which makes `ufunc.at` much slower.
        local_squared_grads = initial_squared_grads.astype(np.float32)
        vocabulary = Vocabulary(*vocabulary_bc.value)
        predictor = Predictor(config, vocabulary, weights)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for text_slice in _iter_training_slices(batches):
            predictor.learn(vocabulary.read(text_slice), local_squared_grads, rng)
        deltas = np.array_split(
            (predictor.weights - weights).astype(np.float16), _NUM_BLOCKS
        )
        update_counts = np.array_split(
            local_squared_grads - initial_squared_grads, _NUM_BLOCKS
        )
        serialized = (
            [array.tobytes() for array in arrays] for arrays in (deltas, update_counts)
        )
        yield pa.record_batch(
            [list(range(_NUM_BLOCKS)), *serialized], ["block", "moves", "gains"]
        )

    def merge_block_deltas(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total_delta = 0.0
        total_updates = 0.0
        total_convergence = 0.0
        max_delta = _MAX_SAFE_DELTA
        for batch in batches:
            for deltas, update_counts in zip(batch["moves"], batch["gains"]):
                update_counts = np.frombuffer(update_counts.as_py(), np.float32)[
                    :, None
                ].astype(float)
                deltas = np.frombuffer(deltas.as_py(), np.float16).astype(float)
                total_delta = total_delta + deltas
                max_delta = np.maximum(max_delta, abs(deltas))
                total_updates = total_updates + update_counts
                total_convergence = total_convergence + _convergence_fraction(
                    update_counts
                )
        scale = _convergence_fraction(total_updates) / np.maximum(
            total_convergence, 1e-20
        )
        total_delta = (total_delta * scale.repeat(config.width)).clip(
            -max_delta, max_delta
        )
        means = np.hstack(
            [total_delta.reshape(-1, config.width), total_updates * scale],
            dtype=np.float32,
        )
        yield pa.record_batch({"block": [key[0].as_py()], "means": [means.tobytes()]})

    worker_deltas = texts.mapInArrow(
        train_partition, "block long, moves binary, gains binary"
    )
    blocks = (
        worker_deltas.groupBy("block")
        .applyInArrow(merge_block_deltas, "block long, means binary")
        .toArrow()
    )
    state_bc.destroy()
    means = np.frombuffer(
        b"".join(blocks.sort_by("block")["means"].to_pylist()), np.float32
    )
    return (
        means.reshape(-1, config.width + 1)
        if len(means)
        else np.zeros((1, config.width + 1))
    )


def _convergence_fraction(update_counts: np.ndarray) -> np.ndarray:
    return (
        -np.expm1(-update_counts / _CONVERGENCE_UPDATES)
        .astype(np.float16)
        .astype(float)
    )


def _score_slice(
    batch: pa.RecordBatch, vocabulary: Vocabulary, predictor: Predictor, total: int
) -> pa.RecordBatch:
    """Sum the token scores of each text, excluding the base probabilities of its `rare` tokens."""
    tokens = vocabulary.read(batch["text"])
    is_listed = tokens.ranks < vocabulary.rest
    base_log_probs = vocabulary.log_weights[tokens.ranks] - log10(total)
    per_token = {
        "n_known": is_listed.astype(np.int64),
        "base": base_log_probs * is_listed,
        "score": predictor.log_probabilities(tokens) - base_log_probs * ~is_listed,
    }
    sums = {
        name: np.add.reduceat(terms, tokens.offsets[:-1])
        for name, terms in per_token.items()
    }
    doc_lengths = {"doc_id": batch["doc_id"], "n_tokens": np.diff(tokens.offsets)}
    return pa.record_batch({**doc_lengths, **sums, "rare": tokens.unlisted})
