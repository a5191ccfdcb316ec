"""Pack documents into training sequences of several context sizes.

This follows hierarchical balance packing (Yao et al., 2025). Each document is assigned to the
smallest context size, or tier, that fits it; longer documents first fill whole windows of the
largest tier. Tiers are packed from largest to smallest, and leftover space in their windows is
filled from the smaller tiers. Each tier's windows are then grouped into training steps in which
every rank gets the same number of tokens and nearly the same attention cost.

No shuffle is needed. Each task packs pools of adjacent documents within its partition, so memory is
bounded and documents that are adjacent in a curriculum are trained on together.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count, pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.text import text_or_empty, iter_text_slices
from playlake.llm.token_ids import TextEncoder, resolve_vocabulary_path

# Sequence and step ids use this many low bits for a counter and the high bits for the partition id.
_COUNTER_BITS = 33

_NUMERIC_COLUMNS = "doc_id start length doc_tokens sequence_id offset tier segment step_id rank".split()
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes (each dividing the next), ranks per step, end token id and text bytes per pool."""

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    ranks: int = 8
    end_id: int = 0
    pool_bytes: int = 4 << 20

    def __post_init__(self):
        if min(self.tiers) < 1 or any(b <= a or b % a for a, b in pairwise(self.tiers)):
            raise ValueError("Tiers must ascend, and each must divide the next.")


class DocumentChunk(NamedTuple):
    """A contiguous range of a document's token ids. Chunks sort by length."""

    length: int
    document: int
    start: int


ContextWindow = list[DocumentChunk]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment: Column | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with `ids` as little-endian uint32.

    Each document is encoded as its tokens followed by `end_id`, and every token belongs to exactly
    one chunk. A chunk has `doc_id`, `start`, `length` and `doc_tokens`, is placed at `offset` in
    `sequence_id` (a window of `tier` tokens), and is assigned to `rank` in `step_id`. Only a pool's
    last window can be underfilled. Rows with different values of the optional numeric `segment`
    never share a step, so training in (`segment`, `step_id`) order follows the input. The tokenizer
    defaults to `byte_bpe_50k.json` in TOKENIZER_DIR. Special token strings in the text are encoded
    as special tokens unless `special_as_text` is set.

    Null or empty text yields only `end_id`, and long text is split into as many chunks as needed.
    Invalid UTF-8 is replaced with U+FFFD. Every row is packed, including duplicates and rows with a
    null id. Ties in length are broken by input order. Other columns are ignored, and empty input
    produces empty output. The layout depends on the input's partitioning and ordering, so pack a
    materialized table to keep task retries deterministic.
    """
    tokenizer_path = resolve_vocabulary_path(tokenizer_file, "byte_bpe_50k.json")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_broadcast.value, special_as_text)
        sequence_ids = count()
        step_ids = count()
        for pool in iter_text_slices(_split_by_segment(batches), packing.pool_bytes):
            yield _pack_pool(pool, encoder, packing, sequence_ids, step_ids)

    input_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
        coalesce(lit(segment).cast("long"), lit(0)).alias("segment"),
        spark_partition_id().alias("partition"),
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_CHUNK_SCHEMA))


def fill_windows(
    lengths: list[int], tiers: tuple[int, ...]
) -> dict[int, list[ContextWindow]]:
    """Pack documents of the given lengths into the windows of each tier.

    Each window starts with the longest pending chunk, whose length determines its tier, and is then
    filled greedily with the longest chunk that fits, from the same tier or a smaller one. A chunk
    is split only when none fits the remaining space.
    """
    windows: dict[int, list[ContextWindow]] = {tier: [] for tier in tiers}
    max_tier, pending = tiers[-1], []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        starts = range(0, length - remainder, max_tier)
        windows[max_tier] += [
            [DocumentChunk(max_tier, doc_index, start)] for start in starts
        ]
        if remainder:
            pending.append(DocumentChunk(remainder, doc_index, length - remainder))
    pending.sort()
    while pending:
        free_space = tier = tiers[bisect_left(tiers, pending[-1].length)]
        window = []
        while free_space and pending:
            num_fitting = bisect_right(
                pending, free_space, key=lambda chunk: chunk.length
            )
            chunk = pending.pop(max(num_fitting - 1, 0))
            if chunk.length > free_space:
                insort(
                    pending,
                    DocumentChunk(
                        chunk.length - free_space,
                        chunk.document,
                        chunk.start + free_space,
                    ),
                )
                chunk = chunk._replace(length=free_space)
            window.append(chunk)
            free_space -= chunk.length
        windows[tier].append(window)
    return windows


def balance_steps(
    windows: dict[int, list[ContextWindow]], num_ranks: int
) -> list[tuple[int, list[tuple[int, ContextWindow]]]]:
    """Group windows into training steps, each a tier and its (rank, window) assignments.

    Each rank's token budget per step equals the largest tier. Windows with similar attention cost
    share a step and are assigned to ranks in snake order. Steps from all tiers are then shuffled.
    """
    rank_order = [*range(num_ranks), *reversed(range(num_ranks))]
    steps = []
    for tier, tier_windows in windows.items():
        by_cost = sorted(
            tier_windows, key=lambda window: -sum(chunk.length**2 for chunk in window)
        )
        for step in batched(by_cost, num_ranks * max(windows) // tier):
            steps.append(
                (
                    tier,
                    [
                        (rank_order[i % len(rank_order)], window)
                        for i, window in enumerate(step)
                    ],
                )
            )
    Random(0).shuffle(steps)
    return steps


def _split_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["segment"].to_numpy())) + 1
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: TextEncoder,
    packing: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(pool["text"])
    token_ids = np.insert(token_ids, offsets[1:], packing.end_id)
    lengths = (np.diff(offsets) + 1).tolist()
    doc_offsets = (offsets + np.arange(len(offsets))).tolist()
    doc_ids = pool["doc_id"].to_pylist()
    segment = pool["segment"][0].as_py()
    base_id = pool["partition"][0].as_py() << _COUNTER_BITS
    rows = []
    for tier, step in balance_steps(
        fill_windows(lengths, packing.tiers), packing.ranks
    ):
        step_id = base_id + next(step_ids)
        for rank, window in step:
            sequence_id = base_id + next(sequence_ids)
            offset = 0
            for length, doc_index, start in window:
                pool_offset = doc_offsets[doc_index] + start
                chunk_fields = (doc_ids[doc_index], start, length, lengths[doc_index])
                placement = (sequence_id, offset, tier, segment, step_id, rank)
                rows.append(
                    (
                        *chunk_fields,
                        *placement,
                        token_ids[pool_offset : pool_offset + length].tobytes(),
                    )
                )
                offset += length
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_CHUNK_SCHEMA
    )
