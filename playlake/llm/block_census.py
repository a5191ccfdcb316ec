"""Count the document frequency of sketch blocks to find the few that can yield candidate pairs.

A corpus has nearly as many blocks as words, and most occur once. Blocks are therefore shuffled to
their shards as packed arrays instead of rows, and only shared blocks are returned. Duplicates are
pre-aggregated within each text slice, so a hot key cannot overload its shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.parity_sketch import SimilarityConfig
from playlake.llm.text import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    iter_text_slices,
)
from playlake.skew import spread

_SHINGLES_PER_SHARD = 1_000_000
_MIN_SHARDS = 256

# Per-block fields sent to a shard. `holders` is the id of the document containing the block or, if
# `counts` is above 1, the sum of the hashed ids of the documents containing it.
_PACKED_DTYPES = {
    "keys": np.uint32,
    "counts": np.uint32,
    "holders": np.uint64,
    "bands": np.uint8,
}
_MARGINS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "band": pa.int64(), "margin": pa.int64(), "sets": pa.int64()}
)
_SHARED_BLOCKS_SCHEMA = pa.schema(
    {"key": pa.int64(), "frequency": pa.int64(), "bucket": pa.int64()}
)
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        *((name, pa.binary()) for name in _PACKED_DTYPES),
        *_MARGINS_SCHEMA,
    ]
)
_COUNTS_SCHEMA = pa.schema([*_MARGINS_SCHEMA, *_SHARED_BLOCKS_SCHEMA])


class Sketches(NamedTuple):
    """One sketch per shingle set and band. Sketch i has blocks `keys[offsets[i]:offsets[i + 1]]`."""

    rows: np.ndarray
    bands: np.ndarray
    slacks: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class BlockCensus:
    """Counts blocks by key: a shard number followed by a 32-bit hash. Collisions only add work."""

    similarity: SimilarityConfig
    shards: int

    @classmethod
    def sized_for(
        cls, similarity: SimilarityConfig, num_shingles: int
    ) -> "BlockCensus":
        return cls(similarity, max(_MIN_SHARDS, num_shingles // _SHINGLES_PER_SHARD))

    def sketch(self, shingle_sets: Sequence[np.ndarray]) -> Sketches:
        """Build sketches for the non-empty shingle sets."""
        metadata, blocks = [], [np.empty(0, np.uint64)]
        for row, shingles in enumerate(shingle_sets):
            if not len(shingles):
                continue
            for band, slack, band_blocks in self.similarity.banded_blocks(shingles):
                metadata.append((row, band, slack, len(band_blocks)))
                blocks.append(band_blocks)
        rows, bands, slacks, lengths = np.array(metadata, np.int64).reshape(-1, 4).T
        hashes = splitmix64(
            np.concatenate(blocks) + np.repeat(bands, lengths).astype(np.uint64)
        )
        keys = (hashes % np.uint64(self.shards << 32)).view(np.int64)
        return Sketches(rows, bands, slacks, keys, lengths_to_offsets(lengths))

    def count(self, texts_df: DataFrame) -> DataFrame:
        """Count the blocks in (`doc_id`, `text`) rows, returning shared-block and margin rows.

        Shared-block rows have a `key`, its `frequency`, and a `bucket` common to all blocks found
        in the same set of documents. Margin rows are keyed by `doc_id` and `band`: `margin` sums to
        the number of unshared blocks minus the slack, and `sets` to the number of texts counted.
        """
        shuffled_df = spread(
            texts_df.mapInArrow(self._deal, from_arrow_schema(_SHUFFLE_SCHEMA)), "shard"
        )
        return shuffled_df.groupBy("shard").applyInArrow(
            _count_shard, from_arrow_schema(_COUNTS_SCHEMA)
        )

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slice in iter_text_slices(batches):
            sketches = self.sketch(self.similarity.shingle_sets(text_slice["text"]))
            if not len(sketches.rows):
                continue
            doc_ids = text_slice["doc_id"].to_numpy()[sketches.rows]
            sketch_indices = offsets_to_parent_indices(sketches.offsets)
            doc_signatures = doc_ids.view(np.uint64)[sketch_indices]
            order, starts = _group_equal_keys(sketches.keys)
            first_indices = order[starts]
            counts = np.diff(starts, append=len(order))
            hash_sums = np.add.reduceat(splitmix64(doc_signatures[order]), starts)
            keys = sketches.keys[first_indices]
            sketch_indices = sketch_indices[first_indices]
            doc_signatures = np.where(
                counts == 1, doc_signatures[first_indices], hash_sums
            )
            yield _pack_by_shard(
                keys,
                counts,
                doc_signatures,
                sketches.bands[sketch_indices],
                sketch_indices,
            )
            margins = (
                np.bincount(sketch_indices[counts == 1], minlength=len(doc_ids))
                - sketches.slacks
            )
            columns = {"doc_id": doc_ids, "band": sketches.bands, "margin": margins}
            yield _build_record_batch(
                _SHUFFLE_SCHEMA,
                shard=doc_ids % self.shards,
                sets=np.ones_like(doc_ids),
                **columns,
            )


def _pack_by_shard(
    keys, counts, doc_signatures, bands, sketch_indices
) -> pa.RecordBatch:
    """Pack blocks into one row per shard, grouped by sketch to improve shuffle compression."""
    order = np.argsort(keys >> 32 << 32 | sketch_indices)
    shards, starts = np.unique(keys[order] >> 32, return_index=True)
    packed = {
        name: [
            chunk.tobytes()
            for chunk in np.split(values[order].astype(dtype), starts[1:])
        ]
        for (name, dtype), values in zip(
            _PACKED_DTYPES.items(), (keys, counts, doc_signatures, bands)
        )
    }
    return _build_record_batch(_SHUFFLE_SCHEMA, shard=shards, **packed)


def _count_shard(sent: pa.Table) -> pa.Table:
    margin_batches = sent.select(_MARGINS_SCHEMA.names).drop_null().to_batches()
    output_batches = [
        _build_record_batch(
            _COUNTS_SCHEMA, **dict(zip(_MARGINS_SCHEMA.names, batch.columns))
        )
        for batch in margin_batches
    ]
    keys, counts, doc_signatures, bands = (
        np.frombuffer(b"".join(sent[name].drop_null().to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    if len(keys):
        order, starts = _group_equal_keys(keys)
        frequencies = np.add.reduceat(counts[order].astype(np.int64), starts)
        buckets = np.add.reduceat(
            np.where(counts == 1, splitmix64(doc_signatures), doc_signatures)[order],
            starts,
        )
        is_shared = frequencies > 1
        shared_keys = sent["shard"][0].as_py() << 32 | keys[
            order[starts[is_shared]]
        ].astype(np.int64)
        shared_columns = {
            "frequency": frequencies[is_shared],
            "bucket": buckets[is_shared].view(np.int64),
        }
        output_batches.append(
            _build_record_batch(_COUNTS_SCHEMA, key=shared_keys, **shared_columns)
        )
        # Shared blocks that were unique within their slice counted towards a margin; subtract them.
        overcounted = order[
            np.repeat(is_shared, np.diff(starts, append=len(order)))
            & (counts[order] == 1)
        ]
        corrections = {
            "doc_id": doc_signatures[overcounted].view(np.int64),
            "band": bands[overcounted].astype(np.int64),
        }
        output_batches.append(
            _build_record_batch(
                _COUNTS_SCHEMA, margin=np.full(len(overcounted), -1), **corrections
            )
        )
    return pa.Table.from_batches(output_batches, _COUNTS_SCHEMA)


def _group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the start of each run of equal keys in that order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    return order, np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling the remaining schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
