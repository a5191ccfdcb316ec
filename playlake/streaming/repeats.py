"""Deduplicate streams and detect new keys without shuffling every duplicate to one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit
from pyspark.sql.types import LongType

# The local property through which Spark exposes the micro-batch ID to each task.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"


def deduplicate_stream(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Emit each key once, in its first micro-batch. Rows that share a key must be identical.

    Streaming `dropDuplicates` shuffles every duplicate, so each task first deduplicates within
    each of its Arrow batches. Select only the required columns before this step.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(
        list(key_columns)
    )


def aggregate_with_new_key_flag(
    rows: DataFrame, key_columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return running SQL aggregates and an `is_new` flag for each key in a micro-batch.

    The state tracks the first and last batch IDs in which each key appeared. A key is new when the
    two are equal, which also holds if that batch is replayed. Requires the 'update' output mode.
    """
    return (
        rows.withColumn("batch", _get_batch_id.asNondeterministic()(lit(True)))
        .groupBy(*key_columns)
        .agg(*map(expr, aggregates), expr("min(batch) = max(batch) AS is_new"))
    )


@arrow_udf(LongType())
def _get_batch_id(rows: pa.Array) -> pa.Array:
    return pa.repeat(
        int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY)), len(rows)
    )
