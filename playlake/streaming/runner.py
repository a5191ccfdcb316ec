"""Read landing tables as streams and commit each micro-batch exactly once."""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playlake.session import session_settings, get_shuffle_partitions
from playlake.sources.files import HadoopPath
from playlake.sources.landing import PARSE_TASK_BYTES, read_landed, get_table_path
from playlake.sources.schemas import Source, TypedTable
from playlake.sources.scratch import temporary_copy
from playlake.sources.store import Change, Replace, TableStore

BATCH_BYTES = 64 << 30
BACKFILL_BATCHES = 3

# Backfill sizing: target input bytes per file and minimum input bytes per state partition.
# State partitions only outnumber cores if each one gets at least _FULL_STATE_PARTITION_BYTES.
_FILE_BYTES = 64 << 20
_STATE_PARTITION_BYTES = 1 << 20
_FULL_STATE_PARTITION_BYTES = 64 << 20

# Late data is never dropped, so there is no watermark and state grows with the number of keys.
# RocksDB keeps state on disk, and changelog checkpointing keeps checkpoints as small as the batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check only protects watermark semantics and would reject chained update-mode aggregations.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def create_file_stream_reader(spark: SparkSession, **limit: int) -> DataStreamReader:
    """Create a reader for new files of any age. Spark's default skips those a week behind the newest."""
    return spark.readStream.options(maxFileAge="36500d", **limit)


class StreamRun:
    """Source and sink for a streaming job that reads landing tables and writes to a table store.

    Restarting a job with the same directories resumes it from its checkpoint.

    Args:
        spark: The Spark session.
        landing: The landing directory. Each input table must be a directory of Parquet files.
        output: The directory for the job's table store and checkpoint.
        interval: The trigger interval, such as '1 minute'. By default the job processes all
            available data and then stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        interval: str | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.store = TableStore(spark, output)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def read(self, table: Source | TypedTable) -> DataFrame:
        """Read the table as a stream using its declared schema."""
        return self._files(
            table, get_table_path(self.landing, table), maxBytesPerTrigger=BATCH_BYTES
        )

    def publish(
        self,
        stream_df: DataFrame,
        job_name: str,
        build_changes: Callable[[DataFrame], Sequence[Change]],
        mode: str = "append",
        reread: bool = False,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start a query that commits the changes for each micro-batch of `stream_df` to the store.

        The batch ID is committed with the changes, making writes idempotent. A batch replayed
        after a restart goes to the noop sink, which only restores the stream's state.

        Args:
            stream_df: The streaming DataFrame.
            job_name: The name used for the checkpoint and the progress marker.
            build_changes: Converts a micro-batch into changes to the store.
            mode: The streaming output mode.
            reread: Whether the changes read the batch more than once. If so, it is materialized
                first so that parsing and state updates run only once.
            prepare: A transform applied to each batch first, for operations that streaming does
                not support, such as window functions.
        """
        progress_key = f"stream/{job_name}"
        checkpoint_path = f"{self.store.folder}/_streams/{job_name}"
        if (
            self.store.mark(progress_key) is not None
            and not HadoopPath(self.spark, checkpoint_path).exists()
        ):
            # Batch IDs would restart at 0, and new batches would be skipped as replays.
            raise FileNotFoundError(
                f"{checkpoint_path} is gone. Start the job in a new output folder."
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_committed_id = self.store.mark(progress_key)
            if last_committed_id is not None and batch_id <= last_committed_id:
                batch_df.write.format("noop").mode("append").save()
                return
            batch_df = prepare(batch_df)
            with (
                temporary_copy(self.spark, batch_df)
                if reread
                else nullcontext(batch_df)
            ) as input_df:
                self.store.commit(
                    *build_changes(input_df), marks={progress_key: batch_id}
                )

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(commit_batch)
        # A streaming query copies the session config when it starts.
        with session_settings(self.spark, self._settings()):
            return writer.trigger(**self._trigger).start(
                checkpointLocation=checkpoint_path
            )

    def _files(self, table: Source | TypedTable, path: str, **limit: int) -> DataFrame:
        return (
            create_file_stream_reader(self.spark, **limit)
            .schema(table.schema)
            .parquet(path)
        )

    def _settings(self) -> dict[str, str]:
        return {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }


class Backfill(StreamRun):
    """Process fully landed tables in approximately `batches` micro-batches.

    Tables with enough files are read in place. Others, including single-file tables, are first
    repartitioned into a one-time copy in the store. Do not reuse the output directory for a live
    run: it would reprocess the original files as new input.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        batches: int = BACKFILL_BATCHES,
    ):
        super().__init__(spark, landing, output)
        self._batches = batches
        self._bytes_read = 0

    def read(self, table: Source | TypedTable) -> DataFrame:
        path = get_table_path(self.landing, table)
        num_files, total_bytes = HadoopPath(self.spark, path).usage()
        self._bytes_read += total_bytes
        num_batches = max(self._batches, total_bytes // BATCH_BYTES)
        if num_files <= num_batches:
            cores = self.spark.sparkContext.defaultParallelism
            bytes_per_batch = total_bytes // num_batches
            num_files = num_batches * max(
                min(cores, bytes_per_batch // PARSE_TASK_BYTES),
                bytes_per_batch // _FILE_BYTES,
                1,
            )
            path = self._copy_in_files(table, num_files)
        return self._files(
            table, path, maxFilesPerTrigger=math.ceil(num_files / num_batches)
        )

    def _copy_in_files(self, table: Source | TypedTable, num_files: int) -> str:
        staging_table = f"backfill_{table.name}"
        if staging_table not in self.store.tables():
            source_df = read_landed(self.spark, self.landing, table)
            self.store.commit(Replace(staging_table, source_df.repartition(num_files)))
        return self.store.folders(staging_table)[0]

    def _settings(self) -> dict[str, str]:
        """Size the state partition count to the known input to avoid underused state stores.

        Every task sends the driver a metric for each state store across all partitions, so that
        traffic grows quadratically with the partition count.
        """
        cores = self.spark.sparkContext.defaultParallelism
        usable_cores = min(self._bytes_read // _STATE_PARTITION_BYTES + 1, cores)
        target_partitions = max(
            usable_cores, self._bytes_read // _FULL_STATE_PARTITION_BYTES
        )
        num_partitions = min(target_partitions, get_shuffle_partitions(self.spark))
        return super()._settings() | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
