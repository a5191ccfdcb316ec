"""Publish Parquet tables with atomic commits.

Every write goes to a new folder. A small versioned manifest lists the folders that make up each
table, and creating that file commits the change. A job that fails before then changes nothing, and
published files are never overwritten or deleted. A store supports one writer at a time.

Large tables can be partitioned into shards that can be overwritten individually. This works like
Spark's dynamic partition overwrite, except that it takes effect on commit and deletes no files.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import StructType

from playlake.session import run_concurrently
from playlake.skew import skew_join, get_latest_per_key
from playlake.sources.files import HadoopPath

# Job progress markers, keyed by name. Values must be JSON-serializable.
CommitMetadata = Mapping[str, Any]

# Tiered compaction factor: this many writes are compacted into one folder, and likewise at each
# higher tier. This keeps folder counts and write amplification low under long-running streams.
FOLDERS_COMBINED = 32

_VERSION_COLUMN = "_version"
_SHARD_COLUMN = "shard"

# A point lookup on a sharded table reads about one row group of this size.
ROW_GROUP_BYTES = 16 << 20


class Sharding(NamedTuple):
    """Hash partitioning on the `key` column into `shards` shards, each sorted by that key.

    Sorting lets any Parquet reader skip row groups using their min/max statistics.
    """

    key: str
    shards: int

    def shard(self) -> Column:
        return pmod(F.hash(self.key), lit(self.shards)).alias(_SHARD_COLUMN)


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`.

    `audit` receives the rows read back from the new files, before they are visible to readers.
    If it raises, nothing is published.
    """

    table: str
    rows: DataFrame
    audit: Callable[[DataFrame], None] | None = None
    sharding: Sharding | None = None


@dataclass(frozen=True)
class ReplaceShards:
    """Overwrite the given `shards` of a sharded table. All `rows` must belong to those shards."""

    table: str
    rows: DataFrame
    shards: Collection[int]


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows` by `key`. Rows matching the SQL predicate `deleted` delete the stored row.

    If `order` is set, the row ranked highest by those columns is kept, regardless of arrival order.
    Only changed rows are written, so the cost scales with batch size rather than table size.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str] = ()
    deleted: str = "false"


@dataclass(frozen=True)
class ReplaceGroups:
    """Replace all stored rows for each `key` present in `rows`.

    Rows matching the SQL predicate `deleted` are tombstones: never returned, they can empty a group.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    deleted: str = "false"


Change = Replace | ReplaceShards | Append | Upsert | ReplaceGroups


class TableStore:
    """A manifest-based store for the tables published under one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._seen: dict[str, Any] = {"version": 0, "tables": {}, "marks": {}}

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(self._latest()["tables"])

    def read(self, table: str, shards: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot of a table or some `shards`. Later commits do not affect it."""
        entry = self._entry(table)
        if shards is not None:
            entry = entry | {
                "folders": [f for f in entry["folders"] if _parse_shard_id(f) in shards]
            }
        df = _merge_on_read(self._scan(entry), entry)
        return df.filter(f"NOT ({entry.get('deleted', 'false')})").drop(_VERSION_COLUMN)

    def shards_holding(
        self, keys_df: DataFrame, tables: Sequence[str]
    ) -> dict[str, set[int]]:
        """Return the shard IDs that the given keys hash to in each sharded table."""
        shardings = {
            table: Sharding(*self._entry(table)["sharding"]) for table in tables
        }
        shard_ids = {
            sharding: {
                shard
                for (shard,) in keys_df.select(sharding.shard()).distinct().collect()
            }
            for sharding in set(shardings.values())
        }
        return {table: shard_ids[sharding] for table, sharding in shardings.items()}

    def folders(self, table: str) -> list[str]:
        """Return the data folders of the table's current snapshot."""
        return self._paths(self._entry(table))

    def mark(self, name: str) -> Any:
        """Return the latest progress marker committed under `name`, or None."""
        return self._latest()["marks"].get(name)

    def commit(self, *changes: Change, marks: CommitMetadata | None = None) -> None:
        """Write the changes, one per table, and commit them atomically with the progress markers."""
        base_manifest = self._latest()
        version = base_manifest["version"] + 1

        def write_change(change: Change) -> tuple[str, dict]:
            return change.table, self._write(
                change, base_manifest["tables"].get(change.table), version
            )

        manifest = {
            "version": version,
            "tables": base_manifest["tables"]
            | dict(run_concurrently(self.spark, write_change, changes)),
            "marks": base_manifest["marks"] | dict(marks or {}),
        }
        self._manifest_file(version).create_text(json.dumps(manifest))
        self._seen = manifest

    def unused_folders(self) -> list[str]:
        """List folders of replaced or unpublished data, for a retention policy to clean up."""

        def list_subfolders(folder: str) -> set[str]:
            return {
                f"{folder}/{name}"
                for name in HadoopPath(self.spark, folder).subfolders()
            }

        unused = []
        for table in self.tables():
            used, write_folders = set(self.folders(table)), list_subfolders(
                f"{self.folder}/{table}"
            )
            sharded = write_folders & {folder.rpartition("/")[0] for folder in used}
            unused += sorted(
                (write_folders - sharded).union(*map(list_subfolders, sharded)) - used
            )
        return unused

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, change: Change, base_entry: dict | None, version: int) -> dict:
        """Write one change's files and return the table's new manifest entry."""
        folder = f"{change.table}/{version:08d}-{uuid.uuid4().hex[:8]}"
        if base_entry is None or isinstance(change, Replace):
            base_entry = {
                "folders": [],
                "writes": 0,
                "sharding": getattr(change, "sharding", None),
            }
        if base_entry.get("sharding"):
            entry = self._write_shards(change, base_entry, folder)
        else:
            entry = self._write_folder(change, base_entry, folder, version)
        if isinstance(change, Replace) and change.audit:
            change.audit(self._scan(entry))
        return entry

    def _write_shards(self, change: Change, base_entry: dict, folder: str) -> dict:
        sharding = Sharding(*base_entry["sharding"])
        path = f"{self.folder}/{folder}"
        df = change.rows.select("*", sharding.shard())
        retained_folders = []
        if isinstance(change, Replace):
            # One shard per task. Input that is already bucketed this way needs no shuffle.
            df = df.repartition(sharding.shards, sharding.key)
        elif isinstance(change, ReplaceShards):
            df = df.hint("rebalance", _SHARD_COLUMN)
            retained_folders = [
                f
                for f in base_entry["folders"]
                if _parse_shard_id(f) not in change.shards
            ]
        else:
            raise ValueError(
                f"{change.table} is sharded, so it or its shards must be replaced."
            )
        writer = df.sortWithinPartitions(_SHARD_COLUMN, sharding.key).write
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, partitionBy=_SHARD_COLUMN
        )
        new_folders = [
            f"{folder}/{name}" for name in HadoopPath(self.spark, path).subfolders()
        ]
        return base_entry | {
            "schema": change.rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }

    def _write_folder(
        self, change: Change, base_entry: dict, folder: str, version: int
    ) -> dict:
        if isinstance(change, ReplaceShards):
            raise ValueError(f"{change.table} has no shards to replace.")
        df = change.rows
        folders = base_entry["folders"]
        entry = {"writes": base_entry["writes"] + 1}
        if isinstance(change, Upsert):
            entry["order"] = [*change.order, _VERSION_COLUMN]
        if isinstance(change, Upsert | ReplaceGroups):
            entry |= {"key": list(change.key), "deleted": change.deleted}
            df = df.selectExpr("*", f"{version}L AS {_VERSION_COLUMN}")
        if num_to_compact := _count_folders_to_compact(entry["writes"]):
            recent_df = self._scan(base_entry | {"folders": folders[-num_to_compact:]})
            df = _merge_on_read(recent_df.unionByName(df), entry)
            folders = folders[:-num_to_compact]
        self._write_files(df, f"{self.folder}/{folder}")
        return entry | {"schema": df.schema.jsonValue(), "folders": [*folders, folder]}

    def _entry(self, table: str) -> dict:
        entry = self._latest()["tables"].get(table)
        if entry is None:
            raise LookupError(f"No table {table} has been published in {self.folder}")
        return entry

    def _scan(self, entry: dict) -> DataFrame:
        return self._read_files(
            self._paths(entry), StructType.fromJson(entry["schema"])
        )

    def _paths(self, entry: dict) -> list[str]:
        return [f"{self.folder}/{folder}" for folder in entry["folders"]]

    def _manifest_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/_commits/{version:08d}.json")

    def _latest(self) -> dict:
        """Find the latest manifest by exponential search; contiguous versions need no listing."""
        version, step = self._seen["version"], 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._seen["version"]:
            self._seen = json.loads(self._manifest_file(version).read_text())
        return self._seen


def _parse_shard_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _count_folders_to_compact(write_number: int) -> int:
    """Return how many of a table's most recent folders to compact into this write."""
    if write_number % FOLDERS_COMBINED:
        return 0
    return (
        FOLDERS_COMBINED
        - 1
        + _count_folders_to_compact(write_number // FOLDERS_COMBINED)
    )


def _merge_on_read(df: DataFrame, entry: dict) -> DataFrame:
    """Drop rows superseded by an upsert or group replacement."""
    if "key" not in entry:
        return df
    if "order" in entry:
        return get_latest_per_key(df, entry["key"], entry["order"])
    latest_df = df.groupBy(*entry["key"]).agg(
        expr(f"max({_VERSION_COLUMN}) AS {_VERSION_COLUMN}")
    )
    return skew_join(df, latest_df, *latest_df.columns, how="left_semi")
