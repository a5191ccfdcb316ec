"""Tests for table commits and scratch storage."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from playlake.models.offsets import fit_offsets
from playlake.session import create_local_df
from playlake.sources import named_folders, scratch
from playlake.sources.files import HadoopPath, ManagedFolder, fingerprint
from playlake.sources.named_folders import FolderPerTableStore
from playlake.sources.store import (
    Append,
    Replace,
    ReplaceGroups,
    ReplaceShards,
    Sharding,
    TableStore,
    Upsert,
)
from tests.support import SimulatedCrash, rows


@pytest.fixture
def store(spark, output) -> TableStore:
    return TableStore(spark, output)


@pytest.fixture
def frame(spark):
    return lambda *records: create_local_df(spark, records, "id int, value int")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store, frame):
    store.commit(Replace("t", frame((1, 1))), marks={"step": 1})
    (old_folder,), snapshot_df = store.folders("t"), store.read("t")
    store.commit(Replace("t", frame((2, 2))))
    store.commit(Append("t", frame((2, 2))))
    reopened = TableStore(spark, store.folder)
    assert rows(snapshot_df) == [(1, 1)]
    assert rows(reopened.read("t")) == [(2, 2), (2, 2)]
    assert reopened.mark("step") == 1
    assert reopened.unused_folders() == [old_folder]


def test_failed_write_aborts_entire_commit(store, frame):
    store.commit(Replace("a", frame((1, 1))))
    failing_df = store.spark.range(1).selectExpr("1 / id AS value")
    with pytest.raises(PySparkException):
        store.commit(
            Replace("a", frame((2, 2))), Replace("b", failing_df), marks={"step": 2}
        )
    assert (store.tables(), store.mark("step"), rows(store.read("a"))) == (
        ["a"],
        None,
        [(1, 1)],
    )
    with pytest.raises(LookupError):
        store.read("b")


def test_rejects_conflicting_concurrent_commit(spark, store, frame):
    def commit_concurrently(_):
        TableStore(spark, store.folder).commit(Replace("t", frame((1, 1))))

    with pytest.raises(FileExistsError):
        store.commit(Replace("t", frame((2, 2)), audit=commit_concurrently))
    assert rows(store.read("t")) == [(1, 1)]


def test_compaction_preserves_changes(store, frame, monkeypatch):
    monkeypatch.setattr("playlake.sources.store.FOLDERS_COMBINED", 2)
    batches = [
        [(1, 5), (2, 5), (3, 5)],
        [(1, 3), (2, 9)],
        [(4, 1)],
        [],
        [(2, 6), (3, 9)],
        [],
    ]
    for batch in batches:
        store.commit(
            Append("all", frame(*batch)),
            Upsert("latest", frame(*batch), ["id"], deleted="value = 9"),
            Upsert(
                "greatest", frame(*batch), ["id"], order=["value"], deleted="value = 9"
            ),
            ReplaceGroups("groups", frame(*batch, *batch[:1]), ["id"]),
        )
    assert rows(store.read("latest")) == [(1, 3), (2, 6), (4, 1)]
    assert rows(store.read("greatest")) == [(1, 5), (4, 1)]
    assert rows(store.read("groups")) == [
        (1, 3),
        (1, 3),
        (2, 6),
        (2, 6),
        (3, 9),
        (4, 1),
        (4, 1),
    ]
    assert rows(store.read("all")) == sorted(row for batch in batches for row in batch)
    assert {len(store.folders(table)) for table in store.tables()} == {2}


def test_replace_shards_can_empty_a_shard_without_rewriting_others(store, frame):
    store.commit(
        Replace("t", frame(*((i, 0) for i in range(40))), sharding=Sharding("id", 8))
    )
    before = store.folders("t")
    shards = store.shards_holding(frame((1, 0), (2, 0)), ["t"])["t"]
    untouched_rows = set(rows(store.read("t"))) - set(rows(store.read("t", shards)))
    store.commit(ReplaceShards("t", frame((1, 9)), shards))
    assert (
        rows(store.read("t")) == sorted({(1, 9), *untouched_rows})
        and len(untouched_rows) < 39
    )
    assert sorted(set(before) - set(store.folders("t"))) == store.unused_folders()
    assert len(store.unused_folders()) == len(shards) == 2
    for invalid_change in (
        Append("t", frame()),
        ReplaceShards("other", frame(), shards),
    ):
        with pytest.raises(ValueError):
            store.commit(invalid_change)


def test_tombstone_deletes_entire_group(store, frame):
    for batch in ([(1, 1), (1, 2), (2, 1)], [(1, None)]):
        store.commit(ReplaceGroups("t", frame(*batch), ["id"], deleted="value IS NULL"))
    assert rows(store.read("t")) == [(2, 1)]


def test_failed_write_leaves_table_folders_unchanged(spark, output, frame):
    folder_store = FolderPerTableStore(spark, output)
    folder_store.commit(Replace("a", frame((1, 1))))
    failing_df = spark.range(1).selectExpr("1 / id AS value")
    with pytest.raises(PySparkException):
        folder_store.commit(Replace("a", frame((2, 2))), Replace("b", failing_df))
    assert (folder_store.tables(), rows(folder_store.read("a"))) == (["a"], [(1, 1)])
    assert folder_store.unused_folders() == []


@pytest.mark.parametrize("renames", range(4))
def test_next_run_completes_interrupted_swap(
    spark, output, frame, monkeypatch, renames
):
    original_move = HadoopPath.move_to
    allowed_renames = iter(range(renames))

    def move_or_crash(source, path):
        if next(allowed_renames, None) is None:
            raise SimulatedCrash
        original_move(source, path)

    FolderPerTableStore(spark, output).commit(
        *(Replace(table, frame((1, 1))) for table in "ab")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopPath, "move_to", move_or_crash)
        FolderPerTableStore(spark, output).commit(
            *(Replace(table, frame((2, 2))) for table in "ab")
        )
    folder_store = FolderPerTableStore(spark, output)
    assert [rows(folder_store.read(table)) for table in "ab"] == [[(2, 2)]] * 2


def test_previous_run_output_is_kept_as_backup(spark, output, frame, monkeypatch):
    FolderPerTableStore(spark, output).commit(Replace("a", frame((1, 1))))
    monkeypatch.setattr(named_folders, "_PUBLISHED", {})
    folder_store = FolderPerTableStore(spark, output)
    folder_store.commit(Replace("a", frame((2, 2))))
    (backup_dir,) = folder_store.unused_folders()
    assert rows(spark.read.parquet(f"{backup_dir}/old/a")) == [(1, 1)]
    assert rows(FolderPerTableStore(spark, output).read("a")) == [(2, 2)]
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, backup_dir)


def test_fingerprint_detects_same_size_rewrite(spark, tmp_path):
    fingerprints = []
    for text, mtime in (("old", 1), ("old", 1), ("new", 2)):
        (tmp_path / "file").write_text(text)
        os.utime(tmp_path / "file", (mtime, mtime))
        fingerprints.append(fingerprint(spark, str(tmp_path)))
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_iterative_fit_deletes_superseded_checkpoints(spark):
    columns = ("id % 7 AS account_id", "id % 5 AS igdb_id", "id AS personal_rating")
    ratings_df = spark.range(30).selectExpr(*columns)
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    before = set(checkpoint_dir.iterdir())
    fit_offsets(ratings_df)
    assert len(set(checkpoint_dir.iterdir()) - before) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_materialize_bucketed_leaves_no_catalog_table(spark):
    assert scratch.materialize_bucketed(spark.range(9), 2, "id").count() == 9
    assert spark.catalog.listTables() == []


def test_temporary_copy_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    before = set(checkpoint_dir.iterdir())
    with scratch.temporary_copy(spark, spark.range(3)) as temp_df:
        assert temp_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == before


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)
