"""Publish tables as plain Parquet folders at fixed paths, for tools that only read plain Parquet.

A commit first writes all its tables to a staging folder, so a failed write changes nothing. It then
creates a `_READY` marker and swaps the folders by renaming them. A table is missing only between
two renames; if the job stops there, reopening the store completes the commit. Requires a single
writer and a file system with atomic renames, such as HDFS.

A replaced table version is deleted only if the current process wrote it. Otherwise it is archived.
"""

from pyspark.sql import DataFrame, SparkSession

from playlake.session import run_concurrently
from playlake.sources.files import HadoopPath, ManagedFolder
from playlake.sources.store import Replace

# Table folders published by this process, keyed by path.
_PUBLISHED: dict[str, ManagedFolder] = {}


class FolderPerTableStore:
    """Stores each table in a subfolder of the output folder, named after the table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        for commit_path in self._commits():
            if self._at(f"{commit_path}/_READY").exists():
                for table in self._at(f"{commit_path}/new").subfolders():
                    self._swap(
                        commit_path, table, self._at(f"{commit_path}/new/{table}")
                    )

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return self._at(self.folder).subfolders()

    def read(self, table: str) -> DataFrame:
        """Read the table as plain Parquet. The DataFrame is valid until the table is replaced."""
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def commit(self, *changes: Replace) -> None:
        """Overwrite the given tables, leaving all others unchanged."""
        commit_folder = ManagedFolder.inside(
            self.spark, f"{self.folder}/_swaps", "commit"
        )

        def stage_table(change: Replace) -> ManagedFolder:
            staged_folder = ManagedFolder(
                self.spark, f"{commit_folder.path}/new/{change.table}"
            )
            change.rows.write.mode("append").parquet(staged_folder.path)
            if change.audit:
                change.audit(self.spark.read.parquet(staged_folder.path))
            staged_folder.sign()
            return staged_folder

        try:
            staged_folders = run_concurrently(self.spark, stage_table, changes)
        except Exception:
            commit_folder.remove()
            raise
        self._at(f"{commit_folder.path}/_READY").create_text("")
        for change, staged_folder in zip(changes, staged_folders):
            self._swap(commit_folder.path, change.table, staged_folder)
            _PUBLISHED[staged_folder.path] = staged_folder
        if not self._at(f"{commit_folder.path}/old").subfolders():
            commit_folder.remove()

    def unused_folders(self) -> list[str]:
        """List folders of replaced or unpublished data, for a retention policy to clean up."""
        return self._commits()

    def _swap(self, commit_path: str, table: str, staged_folder: HadoopPath) -> None:
        current_folder = self._at(f"{self.folder}/{table}")
        table_path = current_folder.path
        owned_folder = _PUBLISHED.pop(current_folder.path, None)
        old_folder = (
            owned_folder
            if owned_folder and owned_folder.is_signed()
            else current_folder
        )
        if old_folder.exists():
            old_folder.move_to(f"{commit_path}/old/{table}")
        staged_folder.move_to(table_path)
        if old_folder is owned_folder:
            owned_folder.remove()

    def _commits(self) -> list[str]:
        swaps_folder = self._at(f"{self.folder}/_swaps")
        return [f"{swaps_folder.path}/{name}" for name in swaps_folder.subfolders()]

    def _at(self, path: str) -> HadoopPath:
        return HadoopPath(self.spark, path)
