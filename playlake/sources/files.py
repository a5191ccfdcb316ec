"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid
from typing import NamedTuple, Self

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """The file count and total size in bytes of a file or folder."""

    files: int
    bytes: int


class HadoopPath:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def usage(self) -> StorageUsage:
        """Return the file count and total bytes at or below this path."""
        summary = self._fs.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def subfolders(self) -> list[str]:
        """List the names of direct, non-hidden subfolders; empty if the path does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def move_to(self, path: str) -> None:
        """Rename to `path`, which must not exist, and point this object at the new location."""
        target = HadoopPath(self._spark, path)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {path}")
        self.path, self._path = path, target._path

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Never overwrites an existing file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.path)


class ManagedFolder(HadoopPath):
    """A folder created by the current run. Only managed folders can be removed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)
        self._signature = f"/_written_by_{uuid.uuid4().hex}"

    @classmethod
    def inside(cls, spark: SparkSession, parent: str, prefix: str) -> Self:
        """Create a uniquely named folder in `parent`."""
        return cls(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def sign(self) -> None:
        """Write a hidden marker file to distinguish this folder from a replacement at its path."""
        self._fs.createNewFile(self._path.suffix(self._signature))

    def is_signed(self) -> bool:
        return self._fs.exists(self._path.suffix(self._signature))

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class TemporaryFolder(ManagedFolder):
    """A folder that is deleted when the application exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)


def fingerprint(spark: SparkSession, *paths: str) -> int:
    """Hash the path, size and modification time of all files under `paths` without opening them."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    )
