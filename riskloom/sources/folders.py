"""Directory utilities for Hadoop file systems, and versioned outputs with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_OWNER_FILE = "_owner.json"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files at ``path`` with length and modification time, without opening them."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.selectExpr(
        "_metadata.file_path AS file", "length", "modificationTime"
    )


class Folder:
    """A path accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def resolved(self) -> str:
        """Return the full URI with mount points and symlinks resolved. The path must exist."""
        return self._file_system.resolvePath(self._hadoop_path).toUri().toASCIIString()

    def create_temporary(self) -> Callable[[], None]:
        """Create this directory, which must not exist, and register it for deletion on JVM exit.

        Returns a callback that deletes it earlier. No other directory can be deleted this way.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

        def remove() -> None:
            self._file_system.delete(self._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(self._hadoop_path)

        return remove

    def mark(self, name: str) -> bool:
        """Create an empty marker file in this directory. Return False if it already exists."""
        return self._file_system.createNewFile((self / name)._hadoop_path)

    def claim(self, owner: str) -> bool:
        """Create this directory for ``owner``. Return False if it has a different owner.

        A staging directory is renamed into place, which cannot replace a non-empty directory. So
        exactly one concurrent claim succeeds, provided that directory renames are atomic.
        """
        if not self.exists():
            staging_dir = Folder(
                self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
            )
            staging_dir.write_json(_OWNER_FILE, owner)
            self._file_system.rename(staging_dir._hadoop_path, self._hadoop_path)
        return self.owner() == owner

    def owner(self) -> str:
        return self.read_json(_OWNER_FILE)

    def write_json(self, name: str, value: Any) -> None:
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return glob matches under this directory as tuples of relative path components."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [
            tuple(match.getPath().toString().split("/")[-depth:]) for match in matches
        ]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same output first. This write was not committed; retry it."""


class VersionedOutput:
    """An output stored as ``version=N`` directories, where only committed versions are visible.

    Writes use optimistic concurrency control: a writer populates a new directory, then claims the
    commit record after its base commit, which only one writer can do. An interrupted or conflicting
    write leaves the output unchanged, and readers are unaffected because nothing is overwritten.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def exist(self) -> bool:
        return self._commit(1).exists()

    def latest(self) -> Folder:
        n_commits = self._count_commits()
        if not n_commits:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self._version(self._published_by(n_commits))

    def closed(self) -> list[str]:
        """List version directories, committed or abandoned, older than the latest committed one."""
        latest = self._version(self._published_by(self._count_commits())).name
        return sorted(
            name for (name,) in self.folder.find("version=*") if name < latest
        )

    @contextmanager
    def new(self) -> Iterator[Folder]:
        """Yield a new version directory and commit it unless the block raises."""
        base_commit = self._count_commits()
        writer_id = uuid.uuid4().hex
        version_number = self._published_by(base_commit) + 1
        while not self._version(version_number).claim(writer_id):
            version_number += 1
        yield self._version(version_number)
        if not self._commit(base_commit + 1).claim(str(version_number)):
            raise ConcurrentWriteError(self.folder.path)

    def _version(self, number: int) -> Folder:
        return self.folder / f"version={number:08d}"

    def _commit(self, number: int) -> Folder:
        return self.folder / "_commits" / f"{number:08d}"

    def _published_by(self, commit: int) -> int:
        return int(self._commit(commit).owner()) if commit else 0

    def _count_commits(self) -> int:
        """Count commits by exponential search, which relies on commit numbers having no gaps."""
        count, step = 0, 1
        while self._commit(count + step).exists():
            count, step = count + step, 2 * step
        while step := step // 2:
            count += step * self._commit(count + step).exists()
        return count
