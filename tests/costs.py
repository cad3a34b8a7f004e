"""Helpers for simulating incremental feeds and measuring a job's file I/O in a store."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from riskloom import Feeds, Store
from riskloom.sources.tables import Table
from tests import awkward_tables


class RawFeedFolder:
    """A folder of initially empty raw tables that tests can append files to."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self._folder = folder
        self.feeds = Feeds(spark, folder)
        for table in awkward_tables.RAW_TABLES:
            (folder / f"{table.name}.parquet").mkdir(parents=True)
            self.send(table, [])

    def send(self, table: Table, rows: Iterable[tuple]) -> None:
        table_dir = self._folder / f"{table.name}.parquet"
        file_name = f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(awkward_tables.to_arrow(table, rows), table_dir / file_name)

    @contextmanager
    def history_unreadable(self) -> Iterator[None]:
        """Temporarily zero out existing files, preserving size and mtime, so reading one fails."""
        contents = {
            path: path.read_bytes() for path in self._folder.glob("*/*.parquet")
        }
        for path, content in contents.items():
            _overwrite(path, bytes(len(content)))
        yield
        for path, content in contents.items():
            _overwrite(path, content)


@dataclass
class FileAccess:
    """The pre-existing store files that a job read and the new files that it wrote."""

    read: set[Path] = field(default_factory=set)
    written: set[Path] = field(default_factory=set)

    @property
    def rows_read(self) -> int:
        return sum(pq.read_metadata(path).num_rows for path in self.read)

    @property
    def rows_written(self) -> int:
        data_files = (path for path in self.written if path.suffix == ".parquet")
        return sum(pq.read_metadata(path).num_rows for path in data_files)

    @property
    def bytes_written(self) -> int:
        return sum(path.stat().st_size for path in self.written)


@contextmanager
def measured(store: Store) -> Iterator[FileAccess]:
    def list_files() -> set[Path]:
        return {path for path in Path(store.folder.path).rglob("*") if path.is_file()}

    def record_scan(*args):
        df = original_scan(*args)
        access.read.update(
            existing & {Path(unquote(urlsplit(uri).path)) for uri in df.inputFiles()}
        )
        return df

    access = FileAccess()
    existing = list_files()
    original_scan = Store._scan
    with patch.object(Store, "_scan", record_scan):
        yield access
    access.written = list_files() - existing


def partition_names(paths: Iterable[Path], table: Table) -> set[str]:
    names = (name for path in paths if table.name in path.parts for name in path.parts)
    return {name.removeprefix("part=") for name in names if name.startswith("part=")}


def _overwrite(path: Path, content: bytes) -> None:
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
