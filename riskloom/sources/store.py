"""Parquet tables that support upserts by key.

A table is partitioned by month, by day or by a hash of its key. Within a partition, rows are sorted
by key into files of bounded size, with min/max key statistics in a sidecar file. Reads filtered by
unit or date use these to skip files, and an upsert rewrites only the files that overlap its keys.

Each write creates a new version folder, ``<table>/version=N/part=2024-03``, with a manifest that
maps every partition to the versions holding its data. A read needs only the latest manifest.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import pairwise
from os import PathLike
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.literals import literal_dataframe
from riskloom.operators.day_sets import DateBitmaps
from riskloom.operators.latest import first_per_key
from riskloom.period import Period
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.folders import Folder, VersionedOutput
from riskloom.sources.key_ranges import (
    KeyExtent,
    ColumnRanges,
    count_split_points_up_to,
    collect_file_stats,
    compute_partition_extents,
    to_point_spans,
    compute_covering_spans,
)
from riskloom.sources.tables import UNIT_DAY, Table, UnitIds, filter_by_period_and_units

DEFAULT_FILE_ROWS = 1_000_000

# Length of the ISO date prefix used as the partition value.
_GRAIN_PREFIX_LENGTHS = {"month": len("YYYY-MM"), "day": len("YYYY-MM-DD")}
_UNPARTITIONED = "all"
_MANIFEST = "_manifest.json"
_COLUMNS = "_columns.json"
_RANGES = "_ranges.json"
# Number of appended segments of one generation that are compacted into one of the next.
_MERGE_WIDTH = 8
# Maximum rows sorted by one task, and the fraction of that maximum targeted when sizing tasks.
_TASK_ROWS, _TASK_FILL = 4_000_000, 1 / 4
# New dates are written to separate files if they fill at least this fraction of a file.
_MIN_FILL_RATIO = 1 / 16
# Origin of a row in an upsert, in order of precedence among rows with the same key.
_INCOMING, _RETRACTED, _STORED = range(3)


class Segment(NamedTuple):
    """The files one version wrote to a partition, excluding those ``replaced`` by later versions.

    A segment is ``ranged`` (has min/max statistics) unless it is its partition's only file or
    belongs to a journal. ``generation`` is the compaction level of a journal segment.
    """

    version: str
    generation: int = 0
    ranged: bool = False
    replaced: Sequence[str] = ()


# Maps each partition to its segments, oldest first.
Manifest = dict[str, list[Segment]]


class KeyViolationError(ValueError):
    """Rows with a null or repeated key were refused, and the table is unchanged."""


class Store:
    """A folder of keyed tables. If two writes to a table race, one raises ``ConcurrentWriteError``.

    ``file_rows`` bounds how much is read and rewritten for one unit in one partition. Use
    ``grain="day"`` if late-arriving rows for many units would otherwise rewrite whole months daily.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        grain: str = "month",
        file_rows: int = DEFAULT_FILE_ROWS,
    ) -> None:
        if grain not in _GRAIN_PREFIX_LENGTHS:
            raise ValueError(
                f"the grain must be one of {', '.join(_GRAIN_PREFIX_LENGTHS)}, not {grain!r}"
            )
        if file_rows < 1:
            raise ValueError("a file must be allowed at least one row")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.grain = grain
        self.file_rows = file_rows

    def holds(self, table: Table) -> bool:
        """Return whether the table has any rows."""
        return bool(self._manifest(table))

    def version(self, table: Table) -> str | None:
        """Return the latest version name, which changes on every write; None before the first."""
        versions = VersionedOutput(self.folder / table.name)
        return versions.latest().name if versions.exist() else None

    def read(
        self, table: Table, period: Period | None = None, unit_ids: UnitIds = None
    ) -> DataFrame:
        """Read a snapshot, optionally filtered by date and unit. Later writes don't affect it."""
        partitions = manifest = self._manifest(table)
        extent = KeyExtent({})
        if period and table.date_column == "date":
            begin = str(period.begin)
            end = str(period.end)
            length = self._date_length(table)
            partitions = [
                part for part in manifest if begin[:length] <= part <= end[:length]
            ]
            extent.spans["date"] = [(begin, end)]
        if isinstance(unit_ids, DataFrame):
            file_ranges = [
                ranges
                for part in partitions
                for ranges in self._ranges(table, manifest, part)
            ]
            if file_ranges and "unit_id" in table.ranged_by:
                typed_ids = unit_ids.select(
                    F.col("unit_id").cast(table.columns["unit_id"])
                )
                extent.spans["unit_id"] = compute_covering_spans(
                    typed_ids, "unit_id", file_ranges
                )
        elif unit_ids is not None:
            extent.spans["unit_id"] = to_point_spans(unit_ids)
        paths = self._paths(table, manifest, dict.fromkeys(partitions, extent))
        return filter_by_period_and_units(self._scan(table, paths), period, unit_ids)

    def read_around(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` would be written to."""
        partitions = rows.select(self._part_of(table)).distinct().collect()
        full_extents = {part: KeyExtent({}) for (part,) in partitions}
        return self._scan(
            table, self._paths(table, self._manifest(table), full_extents)
        )

    def read_near(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read only the files that may match ``keys``, using whichever key columns it has."""
        manifest = self._manifest(table)
        extents = self._extents(table, manifest, keys) if manifest else {}
        return self._scan(table, self._paths(table, manifest, extents))

    @scratch_scope()
    def upsert(
        self, table: Table, rows: DataFrame, retract: DataFrame | None = None
    ) -> None:
        """Insert rows, fully replacing stored rows with the same key. Other stored rows are kept.

        Stored rows whose keys are in ``retract`` are deleted even if ``rows`` has no replacement.
        Extra columns in the stored schema are preserved for other rows and set to null for new ones.
        A ``retract`` with only ``date`` and ``unit_id`` matches all rows of those pairs.
        """
        if extra_columns := self._further_columns(table):
            table = replace(table, columns={**table.columns, **extra_columns})
            rows = rows.withColumns(dict.fromkeys(extra_columns, F.lit(None)))
        with self._change(table) as (staging_dir, manifest), _translate_key_violations(
            table
        ):
            rows = table.conform(rows)
            if manifest:
                incoming = materialize(_with_key_check(table, rows, table.key))
                self._merge(table, incoming, retract, staging_dir, manifest)
            else:
                self._merge(
                    table, materialize(rows), None, staging_dir, manifest, checked=False
                )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        combine: Callable[[DataFrame, list[str]], DataFrame] | None = None,
        estimated_rows: int = 0,
    ) -> None:
        """Overwrite the table with ``rows``, using one shuffle and one write.

        If given, ``combine`` reduces duplicate keys to one row within that shuffle. It receives the
        rows and the grouping columns. ``estimated_rows`` keeps tasks small for a large table.
        """
        with self._change(table) as (staging_dir, manifest), _translate_key_violations(
            table
        ):
            manifest.clear()
            sort_columns = [*_partition_columns(table), *table.file_order]
            rows = rows if combine else table.conform(rows)
            rows = rows.withColumn("part", self._part_of(table))
            if estimated_rows > _TASK_FILL * _TASK_ROWS:
                rows = rows.repartitionByRange(
                    self._n_tasks(estimated_rows), *sort_columns
                )
            else:
                rows = rows.repartitionByRange(*sort_columns)
            if combine:
                partitioned_table = replace(
                    table, columns={**table.columns, "part": "string"}
                )
                rows = partitioned_table.conform(
                    combine(rows, ["part", *table.file_order])
                )
            rows = _with_key_check(table, rows, sort_columns)
            self._write_sorted(table, rows, ["part"], staging_dir, manifest)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a journal: a table whose readers treat identical rows as duplicates.

        No rows are validated or replaced. A partition's newest segments are periodically compacted,
        so the segment count and write amplification both grow only logarithmically.
        """
        with self._change(table) as (staging_dir, manifest):
            self._write_unsorted(table, rows, staging_dir)
            to_compact: Manifest = {}
            for part in _list_partitions(staging_dir):
                segments, generation, n_prior = (
                    manifest.get(part, []),
                    0,
                    _MERGE_WIDTH - 1,
                )
                while [segment.generation for segment in segments[-n_prior:]] == [
                    generation
                ] * n_prior:
                    to_compact[part] = segments[-n_prior:] + to_compact.get(part, [])
                    segments, generation = segments[:-n_prior], generation + 1
                manifest[part] = [*segments, Segment(staging_dir.name, generation)]
            if to_compact:
                paths = self._paths(
                    table, to_compact, dict.fromkeys(to_compact, KeyExtent({}))
                )
                self._write_unsorted(
                    table, self._scan(table, paths).distinct(), staging_dir
                )

    def superseded(self, table: Table) -> list[str]:
        """List the paths that no new read will use, for a retention policy to delete.

        Returns whole versions where possible, then partitions of other versions, then single files.
        """
        folder = self.folder / table.name
        closed_versions = set(VersionedOutput(folder).closed())
        manifest = self._manifest(table)
        replaced_files = {
            (segment.version, f"part={part}"): segment.replaced
            for part, segments in manifest.items()
            for segment in segments
        }
        in_use = closed_versions & {version for version, _ in replaced_files}
        obsolete = set(folder.find("version=*/part=*")) - replaced_files.keys()
        obsolete |= {
            (*parent, name)
            for parent, names in replaced_files.items()
            for name in names
        }
        names = [
            *(closed_versions - in_use),
            *("/".join(path) for path in obsolete if path[0] in in_use),
        ]
        return sorted((folder / name).path for name in names)

    @contextmanager
    def _change(self, table: Table) -> Iterator[tuple[Folder, Manifest]]:
        """Yield a new version's staging folder and a mutable manifest, then commit them together."""
        with VersionedOutput(self.folder / table.name).new() as staging_dir:
            manifest = self._manifest(table)
            yield staging_dir, manifest
            staging_dir.write_json(_COLUMNS, dict(table.columns))
            _save_manifest(
                staging_dir,
                {part: segments for part, segments in manifest.items() if segments},
            )

    def _manifest(self, table: Table) -> Manifest:
        try:
            latest = VersionedOutput(self.folder / table.name).latest()
        except FileNotFoundError:
            return {}
        manifest = latest.read_json(_MANIFEST)
        if table.date_column and any(
            len(part) != self._date_length(table) for part in manifest
        ):
            raise ValueError(
                f"{table.name} is not partitioned by {table.grain or self.grain}"
            )
        return {
            part: [Segment(*fields) for fields in segments]
            for part, segments in manifest.items()
        }

    def _further_columns(self, table: Table) -> dict[str, str]:
        versions = VersionedOutput(self.folder / table.name)
        if (
            not versions.exist()
            or not ((latest := versions.latest()) / _COLUMNS).exists()
        ):
            return {}
        stored_columns = latest.read_json(_COLUMNS)
        return {
            name: stored_columns[name]
            for name in stored_columns
            if name not in table.columns
        }

    def _date_length(self, table: Table) -> int:
        return _GRAIN_PREFIX_LENGTHS[table.grain or self.grain]

    def _part_of(self, table: Table) -> Column:
        if table.date_column:
            return F.substring(
                F.col(table.date_column).cast("string"), 1, self._date_length(table)
            )
        if table.buckets:
            return F.pmod(F.xxhash64(table.key[0]), F.lit(table.buckets)).cast("string")
        return F.lit(_UNPARTITIONED)

    def _with_part(self, table: Table, rows: DataFrame) -> DataFrame:
        return rows.select(*table.columns, self._part_of(table).alias("part"))

    def _extents(
        self, table: Table, manifest: Manifest, keys: DataFrame
    ) -> dict[str, KeyExtent]:
        columns = [name for name in table.ranged_by if name in keys.columns]
        typed_keys = keys.withColumns(
            {name: F.col(name).cast(table.columns[name]) for name in columns}
        )
        get_file_ranges = partial(self._ranges, table, manifest)
        return compute_partition_extents(
            typed_keys, self._part_of(table), columns, get_file_ranges
        )

    def _ranges(
        self, table: Table, manifest: Manifest, part: str
    ) -> list[ColumnRanges]:
        """Return the min/max key ranges of a partition's active files, where recorded."""
        return [
            ranges
            for segment in manifest.get(part, [])
            for _, ranges in _read_file_stats(
                self._folder_of(table, part, segment), segment
            ).values()
        ]

    def _folder_of(self, table: Table, part: str, segment: Segment) -> Folder:
        return self.folder / table.name / segment.version / f"part={part}"

    def _paths(
        self, table: Table, manifest: Manifest, extents: Mapping[str, KeyExtent]
    ) -> list[str]:
        """List the files that overlap each partition's extent, as whole folders where possible."""
        paths = []
        for part, extent in extents.items():
            for segment in manifest.get(part, []):
                folder = self._folder_of(table, part, segment)
                file_stats = (
                    _read_file_stats(folder, segment)
                    if extent.spans or segment.replaced
                    else {}
                )
                matched = [
                    name
                    for name, (_, ranges) in file_stats.items()
                    if extent.meets(ranges)
                ]
                is_full_scan = len(matched) == len(file_stats) and not segment.replaced
                paths += (
                    [folder.path]
                    if is_full_scan
                    else [(folder / name).path for name in matched]
                )
        return paths

    def _scan(self, table: Table, paths: Iterable[str]) -> DataFrame:
        if paths := sorted(paths):
            return self.spark.read.schema(table.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return literal_dataframe(self.spark, table.columns, []).limit(0)

    def _merge(
        self,
        table: Table,
        incoming: DataFrame,
        retract: DataFrame | None,
        staging_dir: Folder,
        manifest: Manifest,
        checked: bool = True,
    ) -> None:
        """Merge the incoming rows with the remaining rows of the affected files and write the result.

        The shuffle that lays out the files also co-locates rows with the same key, so it is reused
        to drop superseded rows and to validate keys that have not been ``checked`` yet.
        """
        by_unit_day = retract is not None and set(retract.columns) == set(
            UNIT_DAY
        ) < set(table.key)
        key = UNIT_DAY if by_unit_day else (*table.key, table.dated_by)
        pruning_columns = [name for name in table.columns if name in key]
        rows = changes = incoming.withColumn("_origin", F.lit(_INCOMING))
        if retract is not None:
            keys = (F.col(name).cast(table.columns[name]) for name in pruning_columns)
            retract = retract.select(*keys, F.lit(_RETRACTED).alias("_origin"))
            changes = rows.unionByName(retract, allowMissingColumns=True)
        extents = self._extents(table, manifest, changes.select(*pruning_columns))
        for extent in extents.values():
            if (
                table.file_order[0] != "date"
                and extent.n_rows < _MIN_FILL_RATIO * self.file_rows
            ):
                extent.spans.pop("date", None)
        if affected_paths := self._paths(table, manifest, extents):
            stored = self._scan(table, affected_paths).withColumn(
                "_origin", F.lit(_STORED)
            )
            if by_unit_day:
                rows = rows.union(DateBitmaps(retract, "unit_id").omit(stored))
            else:
                rows = changes.union(stored)
        rows = (rows if affected_paths else incoming).withColumn(
            "part", self._part_of(table)
        )
        run_columns = []

        row_counts, split_points = [0], {}
        for part, extent in extents.items():
            n_rows, split_points[part] = self._take_out(table, manifest, part, extent)
            row_counts.append(n_rows + extent.n_rows)
        if any(split_points.values()):
            leading_key = table.file_order[0]
            run = count_split_points_up_to(
                F.col(leading_key),
                F.col("part"),
                split_points,
                table.columns[leading_key],
            )
            rows = rows.withColumn("run", run)
            run_columns = ["run"]
        partition_by = [*_partition_columns(table), *run_columns]
        sort_columns = [*partition_by, *table.file_order]
        # Hash partitioning may send every table partition to one task, so the total must fit in it.
        if sum(row_counts) > _TASK_ROWS:
            rows = rows.repartitionByRange(
                self._n_tasks(sum(row_counts), len(row_counts)), *sort_columns
            )
        elif partition_by:
            rows = rows.repartition(
                self._n_tasks(sum(row_counts), len(row_counts)), *partition_by
            )
        else:
            rows = rows.repartition(1)
        if affected_paths:
            rows = first_per_key(rows, sort_columns, ["_origin"])
            rows = rows.filter(F.col("_origin") != _RETRACTED).drop("_origin")
        if not checked:
            rows = _with_key_check(table, rows, sort_columns)
        self._write_sorted(table, rows, ["part", *run_columns], staging_dir, manifest)

    def _take_out(
        self, table: Table, manifest: Manifest, part: str, extent: KeyExtent
    ) -> tuple[int, list]:
        """Remove the files that overlap an extent from the manifest.

        Returns an upper bound on their row count, and the split points: the leading key values at
        which they resume after a retained file. Splitting new files there keeps key ranges narrow.
        """
        leading_key = table.file_order[0]
        n_rows = 0
        file_ranges = []
        retained = []
        for segment in manifest.pop(part, []):
            file_stats = _read_file_stats(
                self._folder_of(table, part, segment), segment
            )
            matched = {
                name for name, (_, ranges) in file_stats.items() if extent.meets(ranges)
            }
            n_rows += (
                sum(file_stats[name][0] for name in matched)
                if file_stats
                else self.file_rows
            )
            file_ranges += [
                (ranges[leading_key], name in matched)
                for name, (_, ranges) in file_stats.items()
            ]
            if len(matched) < len(file_stats):
                retained.append(
                    segment._replace(replaced=sorted({*segment.replaced, *matched}))
                )
        manifest[part] = retained
        adjacent = pairwise([(None, False), *sorted(file_ranges)])
        return (
            n_rows,
            [
                low
                for (_, prev_removed), ((low, _), removed) in adjacent
                if removed and not prev_removed
            ][1:],
        )

    def _n_tasks(self, n_rows: int, n_partitions: int | None = None) -> int:
        min_tasks = min(
            n_partitions or n_rows, self.spark.sparkContext.defaultParallelism
        )
        return max(math.ceil(n_rows / (_TASK_FILL * _TASK_ROWS)), min_tasks)

    def _write_sorted(
        self,
        table: Table,
        rows: DataFrame,
        partition_by: list[str],
        staging_dir: Folder,
        manifest: Manifest,
    ) -> None:
        """Write each task's rows in key order, and register the new files in the manifest."""
        writer = rows.sortWithinPartitions(
            *partition_by, *table.file_order
        ).write.partitionBy(*partition_by)
        writer = writer.option("maxRecordsPerFile", self.file_rows).mode("append")
        writer.parquet(staging_dir.path, compression="zstd")

        file_counts = Counter(
            folder for folder, _ in staging_dir.find("part=*/*.parquet")
        )
        ranged_paths = []
        for part in _list_partitions(staging_dir):
            is_only_file = file_counts[f"part={part}"] == 1 and not manifest.get(part)
            segment = Segment(
                staging_dir.name, ranged=bool(table.ranged_by) and not is_only_file
            )
            manifest.setdefault(part, []).append(segment)
            ranged_paths += [(staging_dir / f"part={part}").path] * segment.ranged
        if ranged_paths:
            stats_by_partition = defaultdict(dict)
            for path, stats in collect_file_stats(
                self._scan(table, ranged_paths), table.ranged_by
            ).items():
                part, _, name = path.rpartition("/part=")[2].partition("/")
                stats_by_partition[part][name] = stats
            for part, file_stats in stats_by_partition.items():
                (staging_dir / f"part={part}").write_json(_RANGES, file_stats)

    def _write_unsorted(
        self, table: Table, rows: DataFrame, staging_dir: Folder
    ) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rows = self._with_part(table, rows).hint(
            "rebalance", *_partition_columns(table)
        )
        rows.write.partitionBy("part").mode("append").parquet(staging_dir.path)


@contextmanager
def checked_keys(table: Table, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield conformed rows that raise ``KeyViolationError`` on a bad key if evaluated in this block.

    A write shuffles them again, so every row is validated before the first file is written.
    """
    with _translate_key_violations(table):
        yield _with_key_check(table, table.conform(rows), table.key)


def _with_key_check(
    table: Table, rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Lazily assert unique, non-null keys. ``partition_by`` is the key plus any derived columns."""
    is_valid = F.col("_copy") == 1
    for name in table.key:
        is_valid &= F.isnotnull(name)
    key_json = F.to_json(F.struct(*table.key), {"ignoreNullFields": "false"})
    assertion = F.assert_true(
        is_valid, F.concat(F.lit("null or repeated key "), key_json)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(F.lit(0))
    )
    return (
        rows.withColumn("_copy", row_number).filter(F.isnull(assertion)).drop("_copy")
    )


@contextmanager
def _translate_key_violations(table: Table) -> Iterator[None]:
    try:
        yield
    except SparkRuntimeException as error:
        if match := re.search(r"null or repeated key \{.*?\}", str(error)):
            raise KeyViolationError(
                f"{table.name} refuses the {match.group()}"
            ) from error
        raise


def _partition_columns(table: Table) -> list[str]:
    """Return ``["part"]``, or an empty list if the table is unpartitioned."""
    return ["part"] if table.date_column or table.buckets else []


def _read_file_stats(
    folder: Folder, segment: Segment
) -> dict[str, tuple[int, ColumnRanges]]:
    """Map each active file to its row count and key ranges; empty if the segment is not ranged."""
    file_stats = folder.read_json(_RANGES) if segment.ranged else {}
    return {name: file_stats[name] for name in file_stats.keys() - segment.replaced}


def _list_partitions(staging_dir: Folder) -> list[str]:
    return [name.removeprefix("part=") for (name,) in staging_dir.find("part=*")]


def _save_manifest(staging_dir: Folder, manifest: Manifest) -> None:
    staging_dir.write_json(_MANIFEST, manifest)
