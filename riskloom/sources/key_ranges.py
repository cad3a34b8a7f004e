"""File pruning for sorted tables, based on min/max statistics of the key columns."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal

# Maximum number of split points in a query plan. Above this, adjacent files are pruned as a group.
MAX_CUTS = 1 << 16

# Integers, strings or ISO dates, all of which sort the same way in Python and Spark.
KeyValue = int | str
# The min and max of each leading key column in a file.
ColumnRanges = Mapping[str, Sequence[KeyValue]]
# Per partition, the files' lower bounds for one column, in ascending order.
SplitPoints = Mapping[str, Sequence[KeyValue]]


@dataclass(frozen=True)
class KeyExtent:
    """Sorted, non-overlapping spans per column that cover ``n_rows`` keys."""

    spans: dict[str, Sequence[tuple[KeyValue, KeyValue]]]
    n_rows: int = 0

    def meets(self, ranges: ColumnRanges) -> bool:
        """Return whether a file may contain any of the keys, comparing only shared columns."""
        shared_columns = ranges.keys() & self.spans.keys()
        return all(
            _overlaps_range(self.spans[name], *ranges[name]) for name in shared_columns
        )


def to_point_spans(values: Iterable[KeyValue]) -> list[tuple[KeyValue, KeyValue]]:
    return [(value, value) for value in sorted(values)]


def compute_partition_extents(
    keys: DataFrame,
    partition_col: Column,
    columns: Sequence[str],
    get_file_ranges: Callable[[str], Sequence[ColumnRanges]],
) -> dict[str, KeyExtent]:
    """Compute the extent of ``keys`` in each partition, precise enough to prune its files."""
    values = keys.select(
        partition_col.alias("_part"), *(_to_comparable(keys, name) for name in columns)
    )
    min_max_aggs = (_min_max(keys, name) for name in columns)
    extents = {}
    split_points = {name: {} for name in columns}
    partition_stats = (
        keys.withColumn("_part", partition_col)
        .groupBy("_part")
        .agg(F.count("*"), *min_max_aggs)
    )
    for partition, n_rows, *column_bounds in partition_stats.collect():
        spans = ([] if low is None else [(low, high)] for low, high in column_bounds)
        extents[partition] = KeyExtent(dict(zip(columns, spans, strict=True)), n_rows)
        file_ranges = get_file_ranges(partition)
        for column, (low, high) in zip(columns, column_bounds, strict=True):
            file_starts = {
                ranges[column][0] for ranges in file_ranges if low is not None
            }
            if starts_in_range := sorted(
                start for start in file_starts if low < start <= high
            ):
                split_points[column][partition] = starts_in_range
    for column in filter(split_points.get, columns):
        for partition, spans in _collect_spans_by_partition(
            values, column, split_points[column]
        ).items():
            extents[partition].spans[column] = spans
    return extents


def compute_covering_spans(
    keys: DataFrame, column: str, file_ranges: Iterable[ColumnRanges]
) -> list[tuple[KeyValue, KeyValue]]:
    """Compute spans that cover a column's values and overlap only files that may contain one."""
    values = keys.select(F.lit("").alias("_part"), _to_comparable(keys, column))
    return _collect_spans_by_partition(
        values, column, {"": sorted({ranges[column][0] for ranges in file_ranges})}
    )[""]


def count_split_points_up_to(
    value: Column, partition_col: Column, split_points: SplitPoints, sql_type: str
) -> Column:
    """Count the split points in the row's partition that are <= ``value``, by binary search."""
    sizes = [len(points) for points in split_points.values()]
    offsets = dict(
        zip(split_points, pairwise(accumulate(sizes, initial=0)), strict=True)
    )
    initial_bounds = F.from_json(F.lit(json.dumps(offsets)), "map<string, array<int>>")[
        partition_col
    ]
    all_split_points = array_literal(
        chain.from_iterable(split_points.values()), sql_type
    )
    strides = array_literal(
        (1 << bit for bit in reversed(range(max(sizes).bit_length()))), "int"
    )

    def advance(bounds: Column, stride: Column) -> Column:
        start, stop = bounds[0] + stride, bounds[1]
        can_advance = (start <= stop) & (F.get(all_split_points, start - 1) <= value)
        return F.when(can_advance, F.array(start, stop)).otherwise(bounds)

    return F.aggregate(strides, initial_bounds, advance)[0] - initial_bounds[0]


def collect_file_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[int, ColumnRanges]]:
    """Collect each file's row count and min/max column values. ``df`` must be a file scan."""
    values = df.select("_metadata.file_path", *columns)
    min_max_aggs = (_min_max(df, name) for name in columns)
    file_stats = values.groupBy("file_path").agg(F.count("*"), *min_max_aggs).collect()
    return {
        path: (n, dict(zip(columns, ranges, strict=True)))
        for path, n, *ranges in file_stats
    }


def _collect_spans_by_partition(
    values: DataFrame, column: str, split_points: SplitPoints
) -> dict[str, list[tuple[KeyValue, KeyValue]]]:
    """Collect the min and max value between consecutive split points in each partition.

    No span crosses a file's lower bound, so a span overlaps a file only if its min is in the file's
    range. This prunes as well as a full list of values, while collecting at most one row per file.
    """
    stride = 1 + sum(map(len, split_points.values())) // MAX_CUTS
    split_points = {
        partition: points[stride - 1 :: stride]
        for partition, points in split_points.items()
    }
    sql_type = "string" if dict(values.dtypes)[column] == "string" else "bigint"
    distinct_df = (
        values.select("_part", column)
        .dropna()
        .filter(F.col("_part").isin(*split_points))
        .distinct()
    )
    binned_df = distinct_df.withColumn(
        "_slot",
        count_split_points_up_to(F.col(column), F.col("_part"), split_points, sql_type),
    )
    bounds_df = binned_df.groupBy("_part", "_slot").agg(F.min(column), F.max(column))
    spans = {partition: [] for partition in split_points}
    for partition, _, low, high in sorted(bounds_df.collect()):
        spans[partition].append((low, high))
    return spans


def _overlaps_range(
    spans: Sequence[tuple[KeyValue, KeyValue]], low: KeyValue, high: KeyValue
) -> bool:
    first = bisect_left(spans, low, key=itemgetter(1))
    return first < len(spans) and spans[first][0] <= high


def _min_max(df: DataFrame, name: str) -> Column:
    """Build an aggregate expression for a column's min and max ``KeyValue``."""
    if dict(df.dtypes)[name] != "date":
        return F.array(F.min(name), F.max(name))
    # Groups have few distinct dates. Casting each row to a string would force a sort aggregate.
    date_strings = F.collect_set(name).cast("array<string>")
    return F.array(F.array_min(date_strings), F.array_max(date_strings))


def _to_comparable(df: DataFrame, name: str) -> Column:
    is_integral = dict(df.dtypes)[name] in ("tinyint", "smallint", "int", "bigint")
    return F.col(name) if is_integral else F.col(name).cast("string").alias(name)
