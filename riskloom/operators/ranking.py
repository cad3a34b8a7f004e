"""Exact ranks and medians within groups of any size.

A group that is too large for one task is range-partitioned at sampled boundaries. Exact counts give
each range's row offset, and each range is sorted independently. Sampling affects only load
balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numeric import has_variation
from riskloom.operators.joins import lookup_join
from riskloom.scratch import materialize
from riskloom.session import get_max_group_rows

# Number of parts an oversized range is split into per pass. Must be a power of two.
_FAN_OUT = 32
_SAMPLE_ROWS = 100 * _FAN_OUT


def average_rank(keys: Sequence[str], order_by: Column | str) -> Column:
    """Return the 1-based rank by ``order_by``, averaging ties. Use only for small groups."""
    first, last = _tied_positions(Window.partitionBy(*keys).orderBy(order_by))
    return (first + last) / 2


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    group_rows: int,
    ties: Literal["average", "lowest"] = "average",
) -> DataFrame:
    """Add the 1-based ascending rank of a non-null numeric ``value`` within non-null ``keys``.

    ``group_rows`` is an upper bound on group size and determines whether groups are split.
    """
    ranked = df.withColumn("_value", value)
    if group_rows <= get_max_group_rows(df.sparkSession):
        first, last = _tied_positions(Window.partitionBy(*keys).orderBy("_value"))
    else:
        ranked = _with_positions(
            _partition_by_value(ranked, keys, wanted=F.lit(True)), keys
        )
        first, last = F.col("_first"), F.col("_last")
    rank = first if ties == "lowest" else (first + last) / 2
    return ranked.select(*df.columns, rank.alias(output_col))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls and shuffling only rows near the middle."""
    values = df.select(*keys, F.col(value_col).alias("_value")).filter(
        F.isnotnull("_value")
    )
    lower = F.floor((F.col("_total") + 1) / 2)
    upper = F.floor(F.col("_total") / 2) + 1
    contains_median = (F.col("_before") < upper) & (
        F.col("_before") + F.col("_rows") >= lower
    )
    ranked = _with_positions(
        _partition_by_value(values, keys, wanted=contains_median), keys
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(position.between(F.col("_first"), F.col("_last")), F.col("_value"))
        )

    return ranked.groupBy(*keys).agg(
        (value_at(lower) / 2 + value_at(upper) / 2).alias("median")
    )


def _tied_positions(window: WindowSpec) -> tuple[Column, Column]:
    """Return the first and last positions of the rows tied with the current row."""
    return F.rank().over(window), F.count("*").over(window)


def _partition_by_value(
    df: DataFrame, keys: Sequence[str], wanted: Column
) -> DataFrame:
    """Assign each row to a ``_range`` that either fits in one task or has one distinct value.

    ``wanted`` is a predicate on the range statistics. Only matching ranges are split further, and
    only their rows are returned.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    range_keys = [*keys, "_range"]
    df = materialize(df).withColumn("_range", F.lit(0).cast("bigint"))
    while True:
        ranges = materialize(_compute_range_stats(df, keys).filter(wanted))
        oversized = ranges.filter(F.col("_varies") & (F.col("_rows") > max_rows))
        if oversized.isEmpty():
            return lookup_join(df, ranges, range_keys)
        df = _split_oversized_ranges(df, oversized, range_keys)


def _compute_range_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the statistics of each range.

    These are its row count (``_rows``), whether it has multiple distinct values (``_varies``), its
    row offset within the group (``_before``) and the group's row count (``_total``).
    """
    ranges = df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), has_variation("_value").alias("_varies")
    )
    group_window = Window.partitionBy(*keys)
    return ranges.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy("_range"))
            - F.col("_rows"),
            "_total": F.sum("_rows").over(group_window),
        }
    )


def _split_oversized_ranges(
    df: DataFrame, oversized: DataFrame, range_keys: Sequence[str]
) -> DataFrame:
    """Split oversized ranges at sampled quantiles. Each boundary value gets its own range."""
    sample = lookup_join(df, oversized, range_keys).filter(
        F.rand(0) * F.col("_rows") < _SAMPLE_ROWS
    )
    quantiles = [step / _FAN_OUT for step in range(1, _FAN_OUT)]
    bounds = sample.groupBy(*range_keys).agg(
        F.percentile_approx("_value", quantiles).alias("_cuts")
    )
    df = lookup_join(df, materialize(bounds), range_keys, "left").withColumn(
        "_passed", F.lit(0)
    )
    # Binary search for the number of boundaries below the value; it stays 0 for unsplit ranges.
    for step in (_FAN_OUT >> shift for shift in range(1, _FAN_OUT.bit_length())):
        search_expr = (
            f"_passed + IF(_value > get(_cuts, _passed + {step - 1}), {step}, 0)"
        )
        df = df.withColumn("_passed", F.expr(search_expr))
    range_expr = (
        f"2 * (_range * {_FAN_OUT} + _passed) + IF(_value = get(_cuts, _passed), 1, 0)"
    )
    return df.withColumn("_range", F.expr(range_expr)).drop("_cuts", "_passed")


def _with_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``_first`` and ``_last`` positions of each row's value within its group.

    A range of equal values needs no sorting, so its rows are salted across small window partitions.
    """
    n_salts = F.ceil(F.col("_rows") / get_max_group_rows(df.sparkSession))
    salt = F.when(F.col("_varies"), 0).otherwise(
        F.pmod(F.xxhash64(*df.columns), n_salts)
    )
    first, last = _tied_positions(
        Window.partitionBy(*keys, "_range", "_salt").orderBy("_value")
    )
    last = F.when(F.col("_varies"), last).otherwise(F.col("_rows"))
    return df.withColumn("_salt", salt).withColumns(
        {"_first": F.col("_before") + first, "_last": F.col("_before") + last}
    )
