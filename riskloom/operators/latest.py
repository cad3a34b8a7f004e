"""Deduplication operators that keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted

# Sample one in this many rows to choose a plan. The sample never affects the result.
_SAMPLE_INTERVAL = 1000
# Keys with more rows than this are deduplicated before being shuffled to a single task.
_HOT_KEY_ROWS = 100_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, preserving null values.

    Tied rows must be identical. Partial aggregation reduces even a hot key to one row per task
    before the shuffle, and columns that are unused downstream are pruned from the scan.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    aggs = [
        F.expr(f"max_by({name}, {quoted(order_by)}) AS {name}") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Tied rows must be identical.

    Input already partitioned by a subset of the keys needs no shuffle and comes out sorted by key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df``, deduplicated if it has a hot key, and the estimated input row count.

    The input is usually returned unchanged, and ``first_per_key`` gives the same result either way.
    ``df`` is scanned twice, so it should be cheap to read.
    """
    sample_counts = (
        df.select(*keys).sample(1 / _SAMPLE_INTERVAL, seed=0).groupBy(*keys).count()
    )
    stats = sample_counts.agg(F.sum("count"), F.max("count")).first()
    n_rows, max_key_rows = ((count or 0) * _SAMPLE_INTERVAL for count in stats)
    return (
        first_per_key(df, keys, order_by) if max_key_rows > _HOT_KEY_ROWS else df
    ), n_rows
