"""Skew-resistant joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.scratch import materialize

_TILE_COLUMNS = ("_rows", "_columns")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per join key.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive execution splits
    skewed partitions, but only if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. A null-safe comparison ensures both: it shuffles by expressions of
    the keys, so it never shares a partitioning with an adjacent ``groupBy``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.expr(f"{key} <=> {alias}") for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return df.join(lookup.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = 256
) -> DataFrame:
    """Run a salted inner join for keys that have many rows on both sides.

    Such keys produce far more output than input, which adaptive execution cannot detect. Their rows
    are salted into a grid of tiles with about ``tile`` rows per side, each joined independently.
    Both inputs are read twice and should be cheap to read.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = left.select(*keys, F.lit("_rows").alias("_side")).union(
        right.select(*keys, F.lit("_columns"))
    )
    # More tiles than shuffle partitions would replicate rows without adding parallelism.
    salt_counts = (
        F.least(
            F.ceil(F.count_if(F.col("_side") == side) / tile), F.lit(n_partitions)
        ).alias(side)
        for side in _TILE_COLUMNS
    )
    hot_keys = materialize(
        tagged_keys.groupBy(*keys).agg(*salt_counts).filter("_rows * _columns > 1")
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(name, F.lit(1)) for name in (salt_col, replica_col)
        )
        salted = lookup_join(df, hot_keys, keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
        )
        # An explicit count stops adaptive execution from coalescing these seemingly small partitions.
        return salted.repartition(n_partitions, *keys, *_TILE_COLUMNS)

    joined = add_salt(left, *_TILE_COLUMNS).join(
        add_salt(right, *reversed(_TILE_COLUMNS)), [*keys, *_TILE_COLUMNS]
    )
    return joined.drop(*_TILE_COLUMNS)
