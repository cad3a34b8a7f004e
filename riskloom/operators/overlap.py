"""Exact nearest neighbours by book overlap: the sum of the minimum weights of shared stocks.

A self-join on stock would produce rows for nearly every pair of units. Instead, candidates are
hashed into blocks, and each query position is sent only to the blocks that hold its stock. Each
task accumulates overlaps in an array and returns only the top k for each query unit.

The units with the smallest IDs are searched first. A unit's k-th best overlap among them becomes
its pruning threshold (``bar``). It skips a later block if the upper bound given by that block's
maximum weight per stock cannot exceed the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.postings import PLACES, top_k_in_block
from riskloom.operators.joins import lookup_join, tiled_join
from riskloom.scratch import materialize

FIRST_SLICE = 512
BLOCK_POSITIONS = 250_000
_VISITORS_PER_BLOCK = 0.25
# Pruning threshold for a unit with fewer than k neighbours so far: any overlap exceeds it.
_NO_BAR = -1.0


def closest_books(
    books: DataFrame,
    k: int,
    first_slice: int = FIRST_SLICE,
    block_positions: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Return each unit's top ``k`` neighbours by overlap, with rank (``place``) and ``n_shared``.

    ``books`` has one row per ``unit_id`` and ``stk_code``, with a positive ``weight``. Overlaps are
    compared to 12 decimal places, and ties go to the smaller ``other_unit_id``. ``first_slice``
    (the number of units used to set pruning thresholds) and ``block_positions`` (the block size)
    affect only performance.
    """
    books = materialize(books.select("unit_id", "stk_code", "weight"))
    seed_units = (
        books.select("unit_id").distinct().orderBy("unit_id").limit(first_slice)
    )
    is_seed = F.col("unit_id") <= seed_units.agg(F.max("unit_id")).first()[0]
    initial_queries = books.withColumn("bar", F.lit(_NO_BAR))
    nearest = _top_k(
        _search_blocks(initial_queries, books.filter(is_seed), k, block_positions), k
    )
    if not books.filter(~is_seed).isEmpty():
        nearest = materialize(nearest)
        threshold = F.round("overlap", PLACES).alias("bar")
        thresholds = nearest.filter(F.col("place") == k).select("unit_id", threshold)
        queries = materialize(
            lookup_join(books, thresholds, ["unit_id"], "left").fillna(_NO_BAR, "bar")
        )
        candidate_pairs = _search_blocks(
            queries, books.filter(~is_seed), k, block_positions
        )
        nearest = _top_k(nearest.drop("place").unionByName(candidate_pairs), k)
    return nearest.select("unit_id", "place", "other_unit_id", "n_shared", "overlap")


def _search_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, block_positions: int
) -> DataFrame:
    """Return each unit's top ``k`` per block, cogrouping by block and query shard (``party``)."""
    n_blocks = 1 + candidates.count() // block_positions
    n_shards = max(
        1, math.ceil(queries.count() / block_positions / _VISITORS_PER_BLOCK)
    )
    blocks = candidates.withColumn("block", F.pmod(F.hash("unit_id"), F.lit(n_blocks)))
    block_queries = tiled_join(
        queries, blocks.select("stk_code", "block").distinct(), ["stk_code"]
    )
    sides = (
        block_queries.withColumn("party", F.pmod(F.hash("unit_id"), F.lit(n_shards))),
        blocks.withColumn(
            "party", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        ),
    )
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        df.repartition(n_partitions, "block", "party").toDF(*df.columns) for df in sides
    )
    left, right = (df.groupBy("block", "party") for df in partitioned)
    return left.cogroup(right).applyInArrow(
        lambda shard, block: top_k_in_block(shard, block, k),
        "unit_id bigint, other_unit_id bigint, n_shared bigint, overlap double",
    )


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    # Spark pushes the limit below the shuffle, so each task emits at most k rows per unit.
    order_by = F.round("overlap", PLACES).desc(), "other_unit_id"
    rank = F.row_number().over(Window.partitionBy("unit_id").orderBy(*order_by))
    return pairs.withColumn("place", rank).filter(F.col("place") <= k)
