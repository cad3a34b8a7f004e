"""Split a large cluster of texts by prefix filtering, without losing any similar pair.

Order each text's shingles from least to most frequent within its cluster. The overlap of two texts
is bounded by the number of shingles remaining in either one from their first common shingle onward
(Xiao et al., 2008). Pages that only share a template first overlap too late in that order to meet
the threshold, while separate groups of near-duplicates match on shingles specific to each group.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, to_lists
from riskloom.llm.batches import apply_in_slices
from riskloom.llm.documents import materialize_with_cleanup, working_table
from riskloom.llm.minhash import shingle_sets
from riskloom.operators.components import connected_components
from riskloom.operators.joins import lookup_join


def regroup_by_prefix(
    members_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Assign members to a finer ``group``, keeping each group's similar pairs together.

    Each ``node`` has its text in ``payload``. Nodes that cannot match any other are dropped.
    """

    def regroup() -> DataFrame:
        postings_df = working_table(
            _prefix_shingles(members_df, shingle_words, threshold)
        )
        # The smaller set of a similar pair satisfies size <= room at their first common shingle,
        # so that shingle always has a leader.
        by_shingle = postings_df.filter("size <= room").groupBy("shingle")
        leaders_df = by_shingle.agg(F.min(F.struct("size", "node")).alias("leader"))
        candidates_df = lookup_join(postings_df, leaders_df, ["shingle"]).filter(
            "leader.size <= room"
        )
        components_df = connected_components(
            candidates_df.selectExpr("node", "leader.node AS leader")
        )
        endpoints = F.explode(F.array("node", "component")).alias("node")
        groups_df = components_df.select(
            F.col("component").alias("group"), endpoints
        ).distinct()
        return members_df.drop("group").join(groups_df, "node")

    return materialize_with_cleanup(members_df.sparkSession, regroup)


def _prefix_shingles(
    members_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the shared shingles that could be a set's first overlap with a similar set.

    ``room`` is the maximum size the other set can have and still meet the threshold.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        return to_lists(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    numerator, denominator = threshold.as_integer_ratio()
    shingles_df = (
        members_df.select(
            "group",
            "node",
            apply_in_slices(hash_shingles, "array<long>", "payload").alias("set"),
        )
        .selectExpr("group", "node", "bigint(size(set)) AS size", "set")
        .select("group", "node", "size", F.explode_outer("set").alias("hash"))
        .select("node", "size", F.xxhash64("group", "hash").alias("shingle"))
    )
    shared_counts_df = working_table(
        shingles_df.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return (
        lookup_join(shingles_df, shared_counts_df, ["shingle"])
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(denominator * F.col("left") >= numerator * F.col("size"))
        .withColumn(
            "room", F.expr(f"left * {denominator + numerator} DIV {numerator} - size")
        )
        .select("shingle", "node", "size", "room")
    )
