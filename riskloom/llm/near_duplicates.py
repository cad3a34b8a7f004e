"""Near-duplicate document detection using b-bit MinHash.

1. Deduplicate identical shingle sets, keeping the first document of each as its representative.
2. Assign the representatives to LSH buckets, one per band of min-hashes.
3. Within each bucket, find candidate pairs using popcounts on the packed signatures. The connected
   components of these pairs form the candidate clusters.
4. Re-read the clustered texts to verify pairs on their full shingle sets. A large cluster that is
   not a single group of near-duplicates, such as pages sharing a template, is first split by an
   exact prefix filter.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.llm.batches import apply_in_slices
from riskloom.llm.documents import (
    ROW_KEY,
    materialize_with_cleanup,
    select_keyed_texts,
    prefilter_by_keys,
    temp_column_name,
    with_struct_fields,
    join_results,
    working_table,
)
from riskloom.llm.linking import components_within_groups
from riskloom.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    intersection_sizes,
    shingle_sets,
)
from riskloom.llm.prefix_filter import regroup_by_prefix
from riskloom.operators.components import with_component
from riskloom.operators.joins import lookup_join
from riskloom.scratch import coalesce_to_cores

# A text longer than this counts as more than one row toward a tile's capacity.
_BYTES_PER_PLACE = 8192
_MAX_MISS_RATE = 1e-3
# Replicating a signature to more tiles than this costs more than verifying its text.
_SIGNATURE_TILES = 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    tile_rows: int = 512,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Two documents match if the Jaccard similarity of their ``shingle_sets`` is at least
    ``threshold``, compared as a fraction. ``component_id`` is the smallest ``doc_id`` in the row's
    connected component, and ``kept`` is true if it equals the row's own ``doc_id``. There are no
    false positives, and ``MinHash.miss_rate`` gives the probability of missing a match.
    ``tile_rows`` bounds task memory and does not affect the result.

    Texts that are null or have no words never match. Neither do rows with a null ``doc_id``, which
    are kept with a null ``component_id``. Rows that share a ``doc_id`` are each evaluated on their
    own text, so duplicate rows get the same result. Texts are never truncated.
    """
    components_df = _materialize_components(
        docs, shingle_words, threshold, minhash, tile_rows
    )
    return join_results(docs, components_df.drop("n_rows"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    tile_rows: int = 512,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with columns unchanged.

    Rows with the same ``doc_id`` and text are deduplicated by sorting on the remaining columns (in
    schema order, cast to string, nulls first) and keeping the first. Texts that are neither dropped
    nor duplicated bypass the shuffle, at the cost of a second scan.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    components_df = _materialize_components(
        docs, shingle_words, threshold, minhash, tile_rows
    )
    affected_df = components_df.filter("NOT kept OR n_rows > 1").select(
        F.struct(*ROW_KEY).alias(key_col), "kept"
    )
    affected_df = working_table(coalesce_to_cores(affected_df))
    row_key = F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_key)")
    keyed_df = docs.withColumn(key_col, row_key)
    candidates_df, unaffected_df = (
        prefilter_by_keys(keyed_df, affected_df, key_col, how)
        for how in ("semi", "anti")
    )
    tiebreakers = (
        F.col(quoted(name)).cast("string") for name in docs.columns if name != "text"
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(*tiebreakers))
    deduped_df = candidates_df.withColumn(row_number_col, row_number).filter(
        F.col(row_number_col) == 1
    )
    retained_df = deduped_df.join(
        affected_df.filter("NOT kept").select(key_col), key_col, "left_anti"
    )
    return retained_df.drop(key_col, row_number_col).union(unaffected_df.drop(key_col))


def _materialize_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    minhash: MinHash,
    tile_rows: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    if minhash.miss_rate(threshold) > _MAX_MISS_RATE:
        raise ValueError(
            f"a threshold of {threshold} needs more bands, or fewer rows in each"
        )
    compute = partial(
        _compute_components, docs, shingle_words, threshold, minhash, tile_rows
    )
    return materialize_with_cleanup(docs.sparkSession, compute)


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    minhash: MinHash,
    tile_rows: int,
) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return minhash.sketch(shingle_sets(texts, shingle_words))

    texts_df = select_keyed_texts(docs)
    sketches_df = working_table(
        with_struct_fields(
            texts_df, apply_in_slices(sketch_texts, SKETCH_SCHEMA, "text")
        ).drop("text")
    )
    is_eligible = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    sets_df = working_table(
        sketches_df.filter(is_eligible)
        .groupBy("set_key")
        .agg(
            F.min(F.struct(*ROW_KEY)).alias("node"),
            F.first("buckets").alias("buckets"),
            F.first("signature").alias("signature"),
        )
    )
    clusters_df = _find_candidate_clusters(sets_df, minhash, threshold, tile_rows)
    verified_df = _verify_clusters(
        texts_df, clusters_df, shingle_words, threshold, tile_rows
    )
    roots_df = with_component(sets_df, "node", verified_df, "first").select(
        "set_key", "first"
    )
    row_counts_df = sketches_df.groupBy(*ROW_KEY, "n_shingles", "set_key").agg(
        F.count("*").alias("n_rows")
    )
    component_id = F.when(is_eligible, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return (
        lookup_join(row_counts_df, roots_df, ["set_key"], "left")
        .select(*ROW_KEY, "n_rows", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _find_candidate_clusters(
    sets_df: DataFrame, minhash: MinHash, threshold: float, tile_rows: int
) -> DataFrame:
    """Cluster sets that share an LSH bucket and, going by their signatures, may meet the threshold.

    An oversized bucket of dissimilar sets becomes one cluster, to be split by exact verification.
    """
    banded_df = sets_df.select("node", F.explode("buckets").alias("group"))
    bucket_stats_df = banded_df.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roster")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets with identical members.
    buckets_df = (
        bucket_stats_df.filter("size > 1")
        .groupBy("size", "roster")
        .agg(F.min("group").alias("group"))
    )
    buckets_df = working_table(coalesce_to_cores(buckets_df.select("group")))
    members_df = lookup_join(
        prefilter_by_keys(banded_df, buckets_df, "group"), buckets_df, ["group"]
    ).join(sets_df, "node")
    min_estimate = minhash.lowest_estimate(threshold)

    def is_candidate(signatures: pa.ChunkedArray, n_probes: int) -> np.ndarray:
        return minhash.estimate(signatures, n_probes) >= min_estimate

    def connect_all_members(df: DataFrame) -> DataFrame:
        roots_df = df.groupBy("group").agg(F.min("node").alias("first"))
        return lookup_join(df, roots_df, ["group"]).select("node", "first")

    tile_fraction = F.lit(1 / tile_rows).alias("share")
    members_df = members_df.select(
        "group", "node", F.col("signature").alias("payload"), tile_fraction
    )
    members_df = working_table(coalesce_to_cores(members_df))
    return components_within_groups(
        members_df, is_candidate, connect_all_members, _SIGNATURE_TILES
    )


def _verify_clusters(
    texts_df: DataFrame,
    clusters_df: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Connect the sets within each cluster whose exact Jaccard similarity meets the threshold."""
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    numerator, denominator = threshold_ratio.as_integer_ratio()

    def is_similar(tile_texts: pa.ChunkedArray, n_probes: int) -> np.ndarray:
        sets = shingle_sets(tile_texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = intersection_sizes(sets, n_probes)
        return denominator * overlaps >= numerator * (
            sizes[:n_probes, None] + sizes - overlaps
        )

    def verify_with_prefix_filter(df: DataFrame) -> DataFrame:
        return components_within_groups(
            regroup_by_prefix(df, shingle_words, threshold_ratio), is_similar
        )

    endpoints = F.explode(F.array("node", "component")).alias("node")
    cluster_nodes_df = coalesce_to_cores(
        clusters_df.select(F.col("component").alias("group"), endpoints).distinct()
    )
    tile_fraction = (
        F.greatest(F.octet_length("text") / _BYTES_PER_PLACE, F.lit(1)) / tile_rows
    )
    members_df = (
        prefilter_by_keys(
            texts_df.withColumn("node", F.struct(*ROW_KEY)),
            clusters_df.select(endpoints),
            "node",
        )
        .join(cluster_nodes_df, "node")
        .dropDuplicates(["node"])
        .select(
            "group",
            "node",
            F.col("text").alias("payload"),
            tile_fraction.alias("share"),
        )
    )
    return components_within_groups(
        working_table(coalesce_to_cores(members_df)),
        is_similar,
        verify_with_prefix_filter,
    )
