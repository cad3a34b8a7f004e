"""Exact top-k search by inner product with a vector-approximation file (Weber et al., 1998).

Each component is quantized to a cell index of a few bits. The filter phase scans only the cells to
get lower and upper bounds on every score, and uses the kth best lower bound as a threshold that
prunes nearly all vectors. The refine phase reads only the pages that still hold candidates, scoring
exact vectors by descending upper bound until no remaining candidate can enter the top k.

A distance is a negated score here, so a lower bound on distance is an upper bound on score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite
from riskloom.llm.arrays import to_lists, whole
from riskloom.llm.documents import working_table
from riskloom.operators.joins import lookup_join

_PAGES_SCHEMA = "page long, ids binary, lows binary, highs binary, cells binary"
_BOUNDS_SCHEMA = (
    "query_id long, floors array<double>, pages array<long>, ceilings array<double>"
)
# A score that overflows a long is stored as 0, with its sign in the overflow column.
_SCORES_SCHEMA = "query_id long, vec_id long, overflow long, score long"


def to_fixed_point(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert each ``embedding`` to an integer ``vector`` of floor(scale * x), keyed by ``vec_id``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A component
    that overflows a 64-bit integer raises an error naming its row. Rows are deduplicated by id,
    keeping the last vector in sort order. Other columns are ignored.
    """
    error_msg = F.format_string("vector %s has a component beyond 64 bits", "vec_id")

    def scale_to_long(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            F.raise_error(error_msg)
        )

    all_finite = F.forall("embedding", lambda x: F.isnotnull(finite(x.cast("double"))))
    valid_df = embeddings.filter(F.isnotnull("vec_id") & all_finite)
    vectors = valid_df.select(
        F.col("vec_id").cast("long"), F.transform("embedding", scale_to_long)
    )
    return (
        vectors.toDF("vec_id", "vector")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


@dataclass(frozen=True)
class TilingConfig:
    """Tile sizes for the scan, which never affect results. Each task scans one query partition
    (``party``) against one page partition (``stripe``), ``block_rows`` queries at a time.

    Each partition is replicated once per partition of the other side, so the shuffle is smallest
    when both are the same size. The defaults give about 16 MB each at 64 dimensions.
    """

    party_rows: int = 32_768
    stripe_pages: int = 64
    block_rows: int = 512

    def grid(self, n_queries: int, n_pages: int, n_cores: int) -> tuple[int, int]:
        """Return query and page partition counts. Queries are split further only to use idle cores."""
        n_page_parts = math.ceil(n_pages / self.stripe_pages)
        min_query_parts = min(
            math.ceil(n_cores / n_page_parts), math.ceil(n_queries / self.block_rows)
        )
        return (
            max(1, min_query_parts, math.ceil(n_queries / self.party_rows)),
            n_page_parts,
        )


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index: paged integer ``vectors`` and one ``approximations`` row per page."""

    vectors: DataFrame
    approximations: DataFrame
    n_pages: int
    bits: int

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, page_rows: int = 4096
    ) -> ApproximationFile:
        """Index the output of ``to_fixed_point``. Each page bins each dimension into equal-frequency
        cells, so nothing is fitted on a sample and an outlier widens only its own cell.
        """
        if not 1 <= bits <= 8:
            raise ValueError("a cell's number has 1 to 8 bits")
        stored = working_table(vectors.select("vec_id", "vector"))
        n_pages = max(1, math.ceil(stored.count() / page_rows))
        paged = stored.withColumn("page", _hash_partition("vec_id", F.lit(n_pages)))
        pages = paged.groupBy("page").applyInArrow(
            lambda page: _quantize_page(page, bits), _PAGES_SCHEMA
        )
        return cls(paged, working_table(pages), n_pages, bits)

    def search(
        self, queries: DataFrame, k: int, tiling: TilingConfig = TilingConfig()
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` come from ``to_fixed_point``. A query never matches the row with its own id. Ties
        go to the smaller ``vec_id``. If there are fewer than ``k`` rows, all are returned. The
        shorter of two vectors is zero-padded. The result is empty if there are no queries or vectors.

        Scores are exact for vectors of any size. A score that overflows 64 bits raises an error
        naming the pair, but only if it belongs in the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_df = working_table(
            queries.selectExpr("vec_id AS query_id", "vector AS query")
        )
        bounds = working_table(self._scan(query_df, k, tiling))
        lower_bounds = bounds.select("query_id", F.explode("floors").alias("bar"))
        thresholds = _top_k(lower_bounds, k, F.desc("bar")).filter(F.col("rank") == k)
        upper_bounds = bounds.select(
            "query_id", F.inline(F.arrays_zip("pages", "ceilings"))
        )
        candidates = upper_bounds.join(thresholds, "query_id").filter("ceilings >= bar")
        candidates = working_table(
            candidates.selectExpr("query_id", "pages AS page", "bar")
        )
        scores = self._read(candidates, query_df, k, tiling.block_rows)
        top_k = _top_k(scores, k, F.desc("overflow"), F.desc("score"), F.asc("vec_id"))
        error_msg = F.format_string(
            "score of %d and %d is beyond 64 bits", "query_id", "vec_id"
        )
        score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
            F.raise_error(error_msg)
        )
        return top_k.select("query_id", "rank", "vec_id", score.alias("score"))

    def _scan(self, query_df: DataFrame, k: int, tiling: TilingConfig) -> DataFrame:
        bits = self.bits
        n_cores = query_df.sparkSession.sparkContext.defaultParallelism
        n_query_parts, n_page_parts = map(
            F.lit, tiling.grid(query_df.count(), self.n_pages, n_cores)
        )
        tiled_queries = query_df.withColumns(
            {
                "party": _hash_partition("query_id", n_query_parts),
                "stripe": _explode_partitions(n_page_parts),
            }
        )
        tiled_pages = self.approximations.withColumns(
            {
                "party": _explode_partitions(n_query_parts),
                "stripe": F.col("page") % n_page_parts,
            }
        )
        tiles = tiled_queries.groupBy("party", "stripe").cogroup(
            tiled_pages.groupBy("party", "stripe")
        )
        return tiles.applyInArrow(
            lambda queries, pages: _compute_bounds(
                queries, pages, bits, k, tiling.block_rows
            ),
            _BOUNDS_SCHEMA,
        )

    def _read(
        self, candidates: DataFrame, query_df: DataFrame, k: int, block_rows: int
    ) -> DataFrame:
        """Compute exact scores, loading only candidate pages, once per block of queries."""
        bits, n_blocks = self.bits, F.col("n_blocks")
        block_counts = candidates.groupBy("page").agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks")
        )
        page_queries = lookup_join(candidates, block_counts, ["page"]).join(
            query_df, "query_id"
        )
        page_queries = page_queries.withColumn(
            "block", _hash_partition("query_id", n_blocks)
        )
        page_data = self.vectors.unionByName(
            self.approximations, allowMissingColumns=True
        )
        pages = lookup_join(page_data, block_counts, ["page"]).withColumn(
            "block", _explode_partitions(n_blocks)
        )
        left, right = (
            df.drop("n_blocks").groupBy("page", "block") for df in (page_queries, pages)
        )
        tiles = left.cogroup(right)
        return tiles.applyInArrow(
            lambda block, page: _refine_candidates(block, page, bits, k), _SCORES_SCHEMA
        )


def _hash_partition(column: str, n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64(column), n_partitions)


def _explode_partitions(n_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n_partitions - 1))


def _top_k(df: DataFrame, k: int, *order_by: Column) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the longest vector)."""
    lists = whole(column)
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(initial=0), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _quantize_page(page: pa.Table, bits: int) -> pa.Table:
    page = page.sort_by("vec_id")
    columns = _to_matrix(page["vector"]).T
    lows = np.sort(columns, axis=1)[:, np.arange(1 << bits) * len(page) >> bits]
    highs = lows.copy()
    cells = np.empty(columns.shape, np.uint8)
    for dimension, values in enumerate(columns):
        cells[dimension] = np.searchsorted(lows[dimension], values, "right") - 1
        np.maximum.at(highs[dimension], cells[dimension], values)
    packed = np.packbits([cells >> bit & 1 for bit in range(bits)])
    arrays = {
        "ids": page["vec_id"].to_numpy(),
        "lows": lows,
        "highs": highs,
        "cells": packed,
    }
    blobs = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"page": page["page"][:1], **blobs})


class _CellBounds:
    """The bounding box of each vector in a page, ordered by vector id."""

    def __init__(self, page: dict, bits: int) -> None:
        self.ids = np.frombuffer(page["ids"], np.int64)
        lows, highs = (
            np.frombuffer(page[name], np.int64).reshape(-1, 1 << bits)
            for name in ("lows", "highs")
        )
        self.width = len(lows)
        shape = bits, self.width, len(self.ids)
        planes = np.unpackbits(
            np.frombuffer(page["cells"], np.uint8), count=math.prod(shape)
        )
        cells = sum(plane << bit for bit, plane in enumerate(planes.reshape(shape)))
        lows, highs = (
            np.take_along_axis(edges, cells, 1).astype(float) for edges in (lows, highs)
        )
        self._centres = (lows + highs) / 2
        # The second term covers rounding error in sums too large to be exact as doubles.
        self._radii = (highs - lows) / 2 + (
            abs(lows) + abs(highs)
        ) * self.width * 2.0**-50

    def bounds(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair. Self-matches get -inf."""
        midpoint = queries.astype(float) @ self._centres
        margin = np.fabs(queries) @ self._radii
        midpoint[query_ids[:, None] == self.ids] = -np.inf
        return np.ceil(midpoint - margin), np.floor(midpoint + margin)


def _compute_bounds(
    query_table: pa.Table, pages: pa.Table, bits: int, k: int, block_rows: int
) -> pa.Table:
    """Return each query's top ``k`` lower bounds, and the pages whose upper bound meets the kth."""
    query_ids = query_table["query_id"].to_numpy()
    top_lower = np.full((len(query_table), k), -np.inf)
    page_upper = np.empty((len(query_table), len(pages)))
    for page_idx, page in enumerate(pages.to_pylist()):
        cells = _CellBounds(page, bits)
        for start in range(0, len(query_table), block_rows):
            block = slice(start, start + block_rows)
            queries = _to_matrix(query_table["query"][block], cells.width)
            lower, upper = cells.bounds(query_ids[block], queries)
            top_lower[block] = np.partition(
                np.hstack([top_lower[block], lower]), -k, axis=1
            )[:, -k:]
            page_upper[block, page_idx] = upper.max(axis=1)
    query_indices, page_indices = np.nonzero(
        page_upper >= top_lower.min(axis=1, keepdims=True)
    )
    offsets = np.searchsorted(query_indices, np.arange(len(query_table) + 1))
    return pa.table(
        {
            "query_id": query_ids,
            "floors": to_lists(top_lower.ravel(), np.arange(len(query_table) + 1) * k),
            "pages": to_lists(pages["page"].to_numpy()[page_indices], offsets),
            "ceilings": to_lists(page_upper[query_indices, page_indices], offsets),
        }
    )


def _refine_candidates(block: pa.Table, page: pa.Table, bits: int, k: int) -> pa.Table:
    """Return each query's top ``k`` exact scores among vectors whose upper bound meets its threshold."""
    cells = _CellBounds(page.filter(page["cells"].is_valid()).to_pylist()[0], bits)
    vectors = _to_matrix(
        page.filter(page["vector"].is_valid()).sort_by("vec_id")["vector"]
    )
    query_ids = block["query_id"].to_numpy()
    queries = _to_matrix(block["query"], cells.width)
    _, upper_bounds = cells.bounds(query_ids, queries)
    query_rows = zip(
        query_ids, queries, upper_bounds, block["bar"].to_numpy(), strict=True
    )
    results = [np.empty((0, 4), np.int64)]
    max_abs = np.fabs(vectors).max(axis=0)
    for query_id, query, upper, threshold in query_rows:
        if np.fabs(query) @ max_abs >= 2.0**62:
            query = query.astype(object)
        candidates = np.flatnonzero((upper >= threshold) & np.isfinite(upper))
        candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
        top_k = candidates[:0]
        scores = np.empty(0, query.dtype)
        batch_size = k
        while len(candidates) and (
            len(top_k) < k or upper[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            top_k = np.append(top_k, batch)
            scores = np.append(scores, vectors[batch] @ query)
            order = np.lexsort((top_k, -scores))[:k]
            top_k, scores = top_k[order], scores[order]
        fits_int64 = (scores >= -(1 << 63)) & (scores < 1 << 63)
        pairs = np.full(len(top_k), query_id), cells.ids[top_k]
        results.append(
            np.array(
                [*pairs, np.sign(scores) * ~fits_int64, scores * fits_int64], np.int64
            ).T
        )
    return pa.table(
        list(np.concatenate(results).T), ["query_id", "vec_id", "overflow", "score"]
    )
