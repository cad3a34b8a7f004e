"""Group near-duplicate books (sets of stocks) into families by exact Jaccard similarity.

Four optimisations reduce the number of comparisons without changing the result:

* Deduplication: identical books are represented by one canonical unit.
* Prefix filtering (Xiao et al., 2008): similar books must share two of their rarest stocks, which
  form a blocking key. Every stock becomes common as units are added, but rare pairs stay selective.
* MinHash: large blocks mostly hold near duplicates, which MinHash links with a few comparisons per
  book. Books that are already connected are not compared again.
* Hot block splitting: with enough units, unrelated books also share a pair. Their keys are extended
  to three stocks, then four, so that blocks grow in number instead of in size.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.components import with_component, connected_components
from riskloom.operators.joins import lookup_join, tiled_join
from riskloom.operators.ranking import max_group_size, with_rank
from riskloom.scratch import materialize

CROWD = 64
# Books larger than this would generate too many stock pairs, so they use single-stock keys.
_BROAD = 96
# Maximum stocks per blocking key, and the cost of one extra block entry in candidate pairs.
_MAX_DEPTH = 6
_PAIRS_PER_VISIT = 4
_BANDS = 6
_HASHES_PER_BAND = 3


def families(books: DataFrame, similarity: Fraction, crowd: int = CROWD) -> DataFrame:
    """Map each ``unit_id`` to a ``family_id``, the smallest unit ID in its connected component.

    ``books`` has one row per ``unit_id`` and ``stk_code``. Two units are linked if the Jaccard
    similarity of their books is at least ``similarity``. If any block holds more than ``crowd``
    books, a MinHash pass links near duplicates first.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    books = materialize(books.select("unit_id", "stk_code"))
    units = materialize(_with_canonical_units(books))
    canonical_units = units.filter("unit_id = original").select("unit_id", "size")
    books = materialize(lookup_join(books, canonical_units, ["unit_id"]))
    stocks = _rank_by_rarity(books)
    all_entries = materialize(_build_blocking_keys(stocks, similarity))
    shared_keys = all_entries.groupBy("meeting").count().filter("count > 1")
    entries = materialize(
        lookup_join(all_entries, shared_keys, ["meeting"], "left_semi")
    )
    if max_group_size(entries, ["meeting"]) <= crowd:
        pairs = _find_candidate_pairs(entries, entries, ["meeting"], similarity)
        edges = _verify_pairs(pairs, books, similarity)
    else:
        components = connected_components(
            _verify_pairs(_find_minhash_pairs(books), books, similarity)
        )
        entries = materialize(with_component(entries, "unit_id", components, "family"))
        pairs = _find_cross_family_pairs(
            _split_hot_blocks(entries, stocks, similarity), similarity
        )
        edges = _verify_pairs(pairs, books, similarity).union(components)
    result = with_component(units, "original", connected_components(edges), "family_id")
    return result.select("unit_id", "family_id")


def _with_canonical_units(books: DataFrame) -> DataFrame:
    """Return each unit's ``size`` and ``original``, the lowest ID with its 128-bit fingerprint."""
    fingerprint = ["size", "left_hash", "right_hash"]
    units = books.groupBy("unit_id").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.xxhash64(F.lit(name), "stk_code")).alias(name)
            for name in fingerprint[1:]
        ),
    )
    canonical_units = units.groupBy(*fingerprint).agg(
        F.min("unit_id").alias("original")
    )
    return lookup_join(units, canonical_units, fingerprint).select(
        "unit_id", "size", "original"
    )


def _meets_threshold(n_shared: Column, sizes: Column, similarity: Fraction) -> Column:
    """Check the Jaccard threshold, given the shared stock count and the sum of both book sizes."""
    return (
        n_shared * similarity.denominator >= (sizes - n_shared) * similarity.numerator
    )


def _can_meet_threshold(n_shared: Column, similarity: Fraction) -> Column:
    """Check whether the row's book could meet the threshold with ``n_shared`` shared stocks."""
    return _meets_threshold(n_shared, F.col("size") + n_shared, similarity)


def _rank_by_rarity(books: DataFrame) -> DataFrame:
    """Rank each book's stocks, rarest first. ``remaining`` counts a stock and those after it."""
    tie_break = F.pmod(F.xxhash64("stk_code"), F.lit(2**30)) / 2**30
    popularity = books.groupBy("stk_code").agg(
        (F.count("*") + tie_break).alias("popularity")
    )
    ranked = with_rank(
        lookup_join(books, popularity, ["stk_code"]),
        ["unit_id"],
        F.col("popularity"),
        "place",
        group_rows=books.agg(F.max("size")).first()[0] or 0,
        ties="lowest",
    )
    return ranked.selectExpr(
        "stk_code", "unit_id", "size", "size - place + 1 AS remaining"
    )


def _build_blocking_keys(stocks: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one block entry per book and hashed blocking key (``meeting``).

    Keys are normally stock pairs. Single-stock keys cover very large books and those small enough
    to match on one shared stock. A book that could match either kind gets both types of key.
    ``remaining`` is an upper bound on the shared stock count, ``depth`` is the number of stocks in
    the key, and ``last_code`` is the most common of them.
    """
    size = F.col("size")
    remaining = F.col("remaining")
    prefix = stocks.filter(_can_meet_threshold(remaining + 1, similarity))
    needs_single_key = (size > _BROAD) | _can_meet_threshold(F.lit(1), similarity)
    singles = prefix.filter(
        needs_single_key & _can_meet_threshold(remaining, similarity)
    )
    pair_prefix = prefix.filter(
        size * similarity.numerator <= _BROAD * similarity.denominator
    )
    sorted_stocks = F.sort_array(
        F.collect_list(F.struct("remaining", "stk_code"))
    ).alias("stocks")
    pairs = (
        pair_prefix.groupBy("unit_id", "size")
        .agg(sorted_stocks)
        .select("*", F.posexplode("stocks").alias("at", "second"))
        .withColumn(
            "first", F.expr("explode(slice(stocks.stk_code, at + 2, size(stocks)))")
        )
    )
    book_cols = "unit_id", "size"
    single_exprs = (
        "xxhash64(stk_code) AS meeting",
        "remaining",
        "1 AS depth",
        "stk_code AS last_code",
    )
    pair_exprs = (
        "xxhash64(first, second.stk_code)",
        "second.remaining + 1",
        "2",
        "second.stk_code",
    )
    return singles.selectExpr(*book_cols, *single_exprs).union(
        pairs.selectExpr(*book_cols, *pair_exprs)
    )


def _split_hot_blocks(
    entries: DataFrame, stocks: DataFrame, similarity: Fraction
) -> DataFrame:
    """Extend the keys of hot blocks one stock at a time, while that reduces candidate pairs.

    Books small enough to match on the current key's stocks alone also stay in their current block.
    """
    finalized = []
    for _ in range(_MAX_DEPTH - 2):
        should_split = F.col("n_pairs") > _PAIRS_PER_VISIT * F.col("n_onward")
        hot_blocks = materialize(
            _estimate_block_costs(entries, similarity).filter(should_split)
        )
        if hot_blocks.isEmpty():
            break
        hot_entries = lookup_join(entries, hot_blocks, ["meeting"], "left_semi")
        extended = materialize(_extend_blocking_keys(hot_entries, stocks, similarity))
        if _total_pairs(_estimate_block_costs(extended, similarity)) >= _total_pairs(
            hot_blocks
        ):
            break
        finalized.append(lookup_join(entries, hot_blocks, ["meeting"], "left_anti"))
        finalized.append(
            hot_entries.filter(_can_meet_threshold(F.col("depth"), similarity))
        )
        entries = extended
    return (
        materialize(reduce(DataFrame.unionByName, finalized, entries))
        if finalized
        else entries
    )


def _estimate_block_costs(entries: DataFrame, similarity: Fraction) -> DataFrame:
    """Estimate each block's candidate pair count and the number of entries a split would create."""
    n_extensions = F.floor(F.col("remaining") - F.col("size") * float(similarity)) + 1
    family_counts = entries.groupBy("meeting", "family").agg(
        F.count("*").cast("double").alias("n"), F.sum(n_extensions).alias("n_onward")
    )
    return family_counts.groupBy("meeting").agg(
        F.expr("sum(n) * (sum(n) - max(n)) AS n_pairs"),
        F.sum("n_onward").alias("n_onward"),
    )


def _total_pairs(block_costs: DataFrame) -> float:
    return block_costs.agg(F.sum("n_pairs")).first()[0] or 0


def _extend_blocking_keys(
    entries: DataFrame, stocks: DataFrame, similarity: Fraction
) -> DataFrame:
    """Extend each entry's key once for every more common stock that its book could share next."""
    prefix = stocks.filter(
        _can_meet_threshold(F.col("remaining") + _MAX_DEPTH - 1, similarity)
    )
    next_stocks = prefix.selectExpr("unit_id", "remaining AS rest", "stk_code")
    is_more_common = F.expr(
        "rest + depth <= remaining OR (rest + depth = remaining + 1 AND stk_code < last_code)"
    )
    extended = lookup_join(
        entries, next_stocks, ["unit_id"], condition=is_more_common
    ).withColumns(
        {
            "meeting": F.xxhash64("meeting", "stk_code"),
            "remaining": F.col("rest") + F.col("depth"),
            "depth": F.col("depth") + 1,
            "last_code": F.col("stk_code"),
        }
    )
    return extended.filter(_can_meet_threshold(F.col("remaining"), similarity)).select(
        *entries.columns
    )


def _find_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, keys: list[str], similarity: Fraction
) -> DataFrame:
    """Return unit pairs that share a block and have enough remaining stocks to match."""
    columns = *keys, "unit_id", "size", "remaining"
    smaller, larger = smaller.select(*columns), larger.select(*columns)
    smaller = smaller.filter(
        _meets_threshold(F.col("remaining"), 2 * F.col("size"), similarity)
    )
    larger = larger.withColumnsRenamed(
        {c: f"other_{c}" for c in larger.columns if c not in keys}
    )
    sizes = F.col("size") + F.col("other_size")
    return (
        tiled_join(smaller, larger, keys)
        .filter("size < other_size OR (size = other_size AND unit_id < other_unit_id)")
        .filter(
            _meets_threshold(F.least("remaining", "other_remaining"), sizes, similarity)
        )
        .select("unit_id", "other_unit_id")
        .distinct()
    )


def _find_cross_family_pairs(entries: DataFrame, similarity: Fraction) -> DataFrame:
    """Return candidate pairs, excluding those within each block's largest known ``family``."""
    family_counts = entries.groupBy("meeting", "family").count()
    largest_family = F.max(F.struct("count", "family")).family
    largest_per_block = family_counts.groupBy("meeting").agg(
        largest_family.alias("largest")
    )
    entries = lookup_join(entries, materialize(largest_per_block), ["meeting"])
    in_largest = F.col("family") == F.col("largest")
    # Members of the largest family join only with non-members; non-members join with both.
    join_flags = F.when(in_largest, F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    return _find_candidate_pairs(
        entries.withColumn("inside", in_largest),
        entries.withColumn("inside", F.explode(join_flags)),
        ["meeting", "inside"],
        similarity,
    )


def _find_minhash_pairs(books: DataFrame) -> DataFrame:
    """Pair each unit with the smallest unit ID in each of its MinHash buckets."""
    min_hashes = [
        F.min(F.xxhash64(F.lit(n), "stk_code"))
        for n in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = [F.xxhash64(*min_hashes[band::_BANDS]) for band in range(_BANDS)]
    signatures = books.groupBy("unit_id").agg(F.array(*bands).alias("buckets"))
    buckets = materialize(
        signatures.select("unit_id", F.explode("buckets").alias("bucket"))
    )
    representatives = buckets.groupBy("bucket").agg(
        F.min("unit_id").alias("other_unit_id")
    )
    pairs = lookup_join(buckets, representatives, ["bucket"]).filter(
        "unit_id <> other_unit_id"
    )
    return pairs.select("unit_id", "other_unit_id").distinct()


def _verify_pairs(
    pairs: DataFrame, books: DataFrame, similarity: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""
    other_books = books.withColumnsRenamed(
        {"unit_id": "other_unit_id", "size": "other_size"}
    )
    pair_stocks = lookup_join(books, pairs, ["unit_id"])
    shared_stocks = lookup_join(pair_stocks, other_books, ["other_unit_id", "stk_code"])
    counts = shared_stocks.groupBy(
        "unit_id", "other_unit_id", "size", "other_size"
    ).count()
    is_match = _meets_threshold(
        F.col("count"), F.col("size") + F.col("other_size"), similarity
    )
    return counts.filter(is_match).select("unit_id", "other_unit_id")
