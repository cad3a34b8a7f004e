"""Collocation extraction by marginalising the highest-order n-gram counts.

Only the longest n-grams are counted, padded at the end of each text segment. A single ROLLUP then
derives the counts of all shorter phrases and each language's word total, avoiding a pass per length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import materialize_with_cleanup, working_table
from riskloom.llm.lead_windows import PADDING, count_windows
from riskloom.operators.joins import lookup_join
from riskloom.operators.running import with_running_totals

UNKNOWN_LANG = "und"
SCORE_SCALE = 1_000_000

# Number of salt buckets per language for the partial top-k that precedes the final ranking.
_LANES = 256


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    Texts are lower-cased (ASCII only) and split into segments at line breaks and at ``.,;:!?``. A
    ``phrase`` is ``n_words`` consecutive words of a segment, joined by spaces; its ``count`` includes
    overlapping occurrences. The empty phrase holds the total word count of its language.

    A null ``lang`` becomes "und". Null and empty texts contribute nothing, long texts are not
    truncated, and duplicate rows are counted each time. Other columns are ignored, and empty input
    returns no rows. A task needs about 40 times ``bucket_bytes`` of memory; the setting does not
    affect results.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "phrases need up to two or more words, and must occur at least once"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG))
    texts = docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))

    def compute_marginal_counts() -> DataFrame:
        window_counts = count_windows(texts, max_words, min_count, bucket_bytes)
        word_cols = [
            name for name in window_counts.columns if name not in ("lang", "count")
        ]
        prefix_counts = window_counts.rollup("lang", *word_cols).agg(
            F.sum("count").alias("count")
        )
        words = F.array_compact(F.array(*word_cols))
        is_frequent_or_total = (F.col("count") >= min_count) | (F.size(words) == 0)
        return prefix_counts.filter(
            F.isnotnull("lang")
            & ~F.array_contains(words, PADDING)
            & is_frequent_or_total
        ).select(
            "lang",
            F.concat_ws(" ", *word_cols).alias("phrase"),
            F.size(words).alias("n_words"),
            "count",
        )

    return materialize_with_cleanup(docs.sparkSession, compute_marginal_counts)


def score_collocations(phrase_counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score each multi-word phrase from ``count_phrases`` by its lowest-scoring split.

    A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, has the exact
    ``score`` floor(1,000,000 * a * a / (l * r)). Ties go to the leftmost split, and ``n`` is the
    language's total word count. A phrase is excluded if a single longer phrase containing it accounts
    for at least ``nested_percent`` percent of its occurrences.
    """
    candidates = phrase_counts.filter("n_words > 1").withColumn(
        "words", F.split("phrase", " ")
    )

    def extract_subphrase(start: Column, n_words: Column) -> Column:
        return F.array_join(F.slice("words", start, n_words), " ")

    def with_count(df: DataFrame, phrase_col: str, count_col: str) -> DataFrame:
        count_lookup = phrase_counts.selectExpr(
            "lang", f"phrase AS {phrase_col}", f"count AS {count_col}"
        )
        return lookup_join(df, count_lookup, ["lang", phrase_col]).drop(phrase_col)

    subphrases = (
        candidates.filter("n_words > 2")
        .withColumn("size", F.expr("explode(sequence(2, n_words - 1))"))
        .withColumn("start", F.expr("explode(sequence(1, n_words - size + 1))"))
        .groupBy(
            "lang", extract_subphrase(F.col("start"), F.col("size")).alias("phrase")
        )
        .agg(F.max("count").alias("longer"))
    )
    is_nested = 100 * F.col("longer") >= nested_percent * F.col("count")
    standalone_phrases = lookup_join(
        candidates, subphrases, ["lang", "phrase"], "left_anti", is_nested
    )

    split_pos = F.col("cut")
    splits = standalone_phrases.withColumn(
        "cut", F.expr("explode(sequence(1, n_words - 1))")
    ).select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        "cut",
        extract_subphrase(F.lit(1), split_pos).alias("head"),
        extract_subphrase(split_pos + 1, F.col("n_words")).alias("tail"),
    )
    joint_count, left_count, right_count = (
        f"CAST({name} AS DECIMAL(19))" for name in "alr"
    )
    score = F.expr(
        f"{SCORE_SCALE} * {joint_count} * {joint_count} DIV ({left_count} * {right_count})"
    )
    scored_splits = with_count(with_count(splits, "head", "l"), "tail", "r").withColumn(
        "score", score
    )
    min_score_split = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    scored_phrases = scored_splits.groupBy("lang", "phrase", "a").agg(min_score_split)
    word_totals = phrase_counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    return lookup_join(scored_phrases, word_totals, ["lang"]).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(scored_phrases: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language with their ``rank`` by score, count, then phrase."""
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.xxhash64("phrase") % _LANES
    partial_rank = F.row_number().over(
        Window.partitionBy("lang", F.abs(salt)).orderBy(*order_by)
    )
    candidates = working_table(
        scored_phrases.withColumn("rank", partial_rank)
        .filter(F.col("rank") <= k)
        .drop("rank")
    )
    ranked = with_running_totals(candidates, ["lang"], order_by, {"rank": F.lit(1)})
    return ranked.filter(F.col("rank") <= k).select(
        "lang", "rank", *scored_phrases.drop("lang").columns
    )
