import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import lead_windows, queries, sql
from riskloom.llm.collocations import (
    top_collocations,
    count_phrases,
    score_collocations,
)
from tests.compare import assert_matches_sql
from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpus import edge_case_rows

SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(r"[^\x20\x09]+", segment.decode())
            lang_counts = counts["und" if lang is None else lang]
            lang_counts[()] += len(words)
            for n in range(1, max_words + 1):
                lang_counts.update(
                    tuple(words[i : i + n]) for i in range(len(words) - n + 1)
                )
    return counts


def brute_force(rows, max_words, min_count, k):
    for lang, freq in sorted(reference_ngram_counts(rows, max_words).items()):
        candidates = {
            words: n for words, n in freq.items() if len(words) > 1 and n >= min_count
        }
        subsumed = {
            words[start:end]
            for words, n in candidates.items()
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
            if end - start < len(words) and 2 * n >= freq[words[start:end]]
        }
        scored = []
        for words in candidates.keys() - subsumed:
            split_counts = [
                (freq[words[:i]], freq[words[i:]]) for i in range(1, len(words))
            ]
            scores = [
                10**6 * freq[words] ** 2 // (left * right)
                for left, right in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (" ".join(words), freq[words], *weakest_split, freq[()], min(scores))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:k], 1))


def corpus():
    rng = random.Random(24)
    words = [
        "of the",
        "New York City",
        "É",
        "é",
        "Ａ",
        "\U0001d400",
        "a\x00",
        "x" * 70,
        *"abcdefg",
    ]
    words += [f"rare{n}" for n in range(300)]
    weights = [30] * 15 + [1] * 300

    def generate_text():
        separators = [*" " * 14, "\t", "  ", *".,;:!?\n\x0b\x0c\r"]
        return "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=40)
        )

    rows = [
        (rng.choice(["en", "en", "d e", None, "und", ""]), generate_text())
        for _ in range(400)
    ]
    return [
        *rows,
        *(("odd", text) for _, text in edge_case_rows()),
        ("en", "ha " * 9),
        ("few", "a b"),
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "bucket_bytes"),
    [(3, 4, 4 << 20), (3, 3, 8192), (6, 3, 50_000)],
)
def test_matches_brute_force(spark, monkeypatch, max_words, min_count, bucket_bytes):
    monkeypatch.setattr(lead_windows, "_MERGE_BYTES", 1000)
    conflicting_cols = {
        name: F.lit(name) for name in ("w1", "count", "phrase", "bucket")
    }
    docs = (
        create_df(spark, SCHEMA, corpus()).repartition(5).withColumns(conflicting_cols)
    )
    counts = count_phrases(docs, max_words, min_count, bucket_bytes)
    assert collect_sorted_rows(counts) == sorted(
        (lang, " ".join(words), len(words), count)
        for lang, lang_counts in reference_ngram_counts(corpus(), max_words).items()
        for words, count in lang_counts.items()
        if count >= min_count or not words
    )
    actual = top_collocations(score_collocations(counts), 150)
    assert collect_sorted_rows(actual) == list(
        brute_force(corpus(), max_words, min_count, 150)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 3 * 10**14
    counts = [("", 0, 9 * n), ("a", 1, n), ("b", 1, n + 1), ("c", 1, 4 * n)]
    counts += [("a b", 2, n), ("a c", 2, n)]
    scored = score_collocations(
        create_df(spark, COUNTS_SCHEMA, [("en", *row) for row in counts])
    )
    assert collect_sorted_rows(scored, "phrase", "score") == [
        ("a b", 999_999),
        ("a c", 250_000),
    ]


def test_hot_prefix_does_not_skew_buckets(spark):
    rows = [
        ("en", " ".join(f"of the w{doc}x{n}" for n in range(50))) for doc in range(400)
    ]
    hot_prefixes = lead_windows._find_hot_prefixes(
        create_df(spark, SCHEMA, rows), 3, 8192
    )
    batch = pa.record_batch(list(zip(*rows, strict=True)), ["lang", "text"])
    bucket_payloads = lead_windows.WindowCounts.of_texts(batch, 3).parcels(
        hot_prefixes, 32
    )
    sizes = [len(counts) for counts in bucket_payloads["counts"].to_pylist()]
    assert max(sizes) < 1.2 * np.mean(sizes)


@pytest.mark.parametrize("rows", [[], [("en", None), (None, " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    counts = count_phrases(create_df(spark, SCHEMA, rows))
    assert (
        counts.isEmpty() and top_collocations(score_collocations(counts), 5).isEmpty()
    )


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.collocations(spark, data_dir), sql.COLLOCATIONS, data_dir
    )
