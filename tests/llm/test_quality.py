import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.quality import QualityModel, score_quality
from riskloom.llm.queries import read_table
from riskloom.llm.training import Calibration, sample_labelled_docs
from riskloom.llm.words import WordBatch
from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    split_into_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    labels = read_table(spark, data_dir, "labels").filter("doc_id % 3 > 0")
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def reference_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark, model):
    rng = random.Random(8)
    fragments = ["a", "é", "#|", "<b>", " ", " ", "\n", "\n", "\r\n", "\t", "x" * 60]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(400)]
    passage = random_text(rng, 15)
    texts += [
        f"{passage} {random_text(rng, gap_words)} {passage}" for gap_words in (29, 30)
    ]
    rows = [
        *enumerate([*texts, random_text(rng, 49), random_text(rng, 50)]),
        *edge_case_rows(),
    ]
    scored_rows = score_quality(
        documents(spark, rows, "kept", "label"), model
    ).collect()
    actual = [
        (row.doc_id, *(row[name] for name in METRIC_COLUMNS)) for row in scored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5)
        for row in scored_rows
    )
    assert len({(row.text, row.probability) for row in scored_rows}) == len(
        {text for _, text in rows}
    )


def test_probabilities_match_per_ngram_reference(spark):
    def hash_word_ngram(words, order):
        return int(WordBatch(pa.array([" ".join(words)])).window_hashes(order)[0]) >> 49

    def hash_char_ngram(chars, order):
        hash_value = 0
        for char in chars:
            hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
        return hash_value >> 17 if len(chars) == order else 0

    def reference_probability(text):
        feature_specs = [(split_into_words(text), hash_word_ngram, n) for n in (1, 2)]
        feature_specs += [(text or "", hash_char_ngram, n) for n in (2, 3)]
        score = sum(
            bucket_weights[hash_fn(tokens[i : i + order], order)] / len(tokens)
            for bucket_weights, (tokens, hash_fn, order) in zip(
                weights, feature_specs, strict=True
            )
            for i in range(len(tokens))
        )
        return 1 / (1 + np.exp(0.5 - 2 * score))

    rng = random.Random(32)
    weights = np.random.default_rng(32).normal(size=(4, 1 << 15))
    texts = [
        None,
        "",
        "é",
        " \n",
        *(random_text(rng, rng.randint(1, 60)) for _ in range(40)),
    ]
    model = QualityModel(weights.ravel(), Calibration(2.0, -0.5))
    scored_df = score_quality(documents(spark, enumerate(texts)), model)
    actual = [
        probability
        for _, probability in collect_sorted_rows(scored_df, "doc_id", "probability")
    ]
    assert actual == pytest.approx([reference_probability(text) for text in texts])


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir, model):
    labels = read_table(spark, data_dir, "labels").filter("doc_id % 3 = 0")
    scored_df = score_quality(
        read_table(spark, data_dir, "documents").join(labels, "doc_id"), model
    )
    rows = collect_sorted_rows(scored_df, "base_failed", "quality", "probability")
    y_true, y_prob = np.array([row[1:] for row in rows if not row[0]]).T
    assert (y_prob[y_true == 1] >= 0.5).mean() >= 0.98
    assert (y_prob[y_true == 0] < 0.5).mean() >= 0.75
    assert np.mean((y_prob - y_true) ** 2) < 0.03


def test_falls_back_to_heuristic_rules_with_one_training_class(spark):
    docs = documents(spark, [(1, random_text(random.Random(9), 80)), (2, "short")])
    model = QualityModel.fit(
        docs, create_df(spark, "doc_id long, quality int", [(1, 1), (2, 0)])
    )
    actual = collect_sorted_rows(
        score_quality(docs, model), "doc_id", "probability", "kept"
    )
    assert actual == [(1, 0.5, True), (2, 0.5, False)]


def test_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, None), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, None),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    labels = create_df(spark, "doc_id long, quality int", label_rows)
    assert collect_sorted_rows(sample_labelled_docs(docs, labels, "quality", 9)) == [
        ("", 0),
        ("a", 1),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 1).count() == 1


def test_calibration_recovers_known_parameters(spark):
    rng = np.random.default_rng(10)
    scores = rng.normal(size=20_000)
    labels = rng.random(20_000) < Calibration(2.0, -1.0)(scores)
    rows = zip(scores.tolist(), labels.astype(float).tolist(), strict=True)
    fitted = Calibration().refit(create_df(spark, "score double, label double", rows))
    assert (fitted.slope, fitted.intercept) == pytest.approx((2.0, -1.0), abs=0.1)
