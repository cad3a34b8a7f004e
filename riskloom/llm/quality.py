"""Quality filtering: base rules on length and repetition, then a calibrated n-gram classifier.

The classifier is a logistic regression on the frequencies of hashed word and character n-grams.
The score is linear, so inference only looks up and averages weights, with no feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    HashGroups,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_lists,
    to_structs,
)
from riskloom.llm.batches import apply_in_slices, slice_batches
from riskloom.llm.documents import with_struct_fields, working_table
from riskloom.llm.training import Calibration, sample_labelled_docs
from riskloom.llm.words import WordBatch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

_SYMBOL_CHARS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_WORD_NGRAM_ORDERS = (1, 2)
_CHAR_NGRAM_ORDERS = (2, 3)
_FEATURE_HASH_BITS = 15
_N_FEATURES = (len(_WORD_NGRAM_ORDERS) + len(_CHAR_NGRAM_ORDERS)) << _FEATURE_HASH_BITS
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Hashed n-gram weights and the calibration that maps a score to a quality probability."""

    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 6_000,
        regularization: float = 0.1,
    ) -> QualityModel:
        """Fit on the ``quality`` label, using up to ``max_training_rows`` from ``sample_labelled_docs``.

        Texts that fail the base rules are excluded, since they are rejected regardless of score.
        Of the rest, 80% are used to fit the weights in MLlib and 20% for calibration. If the
        training set lacks either class, the model assigns every text a probability of 0.5.
        """
        sample = sample_labelled_docs(docs, labels, "quality", max_training_rows)
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
        examples = _build_training_examples(sample.where(~is_holdout))
        if examples.select("label").distinct().count() < 2:
            return cls(np.zeros(_N_FEATURES, np.float32), Calibration())
        lr_model = LogisticRegression(regParam=regularization, maxIter=15).fit(examples)
        weights = lr_model.coefficients.toArray().astype(np.float32)

        def score(texts: pa.Array) -> pa.Array:
            words = WordBatch(texts)
            failed = _fails_base_rules(words, _count_repeated_words(words))
            return pa.array(_scores(weights, texts, words), mask=failed)

        scored = sample.where(is_holdout).withColumn(
            "score", apply_in_slices(score, "double", "text")
        )
        return cls(weights, Calibration(1.0, lr_model.intercept).refit(scored))


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add quality metrics, a ``probability`` and a ``kept`` flag, computed on each full text.

    Words are split on ASCII whitespace. ``n_words`` counts them and ``word_chars`` counts their
    code points. ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` the words in repeated 3-word windows.
    ``base_failed`` is true if a text has fewer than 50 words or more than half of them repeat. A
    text is kept if it passes these rules and its probability is at least ``min_probability``.

    A null text is treated as empty and therefore fails. Rows, including duplicates, are scored
    independently, without a shuffle.
    """
    return with_struct_fields(docs, _judged(model, min_probability))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.where(_judged(model, min_probability)["kept"])


def _judged(model: QualityModel, min_probability: float) -> Column:
    weights = model.weights
    calibration = model.calibration

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        n_whitespace = np.diff(words.texts.offsets) - row_sums(
            words.ends - words.starts, words.offsets
        )
        n_repeat_words = _count_repeated_words(words)
        failed = _fails_base_rules(words, n_repeat_words)
        probability = calibration(_scores(weights, texts, words))
        return to_structs(
            n_words=words.counts,
            word_chars=pc.utf8_length(texts).fill_null(0).to_numpy() - n_whitespace,
            n_symbols=np.array(
                [len(text) - len(text.translate(None, _SYMBOL_CHARS)) for text in raw]
            ),
            n_dup_lines=np.array([_count_duplicate_lines(text) for text in raw]),
            n_repeat_words=n_repeat_words,
            base_failed=failed,
            kept=~failed & (probability >= min_probability),
            probability=probability,
        )

    return apply_in_slices(
        compute_metrics, _QUALITY_SCHEMA, F.col("text").cast("string")
    )


def _scores(weights: np.ndarray, texts: pa.Array, words: WordBatch) -> np.ndarray:
    total = np.zeros(len(texts))
    weight_tables = weights.reshape(-1, 1 << _FEATURE_HASH_BITS)
    for table, (buckets, offsets) in zip(
        weight_tables, _hash_ngrams(texts, words), strict=True
    ):
        total += row_sums(table.take(buckets), offsets, float) / np.maximum(
            np.diff(offsets), 1
        )
    return total


def _fails_base_rules(words: WordBatch, n_repeat_words: np.ndarray) -> np.ndarray:
    return (words.counts < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= _REPEAT_WINDOW)
    windows = HashGroups(
        (words.window_hashes(_REPEAT_WINDOW) + words.owner.view(np.uint64))[starts]
    )
    repeated = starts[windows.spread(windows.sizes > 1)]
    covered = np.zeros(len(words), bool)
    covered[repeated[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(covered, words.offsets)


def _hash_ngrams(
    texts: pa.Array, words: WordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash bucket at each word or character, and the text offsets.

    Word n-grams are truncated at the end of a text. Character n-grams that would cross a text
    boundary map to bucket 0, so adjacent texts in a batch do not affect each other.
    """
    for order in _WORD_NGRAM_ORDERS:
        yield (words.window_hashes(order) >> (64 - _FEATURE_HASH_BITS)).view(
            np.int64
        ), words.offsets

    code_points = np.frombuffer(
        str(words.texts.bytes, "utf-8").encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(lengths)
    hashes = np.zeros_like(code_points)
    for order in range(1, max(_CHAR_NGRAM_ORDERS) + 1):
        shifted = code_points[order - 1 :]
        hashes[: len(shifted)] ^= shifted
        hashes *= 0x9E3779B1
        if order in _CHAR_NGRAM_ORDERS:
            buckets = hashes >> (32 - _FEATURE_HASH_BITS)
            n_crossing = np.minimum(lengths, order - 1)
            buckets[concat_ranges(offsets[1:] - n_crossing, n_crossing)] = 0
            yield buckets, offsets


def _build_training_examples(sample: DataFrame) -> DataFrame:
    """Return the ``label`` and sparse ``features`` of each text that passes the base rules."""
    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"])
            flat_indices, frequencies = [], []
            for table_index, (buckets, offsets) in enumerate(
                _hash_ngrams(batch["text"], words)
            ):
                indices = (
                    offsets_to_row_indices(offsets) * _N_FEATURES
                    + (table_index << _FEATURE_HASH_BITS)
                    + buckets
                )
                distinct, counts = np.unique(indices, return_counts=True)
                flat_indices.append(distinct)
                frequencies.append(counts / np.diff(offsets)[distinct // _N_FEATURES])
            flat_indices = np.concatenate(flat_indices)
            frequencies = np.concatenate(frequencies)
            order = np.argsort(flat_indices, kind="stable")
            offsets = np.searchsorted(
                flat_indices[order], np.arange(len(batch) + 1) * _N_FEATURES
            )
            vectors = to_structs(
                type=np.zeros(len(batch), np.int8),
                size=np.full(len(batch), _N_FEATURES, np.int32),
                indices=to_lists(
                    (flat_indices[order] % _N_FEATURES).astype(np.int32), offsets
                ),
                values=to_lists(frequencies[order], offsets),
            )
            examples = pa.record_batch(
                [batch["label"], vectors], arrow_schema.names
            ).cast(arrow_schema)
            yield examples.filter(
                ~_fails_base_rules(words, _count_repeated_words(words))
            )

    return working_table(sample.mapInArrow(vectorize, schema))
