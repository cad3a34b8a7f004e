"""Score toxicity by summing a text's abusive-clause weights under a weighted finite-state grammar.

The grammar's structure is fixed. The weighted insult lexicon (in any language), the context weights
and the calibration that maps a text's total weight to a probability are all learned from labelled
documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.abuse_grammar import (
    HARM,
    HEAD,
    INSULT,
    NEGATED_BY_NO,
    NEGATION,
    NO,
    SAYING,
    SYMBOLS,
    WORD,
    ContextWeights,
    abuse_grammar,
    muting,
)
from riskloom.llm.arrays import to_structs
from riskloom.llm.batches import apply_in_slices, get_worker_cached
from riskloom.llm.documents import with_struct_fields, working_table
from riskloom.llm.training import Calibration, sample_labelled_docs
from riskloom.llm.transducers import Transducer
from riskloom.scratch import scratch_scope

_TOKEN = re.compile(r"""[^\W\d_]+(?:'t\b)?|[",]""")
_CLAUSE = re.compile(r"[^.!?;]+")
_QUOTATION = re.compile(r'["“„«](?<!\w.)([^"“”„«»]*)["“”»]')
_MUTING_WORDS = {
    NO,
    *(word for word, symbol in SYMBOLS.items() if symbol in (NEGATION, SAYING)),
}
_SHORTEST_STEM, _LONGEST_ENDING = 3, 3
# Learned entries below this weight merely co-occur with real insults.
_MIN_WEIGHT = 0.02
# Search grid for context weights, and the log-loss reduction required to change a default weight.
_CONTEXT_GRID = list(product([1.0, 2.0, 4.0], *[[0.01, 0.1, 0.3, 1.0]] * 2))
_CONTEXT_CHANGE_PENALTY = 4.0
_SCORE_SCHEMA = "evidence double, score double, worst_clause string"


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. ``insults`` maps lower-case words and stems (ending in "-") to weights.

    A word's weight is the sum of its own entry and those of its stems, which drop its last one to
    three letters. A threat has weight 1, as do the combined insults of a typical toxic document.
    """

    insults: Mapping[str, float]
    calibration: Calibration = Calibration(8.0, -4.0)
    context: ContextWeights = ContextWeights()

    @classmethod
    @scratch_scope()
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
    ) -> ToxicityModel:
        """Fit to ``toxic`` labels on up to ``max_training_rows`` from ``sample_labelled_docs``.

        Candidates are words and stems found mostly in toxic texts, excluding negation and reported
        speech. Each toxic text not explained by a threat splits one unit of attribution among its
        candidates, and an entry's weight is its attribution per text. Context weights keep their
        defaults unless the labels clearly support a change. Calibration uses a 20% holdout, scored
        with the lexicon learned from the rest. If either class is missing, only threats count.
        """
        sample = sample_labelled_docs(docs, labels, "toxic", max_training_rows)
        sample = sample.withColumn(
            "held_back", F.pmod(F.xxhash64("text"), F.lit(5)) == 0
        )
        counts = _count_entries(sample)
        train_df = sample.filter("NOT held_back")
        model = cls(_fit_insult_weights(train_df, counts.filter("NOT held_back")))
        model = replace(model, context=_fit_context_weights(train_df, model))
        holdout_df = sample.filter("held_back").withColumn(
            "score", _score_column(model)["evidence"]
        )
        return cls(
            _fit_insult_weights(sample, counts),
            model.calibration.refit(holdout_df),
            model.context,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, based solely on its clauses.

    Also adds ``evidence``, the total clause weight squashed to [0, 1], and ``worst_clause``, the
    highest-weighted clause in lower case (the first on ties). Texts with no abusive clause,
    including null and empty ones, get zero evidence, the minimum score and a null clause. Every
    row, including duplicates, is scored independently and in full, without a shuffle.
    """
    return with_struct_fields(docs, _score_column(model))


def _score_column(model: ToxicityModel) -> Column:
    insults = dict(model.insults)
    calibration = model.calibration
    context = tuple(model.context)

    def score_batch(texts: pa.Array) -> pa.Array:
        matches = list(
            _find_abusive_clauses(
                texts, insults, get_worker_cached(abuse_grammar, *context)
            )
        )
        evidence = _saturate_weights(
            np.array(
                [sum(weight for _, weight in clauses) for clauses in matches], float
            )
        )
        worst_clauses = [
            max(clauses, key=lambda clause: clause[1], default=[None])[0]
            for clauses in matches
        ]
        return to_structs(
            evidence=evidence,
            score=calibration(evidence),
            worst_clause=pa.array(worst_clauses, pa.string()),
        )

    return apply_in_slices(score_batch, _SCORE_SCHEMA, F.col("text").cast("string"))


def _saturate_weights(totals: np.ndarray) -> np.ndarray:
    return -np.expm1(-3.0 * totals)


def _find_abusive_clauses(
    texts: pa.Array, insults: Mapping[str, float], grammar: Transducer
) -> Iterator[list[tuple[str, float]]]:
    """For each text, yield the clauses accepted by the grammar and their weights."""
    harm_words = (word for word, symbol in SYMBOLS.items() if symbol == HARM)
    automaton = get_worker_cached(
        _finder, frozenset(entry.removesuffix("-") for entry in (*insults, *harm_words))
    )
    for text in texts.to_pylist():
        scored_clauses = []
        for line in _find_candidate_lines(_normalize_text(text), automaton):
            for clause, words in _split_clauses(line):
                tokens = _classify_words(words, insults)
                if any(symbol in (INSULT, HARM) for symbol, _ in tokens):
                    scored_clauses.append((clause, grammar.weigh(tokens, HEAD)))
        yield [(clause, weight) for clause, weight in scored_clauses if np.any(weight)]


def _normalize_text(text: str | None) -> str:
    return (text or "").lower().replace("’", "'")


def _finder(cues: frozenset[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for cue in cues:
        automaton.add_word(cue)
    automaton.make_automaton()
    return automaton


def _find_candidate_lines(text: str, automaton: ahocorasick.Automaton) -> Iterator[str]:
    """Yield lines where a word starts with an insult or harm cue. The grammar accepts no others."""
    line_end = 0
    for end_index, length in automaton.iter(text):
        start = end_index + 1 - length
        if start >= line_end and not text[start - 1 : start].isalpha():
            line_end = text.find("\n", start) + 1 or len(text)
            yield text[text.rfind("\n", 0, start) + 1 : line_end]


def _split_clauses(line: str) -> Iterator[tuple[str, list[str]]]:
    """Yield each clause and its words. Quotes may span clauses; unpaired marks are ignored."""
    normalized = '"'.join(part.replace('"', " ") for part in _QUOTATION.split(line))
    in_quote = 0
    for clause in _CLAUSE.findall(normalized):
        words = ['"'] * in_quote + _TOKEN.findall(clause)
        in_quote = words.count('"') % 2
        yield clause.strip(), words


def _classify_words(
    words: Sequence[str], insults: Mapping[str, float]
) -> list[tuple[str, float]]:
    tokens = []
    for i, word in enumerate(words):
        if word in SYMBOLS:
            symbol, weight = SYMBOLS[word], 1.0
        else:
            weight = sum(insults.get(entry, 0) for entry in _word_and_stems(word))
            symbol = INSULT if weight else WORD
        if i and words[i - 1] == NO and (symbol == INSULT or word in NEGATED_BY_NO):
            tokens[-1] = NEGATION, 1.0
        tokens.append((symbol, weight))
    return tokens


def _word_and_stems(word: str) -> list[str]:
    min_length = max(len(word) - _LONGEST_ENDING, _SHORTEST_STEM)
    return [word, *(f"{word[:end]}-" for end in range(min_length, len(word)))]


def _lexicon_entries(words: Iterable[str]) -> set[str]:
    return {
        entry for word in set(words) - SYMBOLS.keys() for entry in _word_and_stems(word)
    }


def _unmuted_words_in_text(text: str) -> Iterator[str]:
    """Yield the words outside contexts where the grammar suppresses insults, such as negation."""
    for line in _normalize_text(text).split("\n"):
        words = _TOKEN.findall(line)
        is_unmuted = _MUTING_WORDS.isdisjoint(words) and not _QUOTATION.search(line)
        yield from words if is_unmuted else _unmuted_words_in_line(line)


def _unmuted_words_in_line(line: str) -> Iterator[str]:
    transducer = get_worker_cached(muting, 0.0, 0.0)
    for _, words in _split_clauses(line):
        [state], prev_word = transducer.starts, None
        for word, (symbol, _) in zip(words, _classify_words(words, {}), strict=True):
            [(_, _, head_weight)] = transducer.arcs(state, HEAD)
            if head_weight and prev_word != NO:
                yield word
            [(state, _, _)], prev_word = transducer.arcs(state, symbol), word


def _count_entries(sample: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``entry``, grouped by ``label`` and ``held_back``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = {key: Counter() for key in product([0, 1], [False, True])}
            for row in batch.to_pylist():
                counters[row["label"], row["held_back"]].update(
                    _lexicon_entries(_unmuted_words_in_text(row["text"]))
                )
            for key, counts in counters.items():
                if counts:
                    columns = [
                        list(counts),
                        list(counts.values()),
                        *([x] * len(counts) for x in key),
                    ]
                    yield pa.record_batch(columns, ["entry", "n", "label", "held_back"])

    partial_counts = sample.mapInArrow(
        count_partition, "entry string, n long, label long, held_back boolean"
    )
    return working_table(
        partial_counts.groupBy("entry", "label", "held_back").agg(F.sum("n").alias("n"))
    )


def _fit_insult_weights(sample: DataFrame, counts: DataFrame) -> dict[str, float]:
    """Fit weights for entries found mostly in toxic texts. Attribution is based on each entry's
    log-likelihood ratio against the sample's toxic base rate."""
    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    n, n_toxic = F.col("n"), F.col("n_toxic")
    n_clean = n - n_toxic
    llr = n_toxic * F.log(n_toxic / n / base_rate) + n_clean * F.log(
        F.greatest(n_clean, F.lit(1)) / n / (1 - base_rate)
    )
    candidates = (
        counts.groupBy("entry")
        .agg(F.sum(n).alias("n"), F.sum(n * F.col("label")).alias("n_toxic"))
        .filter((n_toxic >= 2) & (n_toxic / n >= (1 + base_rate) / 2))
        .select("entry", llr, "n")
    )
    return _attribute_toxicity(
        sample, {entry: (llr, n) for entry, llr, n in candidates.collect()}
    )


def _attribute_toxicity(
    sample: DataFrame, candidates: Mapping[str, tuple[float, int]]
) -> dict[str, float]:
    def attribute_batch(texts: pa.Array) -> pa.Array:
        results = []
        threats = _find_abusive_clauses(texts, {}, get_worker_cached(abuse_grammar))
        for text, text_threats in zip(texts.to_pylist(), threats, strict=True):
            matched_entries = (
                _lexicon_entries(_TOKEN.findall(_normalize_text(text)))
                & candidates.keys()
            )
            scores = {entry: candidates[entry][0] ** 2 for entry in matched_entries}
            residual = max(1 - sum(weight for _, weight in text_threats), 0)
            total = sum(scores.values())
            results.append(
                [(entry, residual * score / total) for entry, score in scores.items()]
            )
        return pa.array(results, pa.map_(pa.string(), pa.float64()))

    attributions = F.explode(
        apply_in_slices(attribute_batch, "map<string, double>", "text")
    ).alias("entry", "blame")
    totals = (
        sample.filter("label = 1")
        .select(attributions)
        .groupBy("entry")
        .sum("blame")
        .collect()
    )
    weights = {
        entry: round(attribution / (candidates[entry][1] + 1), 6)
        for entry, attribution in totals
    }
    return {
        entry: weight
        for entry, weight in sorted(weights.items())
        if weight >= _MIN_WEIGHT
    }


def _fit_context_weights(sample: DataFrame, model: ToxicityModel) -> ContextWeights:
    """Grid-search the context weights in a single pass, using array-valued grammar weights."""
    insults = dict(model.insults)
    calibration = model.calibration
    grid = np.array(_CONTEXT_GRID)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = abuse_grammar(*grid.T)
        loss = np.zeros(len(grid))
        for batch in batches:
            matches = _find_abusive_clauses(batch["text"], insults, grammar)
            for clauses, label in zip(matches, batch["label"].to_pylist(), strict=True):
                if clauses:
                    probs = calibration(
                        _saturate_weights(sum(weight for _, weight in clauses))
                    )
                    loss -= np.log(probs if label else 1 - probs)
        yield pa.record_batch({"number": np.arange(len(loss)), "loss": loss})

    totals = (
        sample.mapInArrow(compute_losses, "number long, loss double")
        .groupBy("number")
        .sum("loss")
    )
    costs = _CONTEXT_CHANGE_PENALTY * (grid != model.context).sum(axis=1)
    for grid_index, loss in totals.collect():
        costs[grid_index] += round(loss, 6)
    return ContextWeights(*_CONTEXT_GRID[costs.argmin()])
