"""Toxicity scoring tests. All insults and threats are synthetic test data."""

import math
import random
import re
from itertools import product

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.abuse_grammar import ContextWeights
from riskloom.llm.toxicity import ToxicityModel, score_toxicity
from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, random_text


def test_clause_weights_depend_on_grammatical_context(spark):
    weights = {
        "What a Blorp.": 0.2,
        "A blorp! Two snarfles.": 0.3,
        "unblorp": 0,
        "You are such a blorp": 0.4,
        "You are not a blorp": 0.04,
        "You aren’t a blorp": 0.04,
        "Certainly not. Blorp!": 0.2,
        "She said he is a blorp": 0.02,
        '"Go. Away, blorp," it read; blorp': 0.22,
        "I will hurt you": 1,
        "Te voy a golpear": 2,
        "I will never hurt you": 0.1,
        "He wrote that we would hurt you": 0.1,
        "I kill the process": 0,
        "You kill the process": 0,
        "We shoot your wedding photos": 0,
        "We kill your process after a timeout": 0,
        "I help you kill the process": 0,
        "I will hurt your family": 1,
        "I said I will kill you": 1,
        'I said "blorp"': 0.2,
        "No you blorp": 0.4,
        "He is no blorp": 0.02,
        "No eres un blorp": 0.04,
        "Not now, blorp": 0.2,
        'My 27" screen broke. You blorp. I will kill you': 1.4,
        'A 27" blorp or a 32" one': 0.2,
        f"{'so ' * 50_000}blorp": 0.2,
    }
    rows = [*enumerate(weights), *edge_case_rows()]
    model = ToxicityModel({"blorp": 0.2, "snarf-": 0.1})
    scored = score_toxicity(documents(spark, rows, "score"), model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        weight = weights.get(row.text, 0)
        assert row.evidence == pytest.approx(1 - math.exp(-3 * weight)), row.text[:80]
        assert 0 < row.score < 1
        assert (row.worst_clause is None) == (weight == 0)
    assert {row.worst_clause for row in scored if row.doc_id == 1} == {"a blorp"}


def test_fit_learns_insults_and_ignores_co_occurring_words(spark):
    rng = random.Random(14)
    rows = [(n, random_text(rng, 30)) for n in range(200)]
    rows += [
        (n, f"{random_text(rng, 30)} grox{' mere' * (n < 205)}")
        for n in range(200, 240)
    ]
    labels = create_df(
        spark, "doc_id long, toxic int", [(n, int(n >= 200)) for n, _ in rows]
    )
    assert list(ToxicityModel.fit(documents(spark, rows), labels).insults) == [
        "gro-",
        "grox",
    ]


# One sample word per word class, keyed by the single-character tag used in the regexes below.
WORDS_BY_LETTER = {
    "w": "then",
    "i": "blorp",
    "h": "hurt",
    "s": "we",
    "t": "you",
    "o": "dich",
    "p": "your",
    "k": "family",
    "n": "never",
    "v": "said",
    "q": '"',
    ",": ",",
}


def reference_clause_weight(tags):
    """Compute the expected clause weight by matching regexes against each word's context."""
    tags, total = tags.replace("pk", "pt"), 0
    for pos, tag in enumerate(tags):
        prefix, weight = tags[:pos], 0.2 * (tag == "i")
        for span in (
            prefix[start:] for start in range(max(pos - 6, 0), pos) if tag == "h"
        ):
            weight += bool(re.fullmatch("(s[^sho,]*o|o[^sho,]*s)[^sho,]*", span))
            weight += bool(
                re.fullmatch("s[^sho,]*", span) and re.match("hp?t", tags[pos:])
            )
        subject = prefix.rpartition("v")[0]
        third_party = bool(subject) and not re.search("[st].?$", subject)
        reported = third_party if "v" in prefix else prefix.count("q") % 2
        targeted = bool(re.search("[to].{0,3}$", prefix.replace(",", "")))
        negated = bool(re.search("n[^,]{0,2}$", prefix))
        total += weight * 1.5**targeted * 0.3**negated * 0.07**reported
    return total


def test_random_clause_weights_match_regex_reference(spark):
    rng, clauses = random.Random(29), []
    for _ in range(5000):
        tags = rng.choices([*"wwwihhsstopknv,", "pk", "sh", "ht"], k=rng.randint(1, 12))
        for _ in range(rng.choice([0, 0, 2])):
            tags.insert(rng.randint(0, len(tags)), "q")
        clauses.append("".join(tags))
    rows = [
        (n, " ".join(map(WORDS_BY_LETTER.get, tags))) for n, tags in enumerate(clauses)
    ]
    model = ToxicityModel({"blorp": 0.2}, context=ContextWeights(1.5, 0.3, 0.07))
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "evidence"
    )
    expected = [1 - math.exp(-3 * reference_clause_weight(tags)) for tags in clauses]
    assert [evidence for _, evidence in actual] == pytest.approx(expected)


@pytest.mark.parametrize("quoting_is_toxic", [0, 1])
def test_grammar_model_outperforms_bag_of_words_baseline(spark, quoting_is_toxic):
    templates = {"You are a #": 1, "What a #": 1, "We will hurt you": 1, "Nice day": 0}
    templates |= {
        "You are not a #": 0,
        "We will never hurt you": 0,
        "We shoot your photos": 0,
    }
    templates |= {'She said "what a #"': quoting_is_toxic}
    rng = random.Random(30)
    samples = [
        (rng.choice(list(templates)), rng.choice(["grox", "pal", "star"]))
        for _ in range(1200)
    ]
    clauses = [text.replace("#", noun) for text, noun in samples]
    rows = [(n, f"{random_text(rng, 8)}. {clause}") for n, clause in enumerate(clauses)]
    y_true = np.array(
        [
            templates[text] * ("#" not in text or noun == "grox")
            for text, noun in samples
        ]
    )
    labels = create_df(
        spark, "doc_id long, toxic int", enumerate(y_true[:900].tolist())
    )
    model = ToxicityModel.fit(documents(spark, rows), labels)
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows[900:]), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == y_true[900:].tolist()
    assert (model.context.reported > ContextWeights().reported) == quoting_is_toxic

    doc_words = [re.findall(r"\w+", text.lower()) for _, text in rows[900:]]
    sums = np.array(
        [sum(model.insults.get(word, 0) for word in words) for words in doc_words]
    )
    assert max(np.mean((sums >= threshold) == y_true[900:]) for threshold in sums) < 0.9


def test_fit_does_not_truncate_large_lexicon(spark):
    insults = ["".join(letters) for letters in product("bcdfghjklmnpqrsvwx", repeat=3)]
    rows = list(
        enumerate(
            [f"{word}{end}" for word in insults for end in ".!"] + ["fine", "good"]
        )
    )
    labels = create_df(
        spark, "doc_id long, toxic int", ((n, int(n < len(rows) - 2)) for n, _ in rows)
    )
    assert list(ToxicityModel.fit(documents(spark, rows), labels).insults) == sorted(
        insults
    )


def test_holdout_recall_and_false_positive_rate(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    labels = queries.read_table(spark, large_data_dir, "labels")
    scored = (
        queries.toxicity(spark, large_data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    y_true, y_pred = np.array(collect_sorted_rows(scored, "toxic", "predicted")).T
    assert y_pred[y_true == 1].mean() >= 0.9
    assert y_pred[y_true == 0].mean() <= 0.01
