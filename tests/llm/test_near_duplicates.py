import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import linking
from riskloom.llm.linking import components_within_groups
from riskloom.llm.minhash import MinHash, shingle_sets
from riskloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    split_into_words,
)


def shingles(text, size):
    words = [word.encode().lower() for word in split_into_words(text)]
    starts = range(max(1, len(words) - size + 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force(rows, shingle_size):
    doc_shingles = [shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if None not in (rows[i][0], rows[j][0]) and doc_shingles[i]:
            overlap = len(doc_shingles[i] & doc_shingles[j])
            if 100 * overlap >= 80 * (
                len(doc_shingles[i]) + len(doc_shingles[j]) - overlap
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    for (doc_id, _), shingle_set, doc_label in zip(
        rows, doc_shingles, labels, strict=True
    ):
        component_id = min(
            row[0]
            for row, label in zip(rows, labels, strict=True)
            if label == doc_label
        )
        yield doc_id, len(shingle_set), component_id, doc_id == component_id


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_when_groups_span_many_tiles(spark):
    rng = random.Random(3)
    base = random_text(rng, 120)
    chain_words = random_text(rng, 300).split()
    boundary_words = random_text(rng, 103).split()
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(90)),
        # A transitive chain of near-duplicates whose first and last documents do not overlap.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)),
        # Jaccard similarities exactly at and just below the 0.8 threshold.
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:83], boundary_words[21:])
        ),
        *("Two WORDS", "two\nwords", "two words more", "É", "é"),
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows, "node", "group", "Kept")
    result_df = find_near_duplicates(docs, shingle_words=4, tile_rows=24)
    columns = "doc_id", "n_shingles", "component_id", "kept", "node", "group"
    assert collect_sorted_rows(result_df, *columns) == sort_rows(
        (*r, "node", "group") for r in brute_force(rows, 4)
    )


def test_deduplication_keeps_one_row_per_component_and_all_unique_rows(spark):
    rng = random.Random(5)
    base = random_text(rng, 200)
    rows = [
        (3, base),
        (2, apply_random_edits(rng, base, 1)),
        (4, base),
        (5, random_text(rng, 80)),
        *edge_case_rows(),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, *rows[:2]], "kept", "n_rows")
    )
    expected = {row for row in rows if row[0] not in (3, 4)}
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "n_rows"]
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        (*row, "kept", "n_rows") for row in expected
    )


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    rows = [(1, "same words", source, 5) for source in "bac"] + [
        (1, "same words", "a", 4)
    ]
    docs = create_df(spark, "doc_id long, text string, source string, `a.b` int", rows)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [rows[-1]]


def make_templated_text(rng, template, n_unique_words):
    return f"{template} {' '.join(f'w{rng.random()}' for _ in range(n_unique_words))}"


def test_splitting_templated_groups_preserves_all_links(spark):
    rng = random.Random(27)
    template = random_text(rng, 100)
    # Short pages match each other, medium pages match only the shortest, and long pages match none.
    pages = [
        make_templated_text(rng, template, rng.choice([8, 12, *range(16, 30)]))
        for _ in range(200)
    ]
    texts = pages + [
        apply_random_edits(rng, page, 1) for page in rng.choices(pages, k=60)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    result_df = find_near_duplicates(documents(spark, rows), tile_rows=16).drop("text")
    assert collect_sorted_rows(result_df) == sort_rows(brute_force(rows, 5))


@pytest.mark.parametrize("n_crowds", [0, 2])
def test_payload_bytes_scale_linearly_for_templates_and_large_clusters(
    spark, monkeypatch, n_crowds
):
    def forests_spy(tiles, linked):
        payload_bytes[-1] += tiles.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
        return original_forests(tiles, linked)

    rng = random.Random(28)
    payload_bytes = []
    original_forests = linking._forests
    monkeypatch.setattr(linking, "_forests", forests_spy)
    template = random_text(rng, 250)
    for n_docs in (500, 2000):
        n_clusters = n_crowds or n_docs
        pages = [make_templated_text(rng, template, 55) for _ in range(n_clusters)]
        rows = [(n, f"{pages[n % n_clusters]} copy{n}") for n in range(n_docs)]
        payload_bytes.append(0)
        result_df = find_near_duplicates(documents(spark, rows), tile_rows=96)
        assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
            (n, n % n_clusters) for n in range(n_docs)
        ]
    assert payload_bytes[1] < 6 * payload_bytes[0]


def test_large_cluster_needs_linear_number_of_comparisons(spark):
    n_nodes = 4000
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(payloads, n_probes):
        comparisons.add(n_probes * len(payloads))
        return np.ones((n_probes, len(payloads)), bool)

    schema = "group int, node int, payload int, share double"
    members = create_df(spark, schema, [(1, node, 0, 0.02) for node in range(n_nodes)])
    components = components_within_groups(members, match_all)
    assert collect_sorted_rows(components) == [(node, 0) for node in range(1, n_nodes)]
    assert comparisons.value < 100 * n_nodes


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_minhash_estimates_correct_for_random_collisions(bits):
    rng = random.Random(4)
    minhash, errors = MinHash(bits=bits), []
    for n_edits in range(0, 200, 4):
        text = random_text(rng, 200)
        pair = [text, apply_random_edits(rng, text, n_edits)]
        left, right = (shingles(doc, 5) for doc in pair)
        signatures = minhash.sketch(shingle_sets(pa.array(pair), 5)).field("signature")
        errors.append(
            minhash.estimate(signatures, 1)[0, 1]
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.07


def test_rejects_too_few_lsh_bands_for_threshold(spark):
    with pytest.raises(ValueError, match="more bands"):
        find_near_duplicates(documents(spark, []), threshold=0.5)
