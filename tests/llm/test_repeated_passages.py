import random

import numpy as np
import pytest

from riskloom.llm import queries, repeated_passages, sql
from riskloom.llm.arrays import HashGroups
from riskloom.llm.repeated_passages import (
    BlockConfig,
    drop_repeated_passages,
    longest_repeats,
    remove_repeated_passages,
)
from tests.compare import assert_matches_sql
from tests.frames import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    split_into_words,
)


def brute_force(rows, window_size):
    tokenized_docs = [(doc_id, split_into_words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_by_window.setdefault(
                " ".join(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window[" ".join(words[start : start + window_size])]
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


@pytest.mark.parametrize(
    "blocks", [BlockConfig(4_000), BlockConfig(4_000, max_direct=1)]
)
def test_matches_brute_force_across_many_blocks(spark, blocks):
    rng = random.Random(1)
    passages = [random_text(rng, size) for size in (5, 12, 13, 14, 26, 70)]
    rows = [
        (
            doc_id,
            rng.choice([" ", "\n", " \t "]).join(
                rng.choices([*passages, random_text(rng, 9)], k=4)
            ),
        )
        for doc_id in rng.sample(range(500), 90)
    ]
    # With a two-word vocabulary, all short windows repeat but long windows rarely do.
    rows += [
        (600 + n, " ".join(rng.choices("ab", k=40))) for n in range(30)
    ] + edge_case_rows()
    docs = documents(spark, rows, "start", "block", "text_key", "N_WORDS", "repeats")
    result_rows = remove_repeated_passages(docs, min_words=13, blocks=blocks).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_into_words(row.text))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, 13))
    assert {(row.doc_id, row.text) for row in result_rows if not row.n_removed} <= set(
        rows
    )
    assert {(row.start, row.block, row.text_key) for row in result_rows} == {
        ("start", "block", "text_key")
    }


def test_deduplication_preserves_whitespace_and_drops_emptied_rows(spark):
    rows = [
        (1, "a b c"),
        (2, "x\n\na  b c\ny"),
        (3, "a b c"),
        (4, ""),
        (5, None),
        (6, "q q q q"),
    ]
    result_df = drop_repeated_passages(documents(spark, rows, "repeats"), min_words=3)
    assert result_df.columns == ["doc_id", "text", "repeats"]
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, "x\n\n\ny"),
        *rows[3:],
    ]


def test_initial_passages_deduplicates_rows(spark):
    rows = [(1, "a b"), (1, "c d"), (2, "a b")]
    docs = documents(
        spark, [*rows, *rows[:1] * 5000, (None, "a b"), (3, None), (3, None)]
    )
    assert (
        collect_sorted_rows(repeated_passages._initial_passages(docs), "doc_id", "text")
        == rows
    )


def test_window_size_doubles_until_no_repeats_remain(spark):
    rng = random.Random(2)
    short = random_text(rng, 9)
    long = random_text(rng, 20)
    rows = enumerate(
        [
            f"{long} a",
            f"b {long}",
            f"{short} c",
            f"d {short}",
            random_text(rng, 30),
            None,
        ]
    )
    actual = collect_sorted_rows(
        longest_repeats(documents(spark, rows)), "doc_id", "repeat_words"
    )
    assert actual == list(enumerate([16, 16, 8, 8, 0, 0]))


def test_rejects_min_words_below_two(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_repeated_passages(documents(spark, []), min_words=1)


def test_hash_groups_resolve_collisions_by_tiebreaker():
    hashes = np.array([2**63 + 1, 5, 2**63, 5, 5], np.uint64)
    groups = HashGroups(hashes, np.array([0, 2, 0, 1, 2]))
    assert groups.spread(np.arange(4)).tolist() == [3, 1, 2, 0, 1]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), sql.REPEATED_PASSAGES, data_dir
    )
