"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from contextlib import closing
from hashlib import sha256
from itertools import product
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.llm import prefix_trie
from riskloom.llm.prefix_trie import PrefixTrie, ShardConfig, number_turns
from riskloom.llm.time_forward import SpillingQueue
from riskloom.operators.ranking import max_group_size
from riskloom.session import MAX_GROUP_ROWS
from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpus import sort_rows, random_text, split_into_words

SCHEMA = "conv_id long, turn long, role string, text string"


def turns_by_conversation(rows):
    """Map each non-null conversation ID to its ordered list of (role, text) turns."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: [row[1:] for row in sort_rows(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def brute_force(conversations):
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def count_saved_words(node):
        return (
            (len(conv_ids_by_node[node]) - 1) * len(split_into_words(node[-1][1]))
            if node
            else 0
        )

    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        terminal_ids = ",".join(
            str(cid) for cid in conv_ids if len(conversations[cid]) == len(node)
        )
        position = (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
        )
        totals = sum(not children[subnode] for subnode in get_subtree(node)), sum(
            map(count_saved_words, get_subtree(node))
        )
        digest = sha256(terminal_ids.encode()).hexdigest()
        rows.append((*position, len(conv_ids), len(children[node]), *totals, digest))
    return sort_rows(rows)


def collect_nodes(trie):
    return collect_sorted_rows(trie.with_end_digests().drop("n_words", "node"))


def edge_case_turns():
    rng = random.Random(21)
    rows = []
    for conv_id in rng.sample(range(-9000, 9000), 150):
        texts = ["hello there"] * (conv_id % 3 == 0)
        texts += rng.choices(["a", "b c", "", None, " d\te\n"], k=rng.randint(1, 5))
        rows += [
            (conv_id, 2 * n, rng.choice(["user", None]), text)
            for n, text in enumerate(texts)
        ]
    # Add many duplicates of one conversation, and long conversations that diverge at different depths.
    rows += [
        (10_000 + 700 * n, turn, "user", "the same")
        for n in range(40)
        for turn in (0, 1)
    ]
    for conv_id, prefix_length in (
        (2**40, 60),
        (2**40 + 1, 35),
        (2**40 + 2, 14),
        (2**40 - 1, 21),
    ):
        rows += [
            (conv_id, n, "user", f"turn {n} {conv_id * (n >= prefix_length)}")
            for n in range(60)
        ]
    long_text = random_text(rng, 100_000)
    tied_turns = [
        (None, "user", "z"),
        (None, "user", "y"),
        (1, "bot", "z"),
        (1, "user", long_text),
    ]
    rows += [(9001, *row) for row in [*tied_turns, tied_turns[2]]] + [
        (9002, *row) for row in tied_turns[::-1]
    ]
    return [
        *rows,
        (9003, 0, "a", "1:b"),
        (9004, 0, "a:1", "b"),
        (None, 0, "user", "lost"),
    ]


@pytest.mark.parametrize(
    ("shards", "group_rows"),
    [(ShardConfig(), 1000), (ShardConfig(n_nodes=12, n_levels=7, queue_rows=3), 10)],
)
def test_matches_brute_force_regardless_of_sharding(
    spark, configure, shards, group_rows
):
    configure(MAX_GROUP_ROWS, group_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = edge_case_turns()
    conflicting_columns = {
        name: F.lit(name) for name in ("depth", "node", "slot", "row", "tie")
    }
    conversations = create_df(spark, SCHEMA, rows).withColumns(conflicting_columns)
    assert collect_nodes(PrefixTrie.build(conversations, shards)) == brute_force(
        turns_by_conversation(rows)
    )


def test_long_shared_prefixes_do_not_cause_shard_skew(spark, monkeypatch):
    def subtree_totals_spy(nodes, forest, *args):
        max_shard_sizes.append(
            max_group_size(nodes.select(forest.shard.alias("shard")), ["shard"])
        )
        return original_subtree_totals(nodes, forest, *args)

    # Generate 30 tasks in three families, each with six attempts that diverge near the end.
    rng = random.Random(29)
    rows = []
    max_shard_sizes = []
    original_subtree_totals = prefix_trie.subtree_totals
    for conv_id, (task, attempt) in zip(
        rng.sample(range(999), 180), product(range(30), range(6))
    ):
        texts = (
            [f"family {task % 3}"] * 3
            + [f"task {task}"] * 22
            + [f"try {attempt}"] * attempt
        )
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
    monkeypatch.setattr(prefix_trie, "subtree_totals", subtree_totals_spy)
    trie = PrefixTrie.build(
        create_df(spark, SCHEMA, rows), ShardConfig(n_nodes=15, crown_nodes=16)
    )
    assert collect_nodes(trie) == brute_force(turns_by_conversation(rows))
    assert len(max_shard_sizes) == 4 and max(max_shard_sizes) <= 16


def test_builds_expected_trie_with_an_empty_conversation(spark):
    texts_by_id = {
        1: ["good day", "how are you"],
        2: ["good day", "bye"],
        3: ["good day"],
    }
    rows = [
        (conv_id, n, "user", text)
        for conv_id, texts in texts_by_id.items()
        for n, text in enumerate(texts)
    ]
    conv_ids = create_df(spark, "conv_id long", [(0,), (1,), (None,)])
    trie = PrefixTrie.of_turns(number_turns(create_df(spark, SCHEMA, rows)), conv_ids)
    assert collect_sorted_rows(trie.nodes.drop("node")) == [
        (0, 0, None, 4, 1, 2, 4, 0),
        (1, 1, 0, 3, 2, 2, 4, 2),
        (1, 2, 1, 1, 0, 1, 0, 3),
        (2, 2, 1, 1, 0, 1, 0, 1),
    ]
    terminal_nodes = trie.ends.join(trie.nodes.select("node", "depth"), "node")
    assert collect_sorted_rows(terminal_nodes, "conv_id", "depth") == [
        (0, 0),
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(trie.shared_openings()) == [
        (0, 0, 0, 0, None),
        (1, 2, 0, 0, None),
        (2, 2, 1, 2, 1),
        (3, 1, 1, 2, 1),
    ]


def test_reconstructs_conversations_and_shared_prefixes(spark):
    def get_path(node):
        row = nodes_by_id[node]
        return (
            []
            if row.parent is None
            else [*get_path(bytes(row.parent)), (row.role, row.text)]
        )

    def find_shared_prefix(conv_id, turns):
        earlier_ids = (other_id for other_id in expected if other_id < conv_id)
        matches = (
            (-len(commonprefix([turns, expected[other_id]])), other_id)
            for other_id in earlier_ids
        )
        neg_length, match_id = min(matches, default=(0, None))
        n_words = sum(len(split_into_words(text)) for _, text in turns[:-neg_length])
        return (
            conv_id,
            len(turns),
            -neg_length,
            n_words,
            match_id if neg_length else None,
        )

    conflicting_columns = {
        name: F.lit(name) for name in ("depth", "node", "parent", "turn_key")
    }
    conversations = create_df(spark, SCHEMA, edge_case_turns()).withColumns(
        conflicting_columns
    )
    trie = PrefixTrie.build(conversations)
    expected = turns_by_conversation(edge_case_turns())
    nodes = trie.with_texts(conversations).collect()
    nodes_by_id = {bytes(row.node): row for row in nodes}
    assert len(nodes) == len(nodes_by_id) == len(brute_force(expected))
    assert {
        row.conv_id: get_path(bytes(row.node)) for row in trie.ends.collect()
    } == expected
    assert collect_sorted_rows(trie.shared_openings()) == sorted(
        find_shared_prefix(*item) for item in expected.items()
    )


def test_matches_brute_force_on_sample_conversations(spark, data_dir):
    path = f"{data_dir}/conversations.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    assert collect_nodes(PrefixTrie.build(spark.read.parquet(path))) == brute_force(
        turns_by_conversation(rows)
    )


def test_empty_input_produces_empty_trie(spark):
    empty_df = create_df(spark, SCHEMA, [])
    trie = PrefixTrie.build(empty_df)
    assert collect_nodes(trie) == []
    assert trie.with_texts(empty_df).isEmpty() and trie.shared_openings().isEmpty()


def test_queue_spills_without_data_loss_and_cleans_up_files(tmp_path):
    rng = random.Random(22)
    pending = defaultdict(list)
    with closing(SpillingQueue(tmp_path.as_uri(), capacity=1500)) as queue:
        for step in range(400):
            assert sorted(queue.due((0, step))) == sorted(pending.pop(step, []))
            for due_step in rng.choices(range(step + 1, 400), k=30 * (step < 399)):
                pending[due_step].append((rng.getrandbits(62),))
                queue.push((0, due_step, *pending[due_step][-1]))
        assert len(list(tmp_path.iterdir())) > 2
    assert not pending and not list(tmp_path.iterdir())
