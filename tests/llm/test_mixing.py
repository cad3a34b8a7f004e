import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.mixing import mix_sources, round_robin_weights
from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpus import edge_case_rows, sort_rows, random_text, split_into_words

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"big": 1.0, "fair": 2.0, "tiny": 5.0, None: 1.0}


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def corpus():
    rng = random.Random(23)
    sources = ["big"] * 300 + ["fair"] * 120 + ["tiny"] * 6 + [None] * 60
    return [
        (n, random_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]


def create_weights_df(spark, weights):
    return create_df(spark, "source string, weight double", weights)


def reference_targets(rows, weights):
    """Return per-source word counts and targets, redistributing any excess over the 3-epoch cap."""
    sizes, capped = Counter(), {}
    for _, text, source in rows:
        sizes[source] += len(split_into_words(text))
    while True:
        uncapped = {
            source: Fraction(weights[source])
            for source in sizes
            if source not in capped
        }
        budget = sizes.total() - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | targets
        capped |= newly_capped


def test_whole_document_schedule_matches_weighted_fair_queuing(spark):
    docs = create_df(spark, SCHEMA, corpus())
    sizes, targets = reference_targets(corpus(), WEIGHTS)
    doc_epochs = docs.withColumn("epoch", F.expr("explode(array(0, 1, 2))")).withColumn(
        "draw", F.xxhash64(F.lit(7), "epoch", "doc_id", F.xxhash64("text"))
    )
    queues = defaultdict(list)
    for row in doc_epochs.orderBy(F.desc("epoch"), F.desc("draw")).collect():
        queues[row.source].append(
            (row.doc_id, row.epoch, len(split_into_words(row.text)))
        )

    word_counts, expected = Counter(), []

    def finish_time_key(source):
        finish_time = Fraction(
            word_counts[source] + queues[source][-1][2], round(targets[source])
        )
        return finish_time, source is not None, source

    while True:
        source = min(
            (source for source in queues if queues[source]), key=finish_time_key
        )
        doc_id, epoch, size = queues[source].pop()
        if word_counts.total() + size > sizes.total():
            break
        expected.append((word_counts.total(), doc_id, epoch, 0, size))
        word_counts[source] += size
    mix = mix_sources(
        docs, create_weights_df(spark, WEIGHTS.items()), seed=7, whole_documents=True
    )
    assert (
        collect_sorted_rows(
            mix.schedule, "position", "doc_id", "epoch", "start", "length"
        )
        == expected
    )


def test_every_schedule_prefix_tracks_targets_regardless_of_partitioning(spark):
    docs = create_df(spark, SCHEMA, corpus())
    weights = create_weights_df(spark, WEIGHTS.items())
    sizes, targets = reference_targets(corpus(), WEIGHTS)
    assert targets["tiny"] == 3 * sizes["tiny"]
    mix, repartitioned_mix = (mix_sources(docs.repartition(n), weights) for n in (1, 5))
    assert collect_sorted_rows(mix.schedule) == collect_sorted_rows(
        repartitioned_mix.schedule
    )
    positions, lengths, sources = zip(
        *collect_sorted_rows(mix.schedule, "position", "length", "source")
    )
    assert (*positions, sizes.total()) == tuple(accumulate(lengths, initial=0))
    word_counts = Counter()
    for length, source in zip(lengths, sources, strict=True):
        word_counts[source] += length
        progress = word_counts.total() / sizes.total()
        assert all(
            abs(word_counts[name] - progress * targets[name]) <= 2 * 40
            for name in targets
        )
    assert all(abs(word_counts[source] - targets[source]) <= 2 for source in targets)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(*row, "odd") for row in edge_case_rows()]
    rows += [
        (1, "a b", "unlisted"),
        (2, "c", "zero"),
        (3, "d", "nan"),
        (4, None, "blank"),
    ]
    weights = [
        ("odd", 1.0),
        ("odd", 2.0),
        ("zero", 0.0),
        ("nan", math.nan),
        ("blank", 9.0),
    ]
    conflicting_cols = {
        name: F.lit(name) for name in ("size", "row", "target", "taken", "weight")
    }
    docs = create_df(spark, SCHEMA, rows).withColumns(conflicting_cols)
    mix = mix_sources(
        docs,
        create_weights_df(spark, [*weights, ("absent", 1.0)]),
        share=5,
        max_epochs=2,
    )
    doc_sizes = [
        (doc_id, len(split_into_words(text)), source) for doc_id, text, source in rows
    ]
    expected = (
        (doc_id, size, 2 * size * (source == "odd"))
        for doc_id, size, source in doc_sizes
    )
    assert collect_sorted_rows(mix.documents, "doc_id", "size", "taken") == sort_rows(
        expected
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\U0001d400", None]
    docs = create_df(spark, SCHEMA, [(1, "", name) for name in names * 2])
    assert dict(round_robin_weights(docs, [5, 2, 1]).collect()) == dict(
        zip(names, cycle([5, 2, 1]))
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, SCHEMA, [])
    mix = mix_sources(docs, round_robin_weights(docs, [1]))
    assert mix.schedule.isEmpty() and mix.documents.isEmpty()


def test_report_matches_reference_targets_on_sample_data(spark, data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = sorted(tuple(row.values()) for row in table.to_pylist())
    weights = dict(zip(sorted({source for *_, source in rows}), cycle([5, 2, 1])))
    sizes, targets = reference_targets(rows, weights)
    word_counts = Counter()
    actual = sorted(queries.source_mix(spark, data_dir).collect())
    for (doc_id, text, source), row in zip(rows, actual, strict=True):
        assert row[:3] == (doc_id, len(split_into_words(text)), sizes[source])
        assert row.target == pytest.approx(float(targets[source]), rel=1e-12)
        assert 0 <= row.taken <= 3 * row.size
        word_counts[source] += row.taken
    assert word_counts.total() == sizes.total()
    assert all(
        abs(word_counts[source] - targets[source]) <= len(targets) / 2
        for source in targets
    )


def test_shards_contain_scheduled_words_in_order(spark, tmp_path):
    rows = corpus() + [(doc_id, text, "fair") for doc_id, text in edge_case_rows()]
    rows += [
        (doc_id, text, "tiny")
        for doc_id, text in [*edge_case_rows()[:-1], (8000, " a\t b \n")]
    ]
    conflicting_cols = {
        name: F.lit(name)
        for name in ("position", "start", "length", "shard", "text_key")
    }
    docs = create_df(spark, SCHEMA, rows).withColumns(conflicting_cols)
    mix = mix_sources(docs, create_weights_df(spark, WEIGHTS.items()), share=0.1)
    mix.write_shards(docs, str(tmp_path / "mix"), shard_words=1000)

    files = {
        int(file.parent.name[6:]): file
        for file in tmp_path.glob("mix/shard=*/*.parquet")
    }
    shards = {
        shard_id: pq.ParquetFile(files[shard_id]).read().to_pylist()
        for shard_id in sorted(files)
    }
    assert all(
        row["position"] // 1000 == shard_id
        for shard_id in shards
        for row in shards[shard_id]
    )
    segments = [row for shard_rows in shards.values() for row in shard_rows]
    assert [tuple(row.values())[:-1] for row in segments] == collect_sorted_rows(
        mix.schedule
    )

    text_by_hash = dict(docs.select(F.xxhash64("text"), "text").collect())
    n_partial = 0
    for row in segments:
        full_text = text_by_hash[row["text_key"]]
        assert (
            split_into_words(row["text"])
            == split_into_words(full_text)[row["start"] :][: row["length"]]
        )
        assert row["text"] in full_text
        assert (row["text"] == full_text) == (
            row["length"] == len(split_into_words(full_text))
        )
        n_partial += row["text"] != full_text
    assert n_partial and [row["text"] for row in segments].count(" a\t b \n") == 3


def test_empty_mix_writes_no_shards(spark, tmp_path):
    docs = create_df(spark, SCHEMA, [(1, None, "big"), (2, "", "big")])
    mix_sources(docs, create_weights_df(spark, WEIGHTS.items())).write_shards(
        docs, str(tmp_path / "mix")
    )
    assert not list(tmp_path.glob("mix/shard=*"))
