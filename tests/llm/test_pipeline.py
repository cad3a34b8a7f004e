"""End-to-end pipeline and empty-input query tests. The low-quality text and password are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import queries
from riskloom.scratch import materialize
from tests.frames import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    split_into_words,
)


def write_table(directory, name, **columns):
    pq.write_table(pa.table(columns), directory / f"{name}.parquet")


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory):
    directory = tmp_path_factory.mktemp("no_rows")
    ids = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    write_table(
        directory, "documents", doc_id=ids, text=texts, lang=texts, source=texts
    )
    write_table(directory, "labels", doc_id=ids, quality=ids, toxic=ids)
    write_table(
        directory,
        "embeddings",
        vec_id=ids,
        embedding=pa.array([], pa.list_(pa.float32())),
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(21)
    texts = {n: random_text(rng, 200) for n in range(60)}
    low_quality_texts = {
        n: random_text(rng, 90).replace(" ", "### ") for n in range(100, 130)
    }
    passage = " ".join(texts[2].split()[:55])
    texts |= {
        200: texts[1],
        201: f"{texts[1]} more",
        202: f"{random_text(rng, 99)}\n{passage}",
    }
    texts |= {203: f"{random_text(rng, 200)} password=madeup12345"}
    labelled_ids = [*range(50), *range(100, 125)]
    write_table(
        tmp_path,
        "labels",
        doc_id=labelled_ids,
        quality=[int(n < 100) for n in labelled_ids],
    )
    extra_columns = "n_chars", "kept", "start", "secrets", "a.b"
    docs = documents(
        spark,
        [*texts.items(), *low_quality_texts.items(), *edge_case_rows()],
        *extra_columns,
    )

    input_columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == input_columns
        rows_by_stage[name] = [
            row
            for row in collect_sorted_rows(docs, "doc_id", "text")
            if row[0] is not None
        ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))

    ids_by_stage = {
        name: [doc_id for doc_id, _ in rows] for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality_rules"] == [*texts, 9004, 9004, 9005, 9005, 2**40]
    assert ids_by_stage["near_dedup"] == [*range(60), 202, 203, 9004, 9005, 9005, 2**40]
    trimmed_rows = set(rows_by_stage["substring_dedup"]) - set(
        rows_by_stage["near_dedup"]
    )
    assert trimmed_rows == {(202, texts[202].removesuffix(passage))}
    redacted_rows = set(rows_by_stage["secret_scan"]) - set(
        rows_by_stage["substring_dedup"]
    )
    assert redacted_rows == {
        (203, texts[203].replace("password=madeup12345", "[REDACTED]"))
    }
    assert docs.filter(
        "n_chars <> length(text) OR kept <> 'kept' OR start <> 'start'"
    ).isEmpty()
    packed_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(pieces.filter("start = 0"), "doc_id")
    ]
    assert packed_ids == [None, *ids_by_stage["near_dedup"]]


@pytest.mark.parametrize(
    ("name", "keep"),
    [
        (
            "quality_rules",
            lambda rows: [row for row in rows if len(split_into_words(row[1])) >= 50],
        ),
        ("near_dedup", set),
        ("substring_dedup", list),
        ("secret_scan", list),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(spark, no_rows, name, keep):
    docs = documents(spark, edge_case_rows(), "count", "text_key")
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, no_rows))
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, "count", "text_key", None) for row in keep(edge_case_rows())
    )


def test_packing_stage_handles_edge_cases_in_isolation(spark, no_rows):
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, edge_case_rows(), "ids"), no_rows
    )
    packed_rows = collect_sorted_rows(
        pieces.filter("start = 0"), "doc_id", "doc_tokens"
    )
    assert [row[:1] for row in packed_rows] == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    assert [doc_id for doc_id, n_tokens in packed_rows if n_tokens == 1] == [
        None,
        9001,
        9002,
    ]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.document_quality,
        queries.packed_pieces,
        queries.secrets,
        queries.personal_data,
        queries.sentence_pieces,
        queries.toxicity,
        queries.nearest_vectors,
        queries.token_counts,
        queries.source_mix,
        queries.collocations,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
