import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.word_cache import read_vocabulary
from tests.frames import collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, sort_rows

SEPARATOR = 0x0101


def write_files(folder, id_bytes):
    """Write binary token files and return the rows expected from scanning them."""
    rng = random.Random(7)
    folder.mkdir()
    files = {
        "a.bin": ([0, 0, 15, 16, 15, 700, *(rng.randint(0, 40) for _ in range(60))], 0),
        "b.bin": ([3], 45),
        "c.bin": ([], 16),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, tail) in files.items():
        ids = []
        for doc_index, length in enumerate([*lengths, tail] if tail else lengths):
            expected.append(
                (name, doc_index, len(ids), length, doc_index < len(lengths))
            )
            # When adjacent, these two IDs contain the separator's bytes at an unaligned offset.
            ids += rng.choices([0x0100, 0x0001], k=length) + [SEPARATOR] * (
                doc_index < len(lengths)
            )
        trailing_byte = b"\x01" * (name == "b.bin")
        (folder / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + trailing_byte
        )
    return expected


def collect_scan_rows(counts):
    return collect_sorted_rows(
        counts.withColumn("file", F.substring_index("file", "/", -1))
    )


@pytest.mark.parametrize(("id_bytes", "block_ids"), [(2, 16), (4, 100_000)])
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_bytes, block_ids):
    expected = write_files(tmp_path / "token files", id_bytes)
    counts = count_tokens(
        spark, str(tmp_path / "token files"), SEPARATOR, id_bytes, block_ids
    )
    assert collect_scan_rows(counts) == expected


@pytest.mark.parametrize("schemes", [{"file"}, set()])
def test_reads_viewfs_paths_with_and_without_range_reads(
    spark, configure, tmp_path, monkeypatch, schemes
):
    monkeypatch.setattr("riskloom.llm.token_counts._RANGED_SCHEMES", schemes)
    expected = write_files(tmp_path / "tokens", 2)
    configure(
        f"fs.viewfs.mounttable.corpus{len(schemes)}.link./data", tmp_path.as_uri()
    )
    counts = count_tokens(
        spark, f"viewfs://corpus{len(schemes)}/data/tokens", SEPARATOR, 2, 16
    )
    assert collect_scan_rows(counts) == expected


def test_empty_folder_returns_no_documents(spark, tmp_path):
    assert collect_scan_rows(count_tokens(spark, str(tmp_path), SEPARATOR)) == []


def test_rejects_separator_outside_token_id_range(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, str(tmp_path), 70_000)


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (1, "spelled <|endoftext|> out")], []]
)
def test_query_matches_tokenizer_counts_with_viewfs_scratch_dir(
    spark, tmp_path, monkeypatch, rows
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_table = f"scratch{len(rows)}"
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "riskloom.scratch._shared_root", lambda _: f"viewfs://{mount_table}/shared"
    )
    documents(spark, rows, "name", "document").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    expected = (
        (doc_id, len(tokenizer.encode(text or "")), True) for doc_id, text in rows
    )
    assert collect_sorted_rows(queries.token_counts(spark, str(tmp_path))) == sort_rows(
        expected
    )
