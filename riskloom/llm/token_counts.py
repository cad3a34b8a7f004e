"""Count tokens per document in flat, unindexed token files by scanning for separators.

Each file contains only little-endian ids, with an end-of-document id after each document. Tasks
scan blocks for that id in parallel. A prefix scan over small per-block summaries then computes the
number of documents before each block and the start offset of its first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import to_lists
from riskloom.llm.documents import get_shuffle_partitions, working_table
from riskloom.llm.shared_files import open_uri
from riskloom.sources.folders import Folder

# URI schemes for which Arrow supports range reads.
_RANGED_SCHEMES = {"file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss"}
_BLOCKS_SCHEMA = "file string, block long, n_ids long, ends array<long>"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_bytes: int = 2,
    block_ids: int = 4 << 20,
) -> DataFrame:
    """Return one row per document in the token files at ``path`` (a file, folder or glob).

    The columns are ``file``, ``document`` and ``start`` (the document's zero-based index and token
    offset in that file), ``n_tokens`` (excluding the separator) and ``terminated``.

    Consecutive separators delimit an empty document. Ids after a file's last separator form an
    unterminated document; documents never span files. Empty files produce no rows, and a truncated
    trailing id is ignored. A document may span any number of blocks, and ``block_ids`` does not
    affect the result. Mount tables are resolved. On file systems that Arrow does not support, each
    file is scanned by a single task, and Spark rejects files over 2 GB.
    """
    if id_bytes not in (2, 4) or not 0 <= separator < 256**id_bytes or block_ids < 1:
        raise ValueError(
            "ids have 2 or 4 bytes, the separator is one, and a block holds some"
        )
    binary_files = (
        spark.read.format("binaryFile").load(path).filter(F.col("length") >= id_bytes)
    )
    files = binary_files.withColumn("file", F.col("_metadata.file_path"))
    id_dtype = np.dtype(f"<u{id_bytes}")
    block_bytes = block_ids * id_bytes

    def scan_block(
        file: str, block: int, n_ids: int, data: bytes | memoryview
    ) -> pa.RecordBatch:
        ids = np.frombuffer(data, id_dtype, len(data) // id_bytes)
        ends = np.flatnonzero(ids == separator) + block * block_ids
        if block * block_ids + len(ids) == n_ids and ids[-1] != separator:
            ends = np.append(ends, n_ids)
        ends_col = to_lists(ends, np.array([0, len(ends)]))
        return pa.record_batch(
            {"file": [file], "block": [block], "n_ids": [n_ids], "ends": ends_col}
        )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            folder, _, file_name = row["file"].rpartition("/")
            file_system, file_path = open_uri(f"{folder_uris[folder]}/{file_name}")
            with file_system.open_input_file(file_path) as source:
                yield scan_block(
                    **row, data=source.read_at(block_bytes, row["block"] * block_bytes)
                )

    def scan_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, content in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            data = memoryview(content.as_buffer())
            for block, start in enumerate(
                range(0, len(data) - id_bytes + 1, block_bytes)
            ):
                yield scan_block(
                    file.as_py(),
                    block,
                    len(data) // id_bytes,
                    data[start:][:block_bytes],
                )

    folders = files.select(F.regexp_replace("file", "/[^/]*$", "")).distinct().collect()
    folder_uris = {
        folder: Folder(spark, unquote(folder)).resolved() for (folder,) in folders
    }
    if all(urlsplit(uri).scheme in _RANGED_SCHEMES for uri in folder_uris.values()):
        splits = files.selectExpr("file", f"length DIV {id_bytes} AS n_ids").withColumn(
            "block", F.expr(f"explode(sequence(0, (n_ids - 1) DIV {block_ids}))")
        )
        partitioned = splits.repartition(get_shuffle_partitions(spark), "file", "block")
        blocks = partitioned.mapInArrow(scan_ranges, _BLOCKS_SCHEMA)
    else:
        blocks = files.select("file", "content").mapInArrow(
            scan_whole_files, _BLOCKS_SCHEMA
        )
    return _blocks_to_documents(working_table(blocks.filter("size(ends) > 0")))


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    """Explode per-block ``ends`` offsets into one row per document, across block boundaries."""
    window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.selectExpr(
        "file", "block", "size(ends) AS n", "array_max(ends) AS last"
    )
    block_offsets = summaries.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last").over(window), F.lit(-1)).alias("end_before"),
    )
    bounds = F.expr(
        "transform(ends, (end, i) -> struct(IF(i = 0, end_before, ends[i - 1]) + 1 AS start, end))"
    )
    documents = blocks.join(block_offsets, ["file", "block"]).select(
        "file", "n_ids", "n_before", F.posexplode(bounds).alias("number", "bounds")
    )
    return documents.selectExpr(
        "file",
        "n_before + number AS document",
        "bounds.start",
        "bounds.end - bounds.start AS n_tokens",
        "bounds.end < n_ids AS terminated",
    )
