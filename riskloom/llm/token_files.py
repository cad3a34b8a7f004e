"""Write a corpus as flat token files for model training, and count the tokens per document."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import get_worker_cached, slice_batches
from riskloom.llm.documents import select_keyed_texts, working_table
from riskloom.llm.shared_files import open_uri, create_shared_folder
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_ids import TokenEncoder
from riskloom.llm.word_cache import read_vocabulary


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, separator: int, id_bytes: int = 2
) -> DataFrame:
    """Write each document's token ids, followed by ``separator``, to one new file per task.

    Returns a manifest mapping ``doc_id`` to file ``name`` and ``document`` index, without lengths.
    Read only the files in the manifest, since failed task attempts leave orphaned files behind.

    Every row is written, including duplicates and rows with a null ``doc_id``. Null or empty text
    produces only the separator, and long text is not truncated. Special-token strings are encoded
    as plain text, and text that encodes to the separator is an error. Other columns are ignored.
    """
    tokenizer_json = read_vocabulary(tokenizer)
    id_dtype = f"<u{id_bytes}"
    if (
        max(get_worker_cached(TokenEncoder, tokenizer_json, True).n_ids - 1, separator)
        >= 256**id_bytes
    ):
        raise ValueError(f"the ids don't fit in {id_bytes} bytes")
    uri = create_shared_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_cached(TokenEncoder, tokenizer_json, True)
        file_name = f"{uuid.uuid4().hex}.bin"
        n_written = 0
        file_system, path = open_uri(f"{uri}/{file_name}")
        with file_system.open_output_stream(path) as file:
            for rows in slice_batches(batches, "text"):
                ids, offsets = encoder.encode(rows["text"])
                if separator in ids:
                    raise ValueError(
                        f"the separator {separator} is the id of ordinary text"
                    )
                file.write(np.insert(ids.astype(id_dtype), offsets[1:], separator))
                indices = np.arange(n_written, n_written + len(rows))
                n_written += len(rows)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "name": [file_name] * len(rows),
                        "document": indices,
                    }
                )

    manifest = select_keyed_texts(docs).mapInArrow(
        write_partition, "doc_id long, name string, document long"
    )
    return working_table(manifest)


def count_written_tokens(
    manifest: DataFrame, folder: str, separator: int, id_bytes: int = 2
) -> DataFrame:
    """Join a ``write_token_files`` manifest to the token counts scanned from ``folder``."""
    counts = count_tokens(manifest.sparkSession, folder, separator, id_bytes)
    counts_with_name = counts.withColumn("name", F.substring_index("file", "/", -1))
    return manifest.join(counts_with_name, ["name", "document"]).select(
        "doc_id", *counts.columns
    )
