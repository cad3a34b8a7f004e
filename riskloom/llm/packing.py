"""Pack documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a low-dimensional point. A range sort on that
point's Hilbert key places similar documents next to each other. The sorted documents are then
concatenated into one token stream and split into sequences, so only the last one needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal
from riskloom.llm.arrays import (
    from_blobs,
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_blobs,
)
from riskloom.llm.batches import get_worker_cached, slice_batches
from riskloom.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    get_shuffle_partitions,
    working_table,
)
from riskloom.llm.hilbert import hilbert_keys
from riskloom.llm.token_ids import TokenEncoder
from riskloom.llm.word_cache import read_vocabulary

_ENCODED_SCHEMA = (
    "doc_id long, text_key long, curve_key long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


@dataclass(frozen=True)
class CurveProjection:
    """Random sign projection of token counts from ``2 ** hash_bits`` buckets to ``dimensions``.

    The projection is not fitted to the data, so a document has the same key in every corpus.
    """

    dimensions: int = 6
    hash_bits: int = 10
    seed: int = 0

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n_docs = len(offsets) - 1
        n_buckets = 1 << self.hash_bits
        flat_indices = np.repeat(np.arange(n_docs) * n_buckets, np.diff(offsets))
        flat_indices += ids.view(np.uint32) * np.uint32(0x9E3779B1) >> (
            32 - self.hash_bits
        )
        counts = np.bincount(flat_indices, minlength=n_docs * n_buckets).reshape(
            n_docs, n_buckets
        )
        # The square root downweights frequent tokens. Flooring keeps sums exact for any batching.
        vectors = np.floor(np.sqrt(256 * counts))
        hashes = mix(
            np.arange(n_buckets * self.dimensions, dtype=np.uint64) + (self.seed << 32)
        )
        signs = np.where(hashes & 1, 1.0, -1.0).reshape(n_buckets, self.dimensions)
        points = (
            vectors
            @ signs
            / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        )
        # Coordinates are roughly standard normal, so tanh spreads them evenly over the grid.
        bits = min(63 // self.dimensions, 20)
        grid_coords = (np.tanh(0.85 * points) + 1) / 2 * ((1 << bits) - 1)
        return hilbert_keys(np.rint(grid_coords), bits)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    curve: CurveProjection = CurveProjection(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece within a sequence.

    Each document is encoded with the ``tokenizers`` file and terminated by ``end_id``, for a total
    of ``doc_tokens`` tokens. A piece holds ``length`` of them from ``start``, as little-endian
    32-bit ``ids``, at ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0 and
    have no gaps.

    Every row is packed, including duplicate rows and rows with a null ``doc_id``. A null or empty
    text becomes just ``end_id``, and a long text spans multiple sequences. Ties on ``curve_key``
    are broken by ``doc_id``, so the result doesn't depend on the partitioning. Other columns are
    ignored.
    """
    if sequence_length < 1 or not 0 <= end_id < 1 << 32:
        raise ValueError(
            "sequences need a length, and end_id must be an unsigned 32-bit number"
        )
    tokenizer_definition = read_vocabulary(tokenizer)
    max_token_id = max(
        get_worker_cached(TokenEncoder, tokenizer_definition).n_ids - 1, end_id
    )
    storage_dtype = np.uint16 if max_token_id < 1 << 16 else np.uint32

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_cached(TokenEncoder, tokenizer_definition)
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            lengths = np.diff(offsets) + 1
            terminated_ids = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "curve_key": curve.keys(ids, offsets),
                    "doc_tokens": lengths,
                    "ids": to_blobs(terminated_ids, lengths_to_offsets(lengths)),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield _split_into_pieces(
                batch, from_blobs(batch["ids"], storage_dtype)[0], sequence_length
            )

    encoded_df = select_keyed_texts(docs).mapInArrow(encode_batches, _ENCODED_SCHEMA)
    encoded_df = working_table(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )
    return encoded_df.join(
        _with_token_positions(encoded_df.drop("ids")), "row"
    ).mapInArrow(split_documents, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids`` plus its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concat_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concat_ids, 4 * sequence_length, F.lit(padding_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select("sequence_id", padded_ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def _with_token_positions(encoded_df: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``position``, the number of tokens before it in curve order.

    The range partitioning is materialized because its boundaries are sampled and both passes must
    see the same ones. Only one total per partition is collected to the driver.
    """
    order_by = ["curve_key", *ROW_KEY, "row"]
    partitioned_df = encoded_df.repartitionByRange(
        get_shuffle_partitions(encoded_df.sparkSession), *order_by
    )
    partitioned_df = working_table(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range").sum("doc_tokens").collect())
    sizes = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    partition_offset = array_literal(accumulate(sizes, initial=0), "long")[
        F.col("range")
    ]
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*order_by)
    )
    return partitioned_df.select(
        "row",
        (partition_offset + running_total - F.col("doc_tokens")).alias("position"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, ids: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
    first_sequence_ids = doc_starts // sequence_length
    piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
    doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": (doc_ends - doc_starts)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": batch["curve_key"].take(doc_indices),
            "ids": to_blobs(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
    )
