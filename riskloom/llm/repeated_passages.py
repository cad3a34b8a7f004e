"""Substring deduplication by level-wise doubling.

A long window can only repeat if all the shorter windows in it do. The first level therefore scans
every short window in the corpus and keeps only the passages made of repeated windows. Each later
level rescans those candidates with twice the window length, until no candidates remain or the
target length is reached.

Each level processes blocks of a few megabytes of text. A block sends one four-byte request per
distinct window, which prevents very common passages from causing skew. Fingerprint buckets respond
with one flag per request, in request order, so positions never need to be shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import HashGroups, to_blobs, to_structs, true_runs
from riskloom.llm.batches import apply_in_slices
from riskloom.llm.documents import (
    ROW_KEY,
    deduplicate_texts,
    temp_column_name,
    with_struct_fields,
    join_sparse_results,
    join_results,
    working_table,
)
from riskloom.llm.inquiries import MAX_DIRECT_BLOCKS, BucketExchange, Records
from riskloom.llm.words import WordBatch

_PASSAGES_SCHEMA = "doc_id long, text_key long, start long, n_words long, text string"
_TRIMMED_SCHEMA = "text string, n_words long, n_removed long"


@dataclass(frozen=True)
class BlockConfig:
    """A task processes ``n_bytes`` of text at a time. With more than ``max_direct`` blocks, requests
    are routed to buckets through ``BucketExchange`` relays. Neither setting affects results.
    """

    n_bytes: int = 4 << 20
    max_direct: int = MAX_DIRECT_BLOCKS

    def count(self, passages: DataFrame) -> int:
        return (
            1
            + (passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            // self.n_bytes
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int | None = None,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that also occurs in a document with a
    smaller ``doc_id``. Windows are matched against the original input, before any removal.

    Words are split on ASCII whitespace and compared, without normalization, by a 96-bit window
    fingerprint. Each repeated span is removed from ``text``, from its first word to its last, and
    the rest is unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``repeats``, the
    ``start`` and ``n_words`` of each run of repeated windows. ``seed_words`` is the initial window
    length and defaults to a quarter of ``min_words``. Neither it nor ``blocks`` affects the result.

    Null, empty and short texts are unchanged. Rows with a null ``doc_id`` are unchanged and excluded
    from matching. Repeats within one ``doc_id``, such as duplicate rows, do not match each other.
    A task holds one block in memory, plus the longest text.
    """
    marked = join_results(
        docs, _find_repeated_spans(docs, "repeats", min_words, seed_words, blocks)
    )
    marked = marked.withColumn("repeats", F.coalesce("repeats", F.array()))
    return with_struct_fields(
        marked,
        apply_in_slices(
            _remove_spans, _TRIMMED_SCHEMA, F.col("text").cast("string"), "repeats"
        ),
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int | None = None,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Deduplicate texts like ``remove_repeated_passages``, but add no columns and drop rows whose
    words were all removed. Rows that had no words are kept."""
    temp_col = temp_column_name()
    marked = join_sparse_results(
        docs, _find_repeated_spans(docs, temp_col, min_words, seed_words, blocks)
    )
    trimmed = F.array(
        apply_in_slices(
            _remove_spans, _TRIMMED_SCHEMA, F.col("text").cast("string"), temp_col
        )
    )
    # A plain DataFrame filter would make Spark evaluate the UDF twice for each text.
    retained = F.filter(
        trimmed, lambda row: (row["n_removed"] < row["n_words"]) | (row["n_words"] == 0)
    )
    rows = marked.withColumn(temp_col, F.explode(retained))
    return rows.withColumn("text", F.col(temp_col)["text"]).drop(temp_col)


def longest_repeats(
    docs: DataFrame, seed_words: int = 8, blocks: BlockConfig = BlockConfig()
) -> DataFrame:
    """Add ``repeat_words``, the largest doubled window length at which a row appears to match
    another, or 0 if there is no match. Useful for tuning ``min_words``.

    Doubling continues until no candidates remain. About one window in ten thousand passes a level
    through a collision of its short fingerprint, so the result may be an overestimate.
    """
    levels = [
        candidates.select(*ROW_KEY, F.lit(length).alias("length"))
        for length, candidates in _iter_doubling_levels(
            _initial_passages(docs), seed_words, None, blocks
        )
    ]
    longest = (
        reduce(DataFrame.union, levels)
        .groupBy(*ROW_KEY)
        .max("length")
        .toDF(*ROW_KEY, "repeat_words")
    )
    return join_results(docs, longest).fillna(0, ["repeat_words"])


def _find_repeated_spans(
    docs: DataFrame,
    output_col: str,
    min_words: int,
    seed_words: int | None,
    blocks: BlockConfig,
) -> DataFrame:
    seed_words = seed_words or max(2, math.ceil(min_words / 4))
    candidates = _initial_passages(docs)
    for _, remaining in _iter_doubling_levels(
        candidates, seed_words, min_words, blocks
    ):
        candidates = remaining
    final_level = _DoublingLevel(
        min_words, min_words, blocks.count(candidates), blocks.max_direct, decisive=True
    )
    spans = F.sort_array(F.collect_set(F.struct("start", "n_words"))).alias(output_col)
    return working_table(final_level.apply(candidates).groupBy(*ROW_KEY).agg(spans))


def _initial_passages(docs: DataFrame) -> DataFrame:
    # Deduplicate first to avoid skew: all copies of a row would hash to the same block.
    texts = deduplicate_texts(docs.filter("doc_id IS NOT NULL")).filter("text <> ''")
    return texts.withColumn("start", F.lit(0).cast("long"))


def _iter_doubling_levels(
    passages: DataFrame, length: int, target_length: int | None, blocks: BlockConfig
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length below ``target_length`` and the candidate passages that remain."""
    while target_length is None or length < target_length:
        level = _DoublingLevel(
            length, target_length or length, blocks.count(passages), blocks.max_direct
        )
        passages = working_table(level.apply(passages))
        yield length, passages
        if passages.isEmpty():
            return
        length *= 2


@dataclass(frozen=True)
class _DoublingLevel:
    """Trims passages to their runs of repeated windows that cover at least ``shortest`` words.

    Intermediate levels keep a window if its 32-bit tag matches one from any other document in its
    bucket. The final (``decisive``) level compares 64 more bits and requires a match in a document
    with a smaller id.
    """

    length: int
    shortest: int
    n_blocks: int
    max_direct_blocks: int
    decisive: bool = False

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError("a window has at least two words")

    def apply(self, passages: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64(*ROW_KEY), F.lit(self.n_blocks)).alias("block")
        blocks = passages.select(block, *ROW_KEY, "start", "text").groupBy("block")
        requests = blocks.applyInArrow(
            lambda rows: self._ask(rows), self._inquiry.schema
        )
        responses = self._inquiry.answers(requests, self._judge)
        cogrouped = blocks.cogroup(responses.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda rows, response_rows: self._trim(rows, response_rows),
            _PASSAGES_SCHEMA,
        )

    @property
    def _inquiry(self) -> BucketExchange:
        extra_fields = (
            {"hashes": np.uint64, "first_docs": np.int64} if self.decisive else {}
        )
        fields = {"tags": np.uint32, **extra_fields}
        return BucketExchange(
            fields, self.n_blocks, self.max_direct_blocks, rank="first_docs"
        )

    def _ask(self, block: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, self)
        records = {name: getattr(windows, name) for name in self._inquiry.fields}
        return self._inquiry.questions(
            block["block"][0].as_py(), windows.buckets, records
        )

    def _judge(self, windows: Records) -> np.ndarray:
        if self.decisive:
            groups = HashGroups(windows["hashes"], windows["tags"])
            first_docs = windows["first_docs"]
            return first_docs > groups.spread(groups.reduce(np.minimum, first_docs))
        groups = HashGroups(windows["tags"])
        return groups.spread(groups.sizes > 1)

    def _trim(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, self)
        words, groups = windows.words, windows.groups
        cross_block_match = BucketExchange.flags(responses)
        repeated = np.zeros(len(words), bool)
        if self.decisive:
            local_match = windows.docs > groups.spread(windows.first_docs)
            repeated[windows.starts] = local_match | groups.spread(cross_block_match)
        else:
            local_match = groups.reduce(np.maximum, windows.docs) > windows.first_docs
            repeated[windows.starts] = groups.spread(local_match | cross_block_match)

        starts, ends = true_runs(repeated)
        sizes = ends - starts + self.length - 1
        starts = starts[sizes >= self.shortest]
        sizes = sizes[sizes >= self.shortest]
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        texts = words.texts.slices(words.starts[starts], words.ends[starts + sizes - 1])
        return pa.table(
            {
                **{name: block[name].take(row_indices) for name in ROW_KEY},
                "start": block["start"].to_numpy()[row_indices]
                + starts
                - words.offsets[row_indices],
                "n_words": sizes,
                "text": pa.array(texts, pa.string()),
            }
        )


class _BlockWindows:
    """A block's windows, with the distinct ones ordered independently of the input row order."""

    def __init__(self, block: pa.Table, level: _DoublingLevel) -> None:
        self.words = WordBatch(block["text"])
        self.starts = np.flatnonzero(self.words.remaining >= level.length)
        self.docs = np.repeat(block["doc_id"].to_numpy(), self.words.counts)[
            self.starts
        ]
        hashes = self.words.window_hashes(level.length)[self.starts]
        buckets = (hashes >> 32) * level.n_blocks >> 32
        if level.decisive:
            tags = self.words.window_hashes(level.length, salt=1)[self.starts].astype(
                np.uint32
            )
            self.groups = HashGroups(hashes, tags)
        else:
            tags = hashes.astype(np.uint32)
            self.groups = HashGroups(buckets << 32 | tags)
        distinct = self.groups.first
        self.buckets = buckets[distinct]
        self.hashes = hashes[distinct]
        self.tags = tags[distinct]
        self.first_docs = self.groups.reduce(np.minimum, self.docs)


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    words = WordBatch(texts)
    data = words.texts.bytes
    offsets = words.texts.offsets
    spans = repeats.flatten()
    row_indices = pc.list_parent_indices(repeats).to_numpy()
    starts = words.offsets[row_indices] + spans.field("start").to_numpy()
    removed_words = np.zeros(len(words), bool)
    removed_bytes = np.zeros(len(data), bool)
    for start, end in zip(
        starts, starts + spans.field("n_words").to_numpy(), strict=True
    ):
        removed_words[start:end] = True
        removed_bytes[words.starts[start] : words.ends[end - 1]] = True
    trimmed = to_blobs(
        data[~removed_bytes],
        offsets - np.searchsorted(np.flatnonzero(removed_bytes), offsets),
    )
    return to_structs(
        text=pc.if_else(texts.is_valid(), trimmed.view(pa.string()), None),
        n_words=words.counts,
        n_removed=np.diff(
            np.searchsorted(np.flatnonzero(removed_words), words.offsets)
        ),
    )
