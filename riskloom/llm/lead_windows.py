"""Count the n-gram window starting at each word of a corpus, without a Spark row per window.

A window is a word plus its lead columns: the following words in its text segment, padded past the
end of the segment. Every shorter phrase is therefore a window prefix and needs no separate count.

Map tasks pre-aggregate the windows in a block of text and pack them into one row per bucket and
language. Windows are hash-partitioned by their first word, or by a longer prefix if that is a hot
key. Most windows are rare, so each bucket replaces their words with padding from the position where
the prefix becomes rare, which preserves the total of every frequent prefix.
"""

from __future__ import annotations

import math
import string
import typing
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    from_blobs,
    mix,
    lengths_to_offsets,
    run_offsets,
    to_blobs,
    whole,
)
from riskloom.llm.batches import slice_batches
from riskloom.llm.documents import working_table
from riskloom.llm.words import TextBatch, WordBatch

PADDING = ""

_BREAKS = ".,;:!?\n\v\f\r"
_NORMALIZED = bytes.maketrans(
    (string.ascii_uppercase + _BREAKS).encode(),
    (string.ascii_lowercase + "\n" * len(_BREAKS)).encode(),
)
_PARCELS = "bucket long, lang string, windows binary, counts binary"
_BLOCK_BYTES = 4 << 20
_MERGE_BYTES = 32 << 20
# Bytes of text sampled per bucket, and the sample count that indicates about a tenth of a bucket.
_SAMPLE_BYTES, _HOT_HITS = 8192, 128
_MAX_HOT = 1 << 20


def count_windows(
    texts: DataFrame, width: int, min_count: int, bucket_bytes: int
) -> DataFrame:
    """Count the windows in ``text``, returning ``lang``, words ``w1`` to ``w<width>`` and ``count``.

    A window may appear in several rows. A language's counts sum to its total word count. The counts
    of windows with a given prefix sum to that prefix's frequency if it is at least ``min_count``, and
    to less than ``min_count`` otherwise. One bucket is used per ``bucket_bytes`` of text.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(math.ceil(n_bytes / bucket_bytes), 1)
    hot_prefixes = _find_hot_prefixes(texts, width, bucket_bytes)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BLOCK_BYTES):
            yield WindowCounts.of_texts(batch, width).parcels(hot_prefixes, n_buckets)

    # Spark infers the UDF type from these type hints and only recognises typing.Iterator.
    def merge_partial_counts(
        batches: typing.Iterator[pa.RecordBatch],
    ) -> typing.Iterator[pa.RecordBatch]:
        buffer, unmerged_bytes = [], 0
        for batch in batches:
            buffer.append(pa.record_batch(batch.columns, batch.column_names))
            unmerged_bytes += batch.nbytes
            if unmerged_bytes > max(_MERGE_BYTES, buffer[0].nbytes):
                buffer = [
                    WindowCounts.of_parcels(buffer, width).parcels(hot_prefixes, 1)
                ]
                unmerged_bytes = 0
        yield WindowCounts.of_parcels(buffer, width).padded_where_rare(
            hot_prefixes, min_count
        ).rows()

    word_cols = [f"w{position}" for position in range(1, width + 1)]
    schema = ", ".join(
        ["lang string", *(f"{name} binary" for name in word_cols), "count long"]
    )
    window_counts = (
        texts.mapInArrow(emit_partial_counts, _PARCELS)
        .groupBy("bucket")
        .applyInArrow(merge_partial_counts, schema)
    )
    return window_counts.withColumns(
        {name: F.rtrim(F.col(name).cast("string")) for name in word_cols}
    )


def _find_hot_prefixes(texts: DataFrame, width: int, bucket_bytes: int) -> np.ndarray:
    """Return sorted hashes of the prefixes that would skew a bucket. They only affect partitioning."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            windows = WindowCounts.of_texts(batch, width - 1)
            for hashes in windows.beginnings():
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "hits": windows.counts}
                )

    sample_probability = (
        F.greatest(F.octet_length("text"), F.lit(_SAMPLE_BYTES)) / bucket_bytes
    )
    sample_counts = texts.filter(F.rand(0) < sample_probability).mapInArrow(
        count_prefixes, "hash long, hits long"
    )
    hot_counts = (
        sample_counts.groupBy("hash")
        .agg(F.sum("hits").alias("hits"))
        .filter(F.col("hits") >= _HOT_HITS)
    )
    top_prefixes = (
        working_table(hot_counts).orderBy(F.desc("hits")).limit(_MAX_HOT).select("hash")
    )
    return np.sort(top_prefixes.toArrow()["hash"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class WindowCounts:
    """Distinct dictionary-encoded windows in sorted order, with their ``counts``.

    The first row of ``ids`` indexes ``langs``, and the other rows index ``words``. Each entry of
    ``words`` ends in a space, and the first is the padding token.
    """

    langs: pa.Array
    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, rows: pa.RecordBatch, width: int) -> WindowCounts:
        raw_texts = TextBatch(rows["text"])
        normalized = np.frombuffer(
            raw_texts.bytes.tobytes().translate(_NORMALIZED), np.uint8
        )
        tokens = WordBatch(to_blobs(normalized, raw_texts.offsets))
        lengths = np.append(0, tokens.ends - tokens.starts)
        words = to_blobs(
            normalized[~tokens.texts.blanks()], lengths_to_offsets(lengths)
        ).dictionary_encode()
        segment_ids = tokens.owner + np.searchsorted(
            np.flatnonzero(normalized == ord("\n")), tokens.starts
        )
        langs = rows["lang"].dictionary_encode()

        ids = np.zeros((1 + width, len(tokens)), np.int32)
        ids[0], ids[1] = (
            langs.indices.to_numpy()[tokens.owner],
            words.indices.to_numpy()[1:],
        )
        for lead in range(1, width):
            ids[1 + lead, :-lead] = ids[1, lead:] * (
                segment_ids[lead:] == segment_ids[:-lead]
            )
        delimited_words = pc.binary_join_element_wise(words.dictionary, b"", b" ")
        return cls(
            langs.dictionary, delimited_words, ids, np.ones(len(tokens), np.int64)
        )._merged()

    @classmethod
    def of_parcels(cls, batches: list[pa.RecordBatch], width: int) -> WindowCounts:
        packed_rows = pa.Table.from_batches(batches)
        data = np.append(
            np.uint8(ord(" ")), from_blobs(packed_rows["windows"], np.uint8)[0]
        )
        word_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        words = to_blobs(data, word_offsets).dictionary_encode()
        langs = whole(packed_rows["lang"]).dictionary_encode()
        counts, offsets = from_blobs(packed_rows["counts"], np.int64)
        lang_ids = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
        ids = np.vstack([lang_ids, words.indices.to_numpy()[1:].reshape(-1, width).T])
        return cls(langs.dictionary, words.dictionary, ids, counts)._merged()

    def beginnings(self) -> Iterator[np.ndarray]:
        """Yield hashes of each window's language and prefix, for one word, two words, and so on."""
        hashes = _hash_strings(self.langs)[self.ids[0]]
        word_hashes = _hash_strings(self.words)
        for word_ids in self.ids[1:]:
            hashes = mix(3 * hashes + word_hashes[word_ids])
            yield hashes

    def parcels(self, hot: np.ndarray, n_buckets: int) -> pa.RecordBatch:
        """Serialize to one row per bucket and language, with the windows' words concatenated."""
        buckets = (self._routes(hot)[0] % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        buckets, ids = buckets[order], self.ids[:, order]
        offsets = run_offsets(buckets, ids[0])
        decoded_words = TextBatch(self.words.take(ids[1:].T.ravel()))
        return pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int64),
                "lang": self.langs.take(ids[0, offsets[:-1]]),
                "windows": to_blobs(
                    decoded_words.bytes, decoded_words.offsets[offsets * (len(ids) - 1)]
                ),
                "counts": to_blobs(self.counts[order], offsets),
            }
        )

    def padded_where_rare(self, hot: np.ndarray, min_count: int) -> WindowCounts:
        """Pad each window from the position where its prefix count falls below ``min_count``.

        Requires a complete bucket, which has exact counts only for prefixes at least as long as
        their partition key.
        """
        ids = self.ids.copy()
        key_lengths = self._routes(hot)[1]
        for position in range(1, len(ids)):
            offsets = run_offsets(*self.ids[: 1 + position])
            prefix_counts = np.repeat(
                np.add.reduceat(self.counts, offsets[:-1]), np.diff(offsets)
            )
            ids[position, (prefix_counts < min_count) & (position >= key_lengths)] = 0
        return replace(self, ids=ids)._merged()

    def rows(self) -> pa.RecordBatch:
        word_cols = {
            f"w{position}": self.words.take(self.ids[position])
            for position in range(1, len(self.ids))
        }
        langs = self.langs.take(self.ids[0])
        return pa.record_batch({"lang": langs, **word_cols, "count": self.counts})

    def _routes(self, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and length of each window's partition key: its shortest non-hot prefix."""
        key_hashes, *longer_prefix_hashes = self.beginnings()
        key_lengths = np.ones(len(key_hashes), np.int8)
        hot_indices = np.arange(len(key_hashes) if len(hot) else 0)
        for prefix_hashes in longer_prefix_hashes:
            current_hashes = key_hashes[hot_indices]
            hot_indices = hot_indices[
                hot.take(np.searchsorted(hot, current_hashes), mode="clip")
                == current_hashes
            ]
            key_hashes[hot_indices] = prefix_hashes[hot_indices]
            key_lengths[hot_indices] += 1
        return key_hashes, key_lengths

    def _merged(self) -> WindowCounts:
        sort_keys = self.ids[0].astype(np.int64)
        for word_ids in self.ids[1:]:
            if (int(sort_keys.max(initial=0)) + 1) * len(self.words) >= 1 << 63:
                sort_keys = np.unique(sort_keys, return_inverse=True)[1]
            sort_keys = sort_keys * len(self.words) + word_ids
        order = np.argsort(sort_keys)
        run_starts = run_offsets(sort_keys[order])[:-1]
        counts = np.add.reduceat(self.counts[order], run_starts)
        return replace(self, ids=self.ids[:, order[run_starts]], counts=counts)


def _hash_strings(values: pa.Array) -> np.ndarray:
    texts = TextBatch(values)
    return texts.hash_spans(texts.offsets[:-1], texts.offsets[1:])
