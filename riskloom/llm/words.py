"""Vectorized splitting and hashing of words and word n-grams for a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from riskloom.llm.arrays import from_blobs, mix, offsets_to_row_indices
from riskloom.llm.batches import apply_in_slices

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_SPAN_BYTES = 6 * _LANE_BYTES
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.bytes, self.offsets = from_blobs(texts, np.uint8)

    def blanks(self) -> np.ndarray:
        """Which bytes separate words: the space, and tab to carriage return."""
        return (self.bytes == 0x20) | ((self.bytes >= 0x09) & (self.bytes <= 0x0D))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return [
            self._padded[start:end].decode(errors="replace") for start, end in spans
        ]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span. Short spans are vectorized, eight bytes at a time."""
        lanes = np.ndarray(len(self.bytes) + 1, "<u8", self._padded, strides=(1,))
        sizes = ends - starts
        first_lanes = lanes[starts] & _LANE_MASKS.take(sizes, mode="clip")
        hashes = mix(sizes.view(np.uint64) * _HASH_MULTIPLIER ^ first_lanes)
        pending = np.flatnonzero(sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_SPAN_BYTES, _LANE_BYTES):
            remaining = sizes[pending] - offset
            lane = lanes[starts[pending] + offset] & _LANE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix(hashes[pending] ^ lane)
            pending = pending[remaining > _LANE_BYTES]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.bytes[starts[span] : ends[span]]
            )
        return hashes

    @cached_property
    def _padded(self) -> bytes:
        return self.bytes.tobytes() + bytes(_LANE_BYTES)


class WordBatch:
    """Whitespace-delimited words, indexed consecutively across all texts in a batch."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.texts = TextBatch(texts)
        is_word_byte = ~self.texts.blanks()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.texts.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hash_spans(self.starts, self.ends)

    def window_hashes(self, length: int, salt: int = 0) -> np.ndarray:
        """Hash the window of ``length`` words starting at each word, truncated at the end of its text."""
        hashes, covered = self.hashes, 1
        while covered < length:
            step = min(covered, length - covered)
            combined = hashes * (_HASH_MULTIPLIER + 2 * salt)
            combined[:-step] += hashes[step:] * (self.remaining[:-step] > step)
            hashes, covered = mix(combined), covered + step
        return hashes


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return apply_in_slices(
        lambda texts: pa.array(WordBatch(texts).counts), "long", text.cast("string")
    )
