"""Batch tokenization with a word-level cache, so that only cache misses reach the tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np

from riskloom.llm.arrays import HashGroups, lengths_to_offsets, concat_ranges
from riskloom.llm.words import TextBatch


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving a relative path against TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WordCache:
    """A fixed-size cache from a word's 64-bit hash to its token ids, cleared when full."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        slot_bits: int = 21,
    ) -> None:
        self._encode = encode
        self._shift = 64 - slot_bits
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._capacity = 4 << slot_bits
        self._ids = np.empty(self._capacity, np.int32)
        self._used = 0

    def encode(
        self, texts: TextBatch, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets. ``is_word_start`` marks each word's first byte."""
        if self._used > self._capacity * 7 // 8:
            self._slots.fill(0)
            self._used = 0
        bounds = np.append(is_word_start, True)
        bounds[texts.offsets] = True
        bounds = np.flatnonzero(bounds)
        hashes = texts.hash_spans(bounds[:-1], bounds[1:])
        slots = (hashes >> self._shift).view(np.int64)
        entries = self._slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        miss_groups = HashGroups(hashes[misses])
        new_idx = misses[miss_groups.first]
        new_entries = self._store(
            hashes[new_idx],
            self._encode(texts.slices(bounds[new_idx], bounds[new_idx + 1])),
        )
        self._slots[slots[new_idx]] = new_entries
        entries[misses] = miss_groups.spread(new_entries)

        ids = self._ids.take(concat_ranges(entries["start"], entries["length"]))
        return (
            ids,
            lengths_to_offsets(entries["length"])[
                np.searchsorted(bounds, texts.offsets)
            ],
        )

    def _store(
        self, hashes: np.ndarray, encoded: Sequence[Sequence[int]]
    ) -> np.ndarray:
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.int32
        )
        self._used = offsets[-1]
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["start"], entries["length"] = (
            hashes,
            offsets[:-1],
            lengths,
        )
        return entries
