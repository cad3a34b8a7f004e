"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.arrays import (
    HashGroups,
    from_blobs,
    mix,
    run_offsets,
    to_blobs,
    to_lists,
    to_structs,
)
from riskloom.llm.words import WordBatch

SKETCH_SCHEMA = "n_shingles long, set_key binary, buckets array<long>, signature binary"

# Number of shingles processed per chunk. Bounds the matrix sizes regardless of text length.
_CHUNK_SIZE = 1024
# Estimates up to this many standard deviations below the threshold are still verified.
_SAFETY_MARGIN = 6


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = WordBatch(pc.ascii_lower(texts))
    hashes = words.window_hashes(shingle_words)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        shingles = np.sort(hashes[start:end][: max(1, end - start - shingle_words + 1)])
        sets.append(shingles[run_offsets(shingles)[:-1]])
    return sets


def intersection_sizes(sets: list[np.ndarray], n_probes: int) -> np.ndarray:
    """Count the shingles that each of the first ``n_probes`` sets shares with every other set."""
    groups = HashGroups(np.concatenate(sets))
    is_shared = groups.sizes > 1
    columns = groups.spread(np.where(is_shared, np.cumsum(is_shared) - 1, -1))
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    order = np.flatnonzero(columns >= 0)
    order = order[np.argsort(columns[order] // _CHUNK_SIZE, kind="stable")]
    rows, columns = rows[order], columns[order]
    sizes = np.zeros((n_probes, len(sets)), np.int64)
    for start, end in pairwise(run_offsets(columns // _CHUNK_SIZE)):
        incidence = np.zeros((len(sets), _CHUNK_SIZE), np.float32)
        incidence[rows[start:end], columns[start:end] % _CHUNK_SIZE] = 1
        sizes += (incidence[:n_probes] @ incidence.T).astype(np.int64)
    return sizes


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with ``bands`` bands of ``rows`` min-hashes each.

    The signature stores the low ``bits`` of every min-hash. With the defaults, it takes 80 bytes,
    and the false negative rate is one in two million at a similarity of exactly 0.8 and one in
    seven billion at 0.85.
    """

    bands: int = 48
    rows: int = 6
    bits: int = 2
    seed: int = 0

    @property
    def n_minima(self) -> int:
        return self.bands * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no LSH bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def lowest_estimate(self, similarity: float) -> float:
        """Return a high-confidence lower bound on the estimate for sets with this similarity."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return similarity - _SAFETY_MARGIN * stddev

    def sketch(self, sets: list[np.ndarray]) -> pa.StructArray:
        min_hashes = self._minima(sets)
        buckets = (
            min_hashes.reshape(len(sets), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_planes = np.zeros(
            (len(sets), self.bits, 64 * math.ceil(self.n_minima / 64)), bool
        )
        for bit in range(self.bits):
            bit_planes[:, bit, : self.n_minima] = min_hashes >> bit & 1
        signatures = np.packbits(bit_planes).reshape(len(sets), -1)
        row_offsets = np.arange(len(sets) + 1)
        return to_structs(
            n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
            set_key=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            buckets=to_lists(buckets.ravel(), row_offsets * self.bands),
            signature=to_blobs(signatures.ravel(), row_offsets * signatures.shape[1]),
        )

    def estimate(
        self, signatures: pa.Array | pa.ChunkedArray, n_probes: int
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of the first ``n_probes`` signatures to every signature.

        The match rate is corrected for different min-hashes whose low bits collide by chance.
        """
        packed = from_blobs(signatures, np.uint64)[0].reshape(
            len(signatures), self.bits, -1
        )
        mismatch_counts = np.zeros((n_probes, len(packed)), np.int32)
        for planes in np.ascontiguousarray(packed.T):
            mismatch_bits = np.bitwise_or.reduce(
                planes[:, :n_probes, None] ^ planes[:, None, :]
            )
            mismatch_counts += np.bitwise_count(mismatch_bits)
        collision_prob = 0.5**self.bits
        return (1 - mismatch_counts / self.n_minima - collision_prob) / (
            1 - collision_prob
        )

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's min-hash per permutation, rehashed so the low bits are uniform."""
        salts = mix(
            np.arange(1, self.n_minima + 1, dtype=np.uint64) + (self.seed << 32)
        )
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        multipliers = salts.astype(np.uint32) | 1
        min_hashes = np.full((len(sets), self.n_minima), 0xFFFFFFFF, np.uint32)
        for running_min, shingles in zip(min_hashes, sets, strict=True):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _CHUNK_SIZE):
                permuted = odd_hashes[start : start + _CHUNK_SIZE, None] * multipliers
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        return mix(min_hashes ^ salts)
