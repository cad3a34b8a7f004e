"""SentencePiece encoding and decoding of documents, without a shuffle.

Each task splits its normalised texts into words and segments the distinct, uncached ones with
shared-prefix Viterbi. The ``sentencepiece`` library only provides the vocabulary and normalisation.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import invert

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import lengths_to_offsets, row_sums, to_lists, to_structs
from riskloom.llm.batches import apply_in_slices, get_worker_cached
from riskloom.llm.documents import with_struct_fields
from riskloom.llm.viterbi import Lattice
from riskloom.llm.word_cache import WordCache, read_vocabulary
from riskloom.llm.words import TextBatch

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers and enum values in a SentencePiece model file.
_PIECES, _PIECE_TYPE, _USER_DEFINED, _UNUSED = 1, 3, 4, 5
_TRAINER, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids`` by encoding ``text`` with a unigram or BPE model file, without control pieces.

    Null text returns null and empty text an empty array. Unknown characters use byte fallback if
    the model supports it, otherwise the unknown id. Rows are encoded independently and in full.
    """
    model_proto = _read_validated_model(model)

    def encode(texts: pa.Array) -> pa.Array:
        return get_worker_cached(PieceCodec, model_proto).encode(texts)

    return docs.withColumn(
        "ids", apply_in_slices(encode, "array<int>", F.col("text").cast("string"))
    )


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """Add ``decoded`` by decoding ``ids``. A model with byte fallback and no normalisation
    reproduces the original text, except that U+2581 decodes to a space.

    Null input returns null. Control pieces are dropped, null and out-of-vocabulary ids are treated
    as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    model_proto = _read_validated_model(model)

    def decode(ids: pa.Array) -> pa.Array:
        return get_worker_cached(PieceCodec, model_proto).decode(ids)

    return rows.withColumn("decoded", apply_in_slices(decode, "string", "ids"))


def encode_and_verify(docs: DataFrame, model: str) -> DataFrame:
    """Encode like ``encode_pieces``, adding the best-scoring segmentation and a round-trip check.

    ``best_ids`` maximises the sum of piece scores, reported as ``best_score``. It equals ``ids``
    for unigram models but may differ for BPE. ``round_trip`` is true if both decode to the original
    text or the text is null. All steps share the worker's copy of the model and its caches.
    """
    model_proto = _read_validated_model(model)

    def encode(texts: pa.Array) -> pa.Array:
        codec = get_worker_cached(PieceCodec, model_proto)
        ids, best_ids = codec.encode_both(texts)
        round_trip_ok = pc.and_(
            *(pc.equal(codec.decode(path), texts) for path in (ids, best_ids))
        )
        best_fields = {"best_ids": best_ids, "best_score": codec.score(best_ids)}
        return to_structs(
            ids=ids, **best_fields, round_trip=round_trip_ok.fill_null(True)
        )

    schema = (
        "ids array<int>, best_ids array<int>, best_score double, round_trip boolean"
    )
    return with_struct_fields(
        docs, apply_in_slices(encode, schema, F.col("text").cast("string"))
    )


def _read_validated_model(model: str) -> bytes:
    """Read and validate the model file on the driver, so unsupported models fail fast."""
    model_proto = read_vocabulary(model)
    get_worker_cached(PieceCodec, model_proto)
    return model_proto


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_proto)
        self._normalize = model.normalize
        self._unknown = model.unk_id()
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                self._ids[piece] = piece_id
        if _SPACE_MARKER not in self._ids or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._ids
        ):
            raise ValueError(
                "the model must have a piece for the space, and none that spans words"
            )

        self._surfaces = pa.array(surfaces, pa.large_binary())
        # Flag pieces whose leading space is the encoder's dummy prefix when they start a text.
        self._padded = np.zeros(len(surfaces), bool)
        if self._normalize("a").startswith(_SPACE_MARKER):
            self._padded[
                [i for piece, i in self._ids.items() if piece.startswith(_SPACE_MARKER)]
            ] = True
        self._apart = _safe_split_byte_pairs(self._ids)
        self._scores = np.array(
            [model.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._lattice = Lattice(scores, _is_bpe_model(model_proto))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self.encode_both(texts)[0]

    def encode_both(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the ids of the model's standard segmentation and of the best-scoring path."""
        normalized = [self._normalize(text or "") for text in texts.to_pylist()]
        batch = TextBatch(pa.array(normalized, pa.large_string()))
        packed_ids, offsets = self._cache.encode(batch, self._word_starts(batch.bytes))

        def unpack_path(ids: np.ndarray) -> pa.Array:
            id_lists = to_lists(
                ids[ids >= 0], lengths_to_offsets(row_sums(ids >= 0, offsets))
            )
            return pc.if_else(texts.is_valid(), id_lists, None)

        return unpack_path(packed_ids), unpack_path(~packed_ids)

    def score(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        sums = row_sums(self._scores[id_lists.flatten().to_numpy()], offsets, float)
        return pc.if_else(id_lists.is_valid(), sums, None)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        pieces = TextBatch(self._surfaces.take(ids))
        bounds = pieces.offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        non_empty = np.flatnonzero(starts < ends)
        first_ids = ids[np.searchsorted(pieces.offsets, starts[non_empty], "right") - 1]
        starts[non_empty] += self._padded[first_ids]
        texts = pa.array(pieces.slices(starts, ends), pa.string())
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries that no piece spans: the start of a run of space markers,
        or between characters that are never adjacent in a piece, such as a letter and a comma.
        """
        first, second, third = _SPACE_MARKER.encode()
        is_marker = np.zeros(len(data), bool)
        is_marker[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = is_marker.copy()
        is_boundary[3:] &= ~is_marker[:-3]
        # Without byte fallback, a run of unknown characters maps to one id and must not be split.
        if self._byte_ids:
            is_boundary[1:] |= self._apart.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
        return is_boundary

    def _encode_words(self, words: list[str]) -> list[array]:
        """Build one cache entry per word: its ids, then its bitwise-inverted best-path ids."""
        encoded = {}
        for word, paths in self._lattice.segment(words):
            encoded[word] = array("i", self._to_ids(paths.pieces))
            encoded[word].extend(map(invert, self._to_ids(paths.best)))
        return [encoded[word] for word in words]

    def _to_ids(self, pieces: list[str]) -> list[int]:
        if None not in (ids := list(map(self._ids.get, pieces))):
            return ids
        ids = []
        for in_vocab, run in groupby(pieces, self._ids.__contains__):
            if in_vocab:
                ids += map(self._ids.get, run)
            elif self._byte_ids:
                ids += map(self._byte_ids.get, "".join(run).encode())
            else:
                ids.append(self._unknown)
        return ids


def _safe_split_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split.ravel()


def _is_bpe_model(model_proto: bytes) -> bool:
    """Return True for BPE and False for unigram. The library does not expose the model type."""
    model_type = _UNIGRAM
    for field_number, value in _iter_protobuf_fields(model_proto):
        if field_number == _TRAINER:
            model_type = dict(_iter_protobuf_fields(value)).get(_MODEL_TYPE, model_type)
        if field_number == _PIECES and dict(_iter_protobuf_fields(value)).get(
            _PIECE_TYPE
        ) in (_USER_DEFINED, _UNUSED):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model_type == _BPE


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] > 0x7F:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
