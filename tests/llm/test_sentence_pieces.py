import random
import struct
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm.queries import PIECE_MODEL, sentence_pieces
from riskloom.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from riskloom.llm.viterbi import Lattice
from riskloom.llm.word_cache import read_vocabulary
from tests.frames import collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows

TEXT_FRAGMENTS = [
    *"aaabehnst  \n\t.,-=1é漢\N{UNICORN FACE}",
    "the",
    "ing",
    "    ",
    "<s>",
    "<0x41>",
]


def random_texts(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(count)
    ]


def build_unigram_model(scores, piece_type=1):
    """Build a serialized SentencePiece model protobuf from synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    pieces = (
        serialize_piece(text, score, piece_type) for text, score in scores.items()
    )
    return (
        serialize_piece("<unk>", 0, 2)
        + b"".join(pieces)
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_ids_match_reference_and_decode_to_original_text(spark):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    rows = [
        *enumerate([*random_texts(11, 3000), " " * 100, "=" * 777, "ab" * 500]),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows, "ids", "decoded")
    decoded_rows = (
        decode_pieces(encode_pieces(docs, PIECE_MODEL), PIECE_MODEL)
        .toArrow()
        .to_pylist()
    )
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row["ids"] == (
            None if row["text"] is None else reference.encode(row["text"])
        )
        assert row["decoded"] == row["text"]


def test_round_trip_fails_only_for_literal_whitespace_marker(spark):
    docs = documents(spark, enumerate(["a a", "a▁a", "", None]), "round_trip")
    assert collect_sorted_rows(
        encode_and_verify(docs, PIECE_MODEL), "doc_id", "ids", "round_trip"
    ) == [
        (0, [264, 264], True),
        (1, [264, 264], False),
        (2, [], True),
        (3, None, True),
    ]


def test_unigram_model_uses_most_likely_segmentation():
    rng = random.Random(12)
    pieces = {"".join(rng.choices("abehnst", k=rng.randint(1, 4))) for _ in range(400)}
    pieces |= {*"▁abehnst", *(f"▁{piece}" for piece in sorted(pieces)[::5])}
    model_proto = build_unigram_model(
        {piece: -rng.uniform(2, 9) for piece in sorted(pieces)}
    )
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = random_texts(13, 1000)
    actual = PieceCodec(model_proto).encode(pa.array(texts)).to_pylist()
    # Ignore order: permutations of the same pieces tie, and floating-point rounding breaks the tie.
    assert list(map(sorted, actual)) == list(map(sorted, reference.encode(texts)))
    assert reference.decode(actual) == reference.decode(reference.encode(texts))


def test_each_prefix_is_scored_once():
    lattice = Lattice({"a": -1, "b": -1, "ab": -1.5, "bb": -0.2}, merges=False)
    segmentations = dict(lattice.segment(["abb", "b", "ab", "aba", "abbc"]))
    assert segmentations["aba"] == (["ab", "a"], ["ab", "a"], -2.5)
    assert segmentations["abbc"].pieces == ["a", "bb", "c"]
    assert lattice.n_states == len({"a", "ab", "aba", "abb", "abbc", "b"})


def test_decoding_special_and_invalid_ids_matches_reference():
    model_proto = read_vocabulary(PIECE_MODEL)
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    id_lists = [[1, 264, 2], [0, 264], [28705, 264], [200, 264], [2], []]
    assert codec.decode(pa.array(id_lists)).to_pylist() == reference.decode(id_lists)
    assert codec.decode(pa.array([[None, -1, 10**6]])).to_pylist() == [
        reference.decode([0, 0, 0])
    ]


def test_rejects_models_with_cross_word_or_user_defined_pieces():
    with pytest.raises(ValueError, match="spans words"):
        PieceCodec(build_unigram_model({"▁": -1, "a▁b": -1}))
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(build_unigram_model({"▁": -1, "ab": -1}, piece_type=4))


def test_viterbi_path_matches_exhaustive_search():
    model_proto = read_vocabulary(PIECE_MODEL)
    rng = random.Random(25)
    reference = SentencePieceProcessor(model_proto=model_proto)

    def enumerate_paths(word):
        if not word:
            yield []
        for end in range(1, len(word) + 1):
            if first_id := reference.piece_to_id(word[:end]):
                yield from ([first_id, *rest] for rest in enumerate_paths(word[end:]))

    def path_sort_key(ids):
        return sum(reference.get_score(ids)), [
            len(reference.id_to_piece(piece_id)) for piece_id in ids[::-1]
        ]

    words = ["".join(rng.choices("aehinorst", k=rng.randint(1, 9))) for _ in range(400)]
    codec = PieceCodec(model_proto)
    ids, best_ids = codec.encode_both(pa.array(words))
    assert best_ids.to_pylist() == [
        max(enumerate_paths(f"▁{word}"), key=path_sort_key) for word in words
    ]
    assert codec.score(best_ids).to_pylist() == [
        path_sort_key(path)[0] for path in best_ids.to_pylist()
    ]
    assert best_ids != ids


def test_long_word_uses_bounded_memory_per_character():
    lattice = Lattice({"a": -3, "b": -3, "ab": -1, "bab": -2}, merges=True)
    word = "abb" * 50_000
    tracemalloc.start()
    [(_, paths)] = lattice.segment([word])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert "".join(paths.pieces) == "".join(paths.best) == word
    assert peak_bytes < 25 * len(word)


def test_report_matches_reference_on_sample_documents(spark, data_dir):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = sentence_pieces(spark, data_dir).toArrow().sort_by("doc_id").to_pylist()
    for text, row in zip(texts, actual, strict=True):
        assert row["ids"] == reference.encode(text) and row["n_pieces"] == len(
            row["ids"]
        )
        assert row["round_trip"] and reference.decode(row["best_ids"]) == text
        assert row["best_score"] == sum(reference.get_score(row["best_ids"]))
        assert row["best_score"] >= sum(reference.get_score(row["ids"]))
