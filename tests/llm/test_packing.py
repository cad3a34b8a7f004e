import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.hilbert import hilbert_keys
from riskloom.llm.packing import CurveProjection, assemble_sequences, pack_documents
from riskloom.llm.queries import BYTE_TOKENIZER
from riskloom.llm.token_ids import TokenEncoder
from riskloom.llm.word_cache import WordCache, read_vocabulary
from riskloom.llm.words import TextBatch
from tests.frames import collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, random_text


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(spark, configure):
    rng = random.Random(15)
    reference = Tokenizer.from_buffer(read_vocabulary(BYTE_TOKENIZER))
    texts = [random_text(rng, rng.choice([1, 20, 300])) for _ in range(100)] + [
        "a copy"
    ] * 60
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = documents(spark, rows, "ids", "row", "position")
    packed_df = pack_documents(docs, BYTE_TOKENIZER, sequence_length=256)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    position, reconstructed = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 256)
        assert 0 < piece.length == len(piece.ids) // 4 <= 256 - piece.offset
        position += piece.length
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [
        (doc_id, (*reference.encode(text or "").ids, 0)) for doc_id, text in rows
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in reconstructed) == Counter(
        expected
    )
    assert all(n_tokens == len(ids) for _, n_tokens, ids in reconstructed)
    assert all(
        previous.curve_key <= current.curve_key
        for previous, current in pairwise(pieces)
    )

    configure("spark.sql.shuffle.partitions", 3)
    repacked_df = pack_documents(
        docs.repartition(2), BYTE_TOKENIZER, sequence_length=256
    )
    sequences = collect_sorted_rows(
        assemble_sequences(repacked_df, 256, padding_id=7), "sequence_id", "ids"
    )
    padding = np.full(-position % 256, 7, "<u4").tobytes()
    assert (
        b"".join(ids for _, ids in sequences)
        == b"".join(p.ids for p in pieces) + padding
    )


def test_hilbert_order_clusters_documents_by_topic():
    rng = random.Random(16)
    topics = [random_text(rng, 30).split() for _ in range(8)]
    texts = [" ".join(rng.choices(topics[n % 8], k=200)) for n in range(400)]
    keys = CurveProjection().keys(
        *TokenEncoder(read_vocabulary(BYTE_TOKENIZER)).encode(pa.array(texts))
    )
    assert (np.diff(np.argsort(keys) % 8) == 0).mean() > 0.85


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
@pytest.mark.parametrize("plain_specials", [False, True])
def test_cached_encoding_matches_reference_tokenizer(name, plain_specials):
    rng = random.Random(17)
    tokenizer_json = read_vocabulary(name)
    reference = Tokenizer.from_buffer(tokenizer_json)
    encoder = TokenEncoder(tokenizer_json, plain_specials)
    reference.encode_special_tokens = plain_specials
    fragments = [
        *"ab   \n\t\r.,'1é漢\x1c\x85\xa0\u2003\u3000",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_word_cache_encodes_correctly_when_full():
    rng = random.Random(18)
    cache = WordCache(lambda words: [word.encode() for word in words], slot_bits=5)
    for _ in range(200):
        batch = TextBatch(pa.array([random_text(rng, rng.randint(0, 12))]))
        assert cache.encode(batch, batch.blanks())[0].tolist() == batch.bytes.tolist()
