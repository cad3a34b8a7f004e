"""Check report-specific columns and parameters against pure-Python results on the sample documents."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from tests.frames import collect_sorted_rows
from tests.llm.corpus import split_into_words

# Secret kind -> (regex, minimum length of the last capture group, or of the full match if none).
REFERENCE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 16),
    "hex": ("[0-9a-f]+", 32),
}


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_secrets_are_counted_and_hashed_in_text_order(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
            for kind_index, (kind, (pattern, min_length)) in enumerate(
                REFERENCE_SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex or 0]) >= min_length
        )
        counts = Counter(kind_index for _, kind_index, _ in spans)
        digest = sha256(
            ",".join(serialized for *_, serialized in spans).encode()
        ).hexdigest()
        expected.append((doc_id, counts[0], counts[1], counts[2], digest))
    assert any(row[1] for row in expected)
    assert (
        collect_sorted_rows(queries.secrets(spark, data_dir).drop("spans")) == expected
    )


def test_repeated_passages_match_sequential_scan(spark, data_dir, texts):
    seen, expected = set(), []
    for doc_id, text in texts.items():
        words = split_into_words(text)
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        removed_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(13)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sha256(remaining_text.encode()).hexdigest(),
            )
        )
        seen.update(windows)
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected


def test_near_duplicates_match_all_pairs_comparison(spark, data_dir, texts):
    doc_shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_into_words(text)]
        doc_shingles[doc_id] = {
            tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))
        } - {()}
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(doc_shingles.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                low, high = sorted([components[left_id], components[right_id]])
                components = {
                    key: low if label == high else label
                    for key, label in components.items()
                }
    assert len(set(components.values())) < len(components)
    expected = [
        (key, len(doc_shingles[key]), label, key == label)
        for key, label in components.items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected


def test_quality_metrics_and_heuristic_rules_match_reference(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        words, lines = split_into_words(text), [
            line for line in text.split("\n") if split_into_words(line)
        ]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(trigrams)
        repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        n_repeated = len(
            {start + offset for start in repeat_starts for offset in range(3)}
        )
        failed = len(words) < 50 or 2 * n_repeated > len(words)
        metrics = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
        expected.append(
            (doc_id, *metrics, len(lines) - len(set(lines)), n_repeated, failed)
        )
    actual = collect_sorted_rows(
        queries.document_quality(spark, data_dir).drop("probability")
    )
    assert [row[:-1] for row in actual] == expected
    assert not any(failed and kept for *_, failed, kept in actual)


def test_checksums_cover_each_token_once_and_sequences_are_full(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.BYTE_TOKENIZER}"
    )
    token_ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in sorted(queries.packed_pieces(spark, data_dir).collect()):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for sequence_id in range(len(sequences)):
        offsets, lengths = zip(*sorted(sequences[sequence_id]), strict=True)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) == min(1024, token_counts.total() - 1024 * sequence_id)
