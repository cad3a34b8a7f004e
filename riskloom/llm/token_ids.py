"""Encode texts with a ``tokenizers`` file, using a several-times-faster path for byte-level BPE."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.word_cache import WordCache
from riskloom.llm.words import TextBatch


class TokenEncoder:
    """Encodes texts without truncating them or adding special tokens.

    If ``specials_as_text`` is set, special-token strings in the input are encoded as plain text.
    """

    def __init__(self, tokenizer_json: bytes, specials_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._cache = WordCache(self._encode_each)
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no ids."""
        texts = TextBatch(column)
        is_boundary = (
            _word_starts(texts) if self._by_word else np.zeros(len(texts.bytes), bool)
        )
        return self._cache.encode(texts, is_boundary)

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode
        return [encode(word, add_special_tokens=False).ids for word in words]


def _splits_at_words(config: dict) -> bool:
    """Return whether text can be split at ``_word_starts`` without changing its encoding."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    added_texts = TextBatch(
        pa.array([f"a{token['content']}" for token in added_tokens], pa.string())
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and not _word_starts(added_texts).any()
    )


def _word_starts(texts: TextBatch) -> np.ndarray:
    """Return a mask of guaranteed byte-level splits: whitespace after a visible character, and a
    full stop or comma after a letter. Possible Unicode spaces do not count as visible.
    """
    data = texts.bytes
    is_boundary = texts.blanks()
    is_boundary[1:] &= data[:-1] > 0x20
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:] |= after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return is_boundary
