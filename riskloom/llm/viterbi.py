"""Shared-prefix Viterbi segmentation of many words, scoring each common prefix only once.

Processing words in sorted order is a depth-first traversal of their trie. Forward states are kept
on a stack: each word reuses those of the prefix it shares with the previous word and pushes the rest.
"""

from __future__ import annotations

import math
import sys
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10


class Segmentations(NamedTuple):
    """A word's ``pieces`` as the model tokenizes it, plus the ``best`` path and its ``score``."""

    pieces: list[str]
    best: list[str]
    score: float


class _PrefixStack:
    """The best score and three suffix lengths for each prefix of the current word.

    The suffixes are the last piece of the best path, the last piece of the BPE path, and the longest
    suffix that could still grow into a piece. Uses 14 bytes per character for any word length.
    """

    def __init__(self) -> None:
        self.scores = array("d", [0])
        self.best, self.merged, self.unfinished = (array("H", [0]) for _ in range(3))

    def keep(self, prefix_len: int) -> None:
        for column in (self.scores, self.best, self.merged, self.unfinished):
            del column[prefix_len + 1 :]


class Lattice:
    """Segments words using the given piece ``scores``. Each unknown character is its own piece.

    The best path has the highest total score, with ties going to the longest last piece, as in a
    unigram model. A BPE model (``merges``) uses its scores as merge priorities, and the same pass
    finds that path too: two pieces may be adjacent only if running BPE on their characters
    reproduces them, and exactly one path satisfies this at every step.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores = dict(scores)
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece))
        }
        self._unknown = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._advance = lru_cache(1 << 16)(self._pieces_ending)
        self._may_follow = lru_cache(1 << 18)(self._stay_apart) if merges else None
        self.n_states = 0

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, Segmentations]]:
        """Yield (word, segmentations) in sorted order. ``n_states`` counts the prefixes scored."""
        stack, previous = _PrefixStack(), ""
        for word in sorted(words):
            prefix_len = 0
            max_prefix_len = min(len(word), len(previous))
            while (
                prefix_len < max_prefix_len and word[prefix_len] == previous[prefix_len]
            ):
                prefix_len += 1
            stack.keep(prefix_len)
            self._extend(stack, word, prefix_len)
            self.n_states += len(word) - prefix_len

            best = _backtrack_pieces(word, stack.best)
            pieces = _backtrack_pieces(word, stack.merged) if self._may_follow else best
            yield word, Segmentations(pieces, best, stack.scores[-1])
            previous = word

    def _extend(self, stack: _PrefixStack, word: str, start: int) -> None:
        advance = self._advance
        is_valid_pair = self._may_follow
        scores, bpe_sizes = stack.scores, stack.merged
        partial_match = word[start - stack.unfinished[-1] : start]
        for end in range(start + 1, len(word) + 1):
            partial_match, candidates = advance(partial_match + word[end - 1])
            best_score, best_size, bpe_size = -math.inf, 0, 0
            for piece, size, score in candidates:
                pos = end - size
                if scores[pos] + score > best_score:
                    best_score, best_size = scores[pos] + score, size
                if is_valid_pair and not bpe_size:
                    if size == 1 or is_valid_pair(
                        word[pos - bpe_sizes[pos] : pos], piece
                    ):
                        bpe_size = size
            scores.append(best_score)
            bpe_sizes.append(bpe_size)
            stack.best.append(best_size)
            stack.unfinished.append(len(partial_match))

    def _pieces_ending(
        self, text: str
    ) -> tuple[str, tuple[tuple[str, int, float], ...]]:
        """Return the longest suffix that starts a piece, and the pieces ending ``text``, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        pieces = (
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        partial_match = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return partial_match, tuple(
            (p, len(p), self._scores.get(p, self._unknown)) for p in pieces
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE (leftmost pair on ties) yields ``right`` without merging across the boundary."""
        get_score = self._scores.get
        symbols = [*left, *right]
        boundary = len(left)
        pair_scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            pos = pair_scores.index(best_score)
            if pos == boundary - 1:
                return False
            boundary -= pos < boundary
            symbols[pos] += symbols.pop(pos + 1)
            del pair_scores[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(pair_scores))):
                pair_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols[-1] == right


def _backtrack_pieces(word: str, sizes: array) -> list[str]:
    pieces, end = [], len(word)
    while end:
        pieces.append(sys.intern(word[end - sizes[end] : end]))
        end -= sizes[end]
    pieces.reverse()
    return pieces
