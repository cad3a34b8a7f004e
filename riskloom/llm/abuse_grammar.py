"""Weighted finite-state grammar for detecting abusive clauses.

Composes these transducers in order: target tagging, (insult | threat), target scope, negation and
reported speech. Each path through the insult and threat transducers marks one word as the clause's
head, and the last three transducers weight that head by its context. For example, "you are a ..."
scores higher than the word alone, while "you are not a ..." and reported speech score much lower.
A harm verb only scores when it has both a speaker and a human target.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from typing import NamedTuple

from riskloom.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
HARM = "harm"
SPEAKER = "speaker"
TARGET = "target"
OBJECT = "object"
POSSESSIVE = "possessive"
PERSON = "person"
NEGATION = "negation"
SAYING = "saying"
QUOTE = "quote"
PAUSE = "pause"
HEAD = "head"

# Fixed lexicons for English, German, French and Spanish. Insults are learned from data.
_WORD_CLASSES = {
    HARM: "kill murder hurt stab shoot strangle punch töten umbringen erschießen verprügeln "
    "tuer frapper poignarder matar golpear apuñalar",
    SPEAKER: "i we ich wir je nous yo voy vamos",
    TARGET: "you yourself du ihr tu toi tú eres usted",
    # Second-person object pronouns that precede the verb.
    OBJECT: "dich dir euch te vous",
    POSSESSIVE: "your dein deine deinen ton ta tes votre vos tus",
    PERSON: "family wife husband mother father son daughter child children kids face "
    "familie frau mann mutter kinder famille femme mère enfants familia madre hijos",
    NEGATION: "not never cannot don't doesn't didn't isn't aren't wasn't weren't won't wouldn't "
    "can't ain't nicht nie kein keine pas jamais nunca",
    SAYING: "said says wrote called calls claimed shouted sagte sagt schrieb nannte dit écrit "
    "traité dijo dice escribió llamó",
    QUOTE: '"',
    PAUSE: ",",
}
SYMBOLS = {
    word: symbol for symbol, words in _WORD_CLASSES.items() for word in words.split()
}

# "No" is usually an interjection. It only negates a directly following insult or one of these
# Spanish words.
NO = "no"
NEGATED_BY_NO = frozenset("te eres es son voy vamos".split())

_BEFORE, _AFTER = "before", "after"
_THREAT_WORDS = 7
_AIM_WORDS = 4
_NEGATION_WORDS = 3
_SUBJECT_WORDS = 2


class ContextWeights(NamedTuple):
    """Multipliers applied to a head's weight in each context."""

    aimed: float = 2.0
    negated: float = 0.1
    reported: float = 0.1


def abuse_grammar(*weights: float) -> Transducer:
    """Build and compile the full grammar. ``weights`` follow the ``ContextWeights`` field order."""
    multipliers = ContextWeights(*weights)
    head_tagger = Transducer([_BEFORE], _insult_arcs, _accept_after_head) | Transducer(
        [_BEFORE], _threat_arcs, _accept_after_head
    )
    target_scope = _build_scope_transducer(
        {TARGET, OBJECT}, _AIM_WORDS, multipliers.aimed, survives_pause=True
    )
    target_tagger = Transducer([False], _target_arcs, _accept_any_state)
    return (
        target_tagger.then(head_tagger)
        .then(target_scope)
        .then(muting(*multipliers[1:]))
        .compiled()
    )


def muting(negated: float, reported: float) -> Transducer:
    """Build a transducer that applies only the negation and reported-speech weights.

    It is deterministic, with exactly one transition per state and input symbol.
    """
    negation = _build_scope_transducer(
        {NEGATION}, _NEGATION_WORDS, negated, survives_pause=False
    )
    return negation.then(_build_reported_speech_transducer(reported)).compiled()


def _accept_any_state(state: Hashable) -> float:
    return 1.0


def _accept_after_head(state: Hashable) -> float:
    return float(state == _AFTER)


def _target_arcs(possessed: bool, symbol: str) -> Iterator[Arc]:
    """Tag a person noun after a possessive as a target: "your family", but not "your photos"."""
    yield symbol == POSSESSIVE, (
        TARGET if possessed and symbol == PERSON else symbol
    ), 1.0


def _insult_arcs(state: Hashable, symbol: str) -> Iterator[Arc]:
    yield state, symbol, 1.0
    if state == _BEFORE and symbol == INSULT:
        yield _AFTER, HEAD, 1.0


def _threat_arcs(state: Hashable, symbol: str) -> Iterator[Arc]:
    """Match a speaker followed by a harm verb within a few words, with no pause between them.

    Also requires an object pronoun before the verb or a target immediately after it.
    """
    if state in (_BEFORE, _AFTER):
        yield state, symbol, 1.0
        if state == _BEFORE and symbol in (SPEAKER, OBJECT):
            yield (frozenset({symbol}), 1), symbol, 1.0
    elif state in (HARM, POSSESSIVE):
        if symbol == TARGET or (state, symbol) == (HARM, POSSESSIVE):
            yield _AFTER if symbol == TARGET else POSSESSIVE, symbol, 1.0
    else:
        seen, n_words = state
        if symbol == HARM and SPEAKER in seen:
            yield _AFTER if OBJECT in seen else HARM, HEAD, 1.0
        elif symbol not in (HARM, PAUSE, *seen) and n_words + 1 < _THREAT_WORDS:
            yield (seen | {SPEAKER, OBJECT} & {symbol}, n_words + 1), symbol, 1.0


def _build_scope_transducer(
    triggers: set[str], window_size: int, weight: float, survives_pause: bool
) -> Transducer:
    """Build a transducer that weights heads at most ``window_size`` words after a trigger."""

    def generate_arcs(remaining: int, symbol: str) -> Iterator[Arc]:
        if symbol == PAUSE:
            yield remaining * survives_pause, symbol, 1.0
        else:
            next_state = window_size if symbol in triggers else max(remaining - 1, 0)
            yield next_state, symbol, weight if symbol == HEAD and remaining else 1.0

    return Transducer([0], generate_arcs, _accept_any_state)


def _build_reported_speech_transducer(weight: float) -> Transducer:
    """Build a transducer that weights heads attributed to a third party.

    If no reporting verb precedes the head, it is weighted when inside quotation marks. A reporting
    verb has no third-party subject if it starts the clause or closely follows "I" or "you". The
    state tracks whether a quotation is open, whether the last reporting verb had a third-party
    subject, and how many words remain before the next one can have one.
    """

    def generate_arcs(
        state: tuple[bool, bool | None, int], symbol: str
    ) -> Iterator[Arc]:
        in_quote, is_third_party, remaining = state
        is_reported = symbol == HEAD and (
            in_quote if is_third_party is None else is_third_party
        )
        next_state = (
            in_quote != (symbol == QUOTE),
            not remaining if symbol == SAYING else is_third_party,
            _SUBJECT_WORDS if symbol in (SPEAKER, TARGET) else max(remaining - 1, 0),
        )
        yield next_state, symbol, weight if is_reported else 1.0

    return Transducer([(False, None, 1)], generate_arcs, _accept_any_state)
