"""Personal data (PII) detection and redaction using anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, digits, plus signs, URL schemes and
keywords that precede an identifier. A small parser then expands each anchor to the boundaries of
the match and validates it. Each kind resumes after its previous match, so the scan stays linear.
"""

from __future__ import annotations

import ipaddress
import string
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import apply_in_slices, get_worker_cached
from riskloom.llm.documents import temp_column_name
from riskloom.llm.spans import SPANS_SCHEMA, mask_spans

# Texts are ASCII-lowercased before scanning.
_DIGIT_CHARS = frozenset(string.digits)
_LETTER_CHARS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC_CHARS = _DIGIT_CHARS | _LETTER_CHARS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC_CHARS | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC_CHARS | set("._%+-")
_PHONE_CHARS = _DIGIT_CHARS | set(" ().-")
_IPV6_CHARS = _DIGIT_CHARS | set("abcdef:")
_USER_INFO_CHARS = _ALPHANUMERIC_CHARS | set("._~%!$&*+,;=:-")
_GROUP_SEPARATORS = frozenset(" -")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.")
_NUMBER_WORDS = ("number", "nummer", "no", "nr")

# (start, end, is_valid) for a match, or None if nothing matched.
ParseResult = tuple[int, int, bool] | None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column of spans, sorted by kind (in ``KINDS`` order) and then start.

    ``email``, ``ip``, ``card`` (16 to 19 digits that pass the Luhn check), ``phone`` (a plus sign
    and 8 to 15 digits) and ``ipv6`` are detected by format. ``login`` is the userinfo part of a URL.
    ``local_phone``, ``iban``, ``account`` and ``ssn`` require a preceding keyword such as "IBAN:".
    Matches of the same kind are leftmost-longest and never overlap, and no part of an invalid match
    is retried. Matches of different kinds may overlap.

    A null or empty text has no spans. Every row, including duplicates, is scanned independently and
    in full, without a shuffle.
    """
    return docs.withColumn("personal_data", _personal_data_spans())


def redact_personal_data(docs: DataFrame, mask: str = "[PERSONAL]") -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with ``mask``. Only ``text`` changes."""
    spans_col = temp_column_name()
    annotated_df = docs.withColumn(spans_col, _personal_data_spans())
    return annotated_df.withColumn(
        "text", mask_spans(F.col("text"), F.col(spans_col), mask)
    ).drop(spans_col)


def _personal_data_spans() -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        automaton = get_worker_cached(_anchors)
        lowercase_texts = pc.ascii_lower(texts.fill_null("")).to_pylist()
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [_scan(text, automaton) for text in lowercase_texts], pa.list_(span_type)
        )

    return apply_in_slices(scan_batch, SPANS_SCHEMA, F.col("text").cast("string"))


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (_, anchors) in _PARSERS.items():
        for anchor in anchors:
            _, kinds = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*kinds, kind)))
    automaton.make_automaton()
    return automaton


def _scan(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    spans = []
    resume_offsets = dict.fromkeys(KINDS, 0)
    for last_index, (anchor_length, kinds) in automaton.iter(text):
        anchor_start = last_index + 1 - anchor_length
        for kind in kinds:
            parse = _PARSERS[kind][0]
            floor = resume_offsets[kind]
            if anchor_start >= floor and (
                result := parse(text, anchor_start, last_index + 1, floor)
            ):
                start, resume_offsets[kind], is_valid = result
                if is_valid:
                    spans.append((kind, start, resume_offsets[kind]))
    return sorted(spans, key=lambda span: KINDS.index(span[0]))


def _forward(text: str, pos: int, charset: frozenset[str]) -> int:
    while text[pos : pos + 1] in charset:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, floor: int, charset: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in charset:
        pos -= 1
    return pos


def _scan_delimited_parts(
    text: str,
    pos: int,
    charset: frozenset[str],
    delimiters: frozenset[str],
    most: int | None = None,
) -> tuple[int, list[str]]:
    """Scan runs of ``charset`` separated by single delimiters; return the end offset and parts."""
    end, parts = pos, []
    while len(parts) != most and (part_end := _forward(text, pos, charset)) > pos:
        parts.append(text[pos:part_end])
        end, pos = part_end, part_end + 1
        if text[part_end:pos] not in delimiters:
            break
    return end, parts


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_part_start = _scan_backward(text, start, floor, _LOCAL_PART_CHARS)
    end, labels = _scan_delimited_parts(text, end, _DOMAIN_LABEL_CHARS, frozenset("."))
    return (
        (local_part_start, end, True)
        if local_part_start < start and len(labels) > 1
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    start = _scan_backward(text, start, floor, _DIGIT_CHARS)
    end, octets = _scan_delimited_parts(
        text, start, _DIGIT_CHARS, frozenset("."), most=4
    )
    if len(octets) < 4:
        return None
    return (
        start,
        end,
        all(len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    end, groups = _scan_delimited_parts(text, start, _DIGIT_CHARS, _GROUP_SEPARATORS)
    digits = "".join(groups)
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return (
        start,
        end,
        16 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0,
    )


def _scan_phone_number(text: str, pos: int) -> tuple[int, int]:
    """Return the end offset and digit count of the phone number starting at ``pos``."""
    end = _scan_backward(
        text, _forward(text, pos, _PHONE_CHARS), pos, _PHONE_CHARS - _DIGIT_CHARS
    )
    return end, sum(char in _DIGIT_CHARS for char in text[pos:end])


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    end, n_digits = _scan_phone_number(text, start + 1)
    return start, end, 8 <= n_digits <= 15


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    start = _scan_backward(text, start, floor, _IPV6_CHARS)
    end = _forward(text, end, _IPV6_CHARS)
    in_word = (
        text[start - 1 : start] in _LETTER_CHARS or text[end : end + 1] in _LETTER_CHARS
    )
    if in_word or sum(map(bool, text[start:end].split(":"))) < 3:
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_login(text: str, start: int, end: int, floor: int) -> ParseResult:
    userinfo_end = _forward(text, end, _USER_INFO_CHARS)
    return (
        end,
        userinfo_end,
        userinfo_end > end and text[userinfo_end : userinfo_end + 1] == "@",
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match the longest run of groups after the keyword that passes the mod-97 checksum."""
    start = _forward(text, end, _KEYWORD_SEPARATORS)
    _, groups = _scan_delimited_parts(
        text[start : start + 43], 0, _ALPHANUMERIC_CHARS, frozenset(" ")
    )
    while groups:
        iban = "".join(groups)
        is_well_formed = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            is_well_formed
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return start, start + len(" ".join(groups)), True
        groups.pop()
    return None


def _make_keyword_parser(
    parse: Callable[[str, int], ParseResult],
) -> Callable[[str, int, int, int], ParseResult]:
    """Build a parser for the number after a keyword, such as "account no.: ".

    The keyword must be at the start of a word.
    """

    def parse_value(text: str, start: int, end: int, floor: int) -> ParseResult:
        if text[start - 1 : start].isalpha():
            return None
        pos = _forward(text, end, _KEYWORD_SEPARATORS)
        pos += next(
            (len(word) for word in _NUMBER_WORDS if text.startswith(word, pos)), 0
        )
        return parse(text, _forward(text, pos, _KEYWORD_SEPARATORS))

    return parse_value


def _parse_local_phone(text: str, start: int) -> ParseResult:
    end, n_digits = _scan_phone_number(text, start)
    return start, end, 7 <= n_digits <= 15


def _parse_account(text: str, start: int) -> ParseResult:
    end, groups = _scan_delimited_parts(text, start, _DIGIT_CHARS, _GROUP_SEPARATORS)
    return start, end, 6 <= sum(map(len, groups)) <= 20


def _parse_ssn(text: str, start: int) -> ParseResult:
    end, groups = _scan_delimited_parts(
        text, start, _DIGIT_CHARS, _GROUP_SEPARATORS, most=3
    )
    is_well_formed = [len(group) for group in groups] == [3, 2, 4]
    return (
        start,
        end,
        is_well_formed
        and all(map(int, groups))
        and groups[0] != "666"
        and groups[0] < "900",
    )


# Maps each kind to its parser and the anchors that trigger it.
_PARSERS = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, [f"{digit}." for digit in string.digits]),
    "card": (_parse_card, list(string.digits)),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "ipv6": (_parse_ipv6, [":"]),
    "login": (_parse_login, ["://"]),
    "local_phone": (
        _make_keyword_parser(_parse_local_phone),
        ["tel", "telephone", "telefon", "phone", "fax"],
    ),
    "iban": (_parse_iban, ["iban"]),
    "account": (
        _make_keyword_parser(_parse_account),
        ["account", "acct", "konto", "compte", "cuenta"],
    ),
    "ssn": (_make_keyword_parser(_parse_ssn), ["ssn", "social security"]),
}
KINDS = tuple(_PARSERS)
