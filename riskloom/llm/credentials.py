"""Secret scanning with multipart credential linking, using only built-in Spark functions.

Strong matches are always reported. Weak matches, such as a user name, host, short password or
random-looking token, are reported only if an interval join finds a complementary credential part
nearby, in the same scope of the same text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    temp_column_name,
    join_sparse_results,
    join_results,
    working_table,
)
from riskloom.llm.spans import mask_spans

REACH = 256


@dataclass(frozen=True)
class _CredentialPattern:
    """Pattern for one part of a credential. Matches that fail the ``check`` regex are dropped."""

    kind: str
    part: str
    regex: str
    strong: bool = False
    check: str = ""


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_RANDOM = "[A-Za-z0-9+/_-]"

_PATTERNS = (
    _CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?=[psta])(?:password|passwd|secret|token|api_?key){_IS}[A-Za-z0-9+/_.=-]+",
        strong=True,
        check=r"""^[^:=]+[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    _CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{12,}", strong=True),
    _CredentialPattern("hex", "secret", "[0-9a-f]{32,}", strong=True),
    _CredentialPattern(
        "random",
        "secret",
        f"(?<!{_RANDOM}){_RANDOM}{{24,}}={{0,2}}",
        check="^(?!//)(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
    ),
    _CredentialPattern(
        "password",
        "secret",
        rf"""(?i)p(?<![a-z]p)(?:ass(?:word|wd)?|wd){_IS}[^\s"',;]{{4,}}""",
    ),
    _CredentialPattern("url_login", "secret", r"//(?<=://)[^\s:/@]+:[^\s/@]+(?=@)"),
    _CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(?=[ulc])(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|client_?id){_IS}[\w.@-]{{3,}}",
    ),
    _CredentialPattern(
        "host",
        "endpoint",
        rf"(?i)(?=[hse])(?<![a-z])(?:host(?:name)?|server|endpoint){_IS}[\w:/.-]{{4,}}",
    ),
    _CredentialPattern("url", "endpoint", r"""//(?<=://)[^\s"'<>]+"""),
    # A blank line or an INI-style section header starts a new scope.
    _CredentialPattern(
        "scope", "scope", r"\n[\x20\t\r]*(?:\n|\[[\w\x20.-]+\](?=\r?\n))"
    ),
)
KINDS = tuple(pattern.kind for pattern in _PATTERNS if pattern.part != "scope")


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Add a ``secrets`` column of detected spans, sorted by start, then by kind in ``KINDS`` order.

    ``assign`` (a password, secret, token or API key set to 8 or more characters), ``access`` (an
    access key ID) and ``hex`` (32 or more hex digits) are always reported. The weak secrets ``random``,
    ``password`` and ``url_login`` require an identifier or an endpoint, and ``account``, ``host`` and
    ``url`` require a secret, within ``reach`` characters in the same paragraph or section. Spans of
    the same kind are leftmost, non-overlapping matches; spans of different kinds may overlap.

    Null and empty texts have no spans. Each row is scanned in full and gets the result for its own
    text, even if its ``doc_id`` is null or duplicated.
    """
    docs_with_spans = join_results(docs, _find_secret_spans(docs, "secrets", reach))
    return docs_with_spans.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = REACH
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``mask``. Only ``text`` is modified."""
    spans_col = temp_column_name()
    docs_with_spans = join_sparse_results(
        docs, working_table(_find_secret_spans(docs, spans_col, reach))
    )
    return docs_with_spans.withColumn(
        "text", mask_spans(F.col("text"), F.col(spans_col), mask)
    ).drop(spans_col)


def _find_secret_spans(docs: DataFrame, name: str, reach: int) -> DataFrame:
    if reach < 1:
        raise ValueError("reach must be at least one character")
    candidates = working_table(_find_candidates(select_keyed_texts(docs)))
    confirmed = candidates.filter("strong").unionByName(
        _confirm_weak_candidates(candidates, reach)
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rank", "end", "kind")))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return confirmed.groupBy(*ROW_KEY).agg(spans.alias(name))


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per match, with its offsets and scope.

    Spark does not expose match offsets, so they are derived from a running sum of match and gap
    lengths. Every secret contains a colon, an equals sign, "AKIA" or a long token, so a cheap
    prefilter on those lets most prose skip the full set of patterns.
    """
    text = F.col("text")
    has_marker = text.contains(":") | text.contains("=") | text.contains("AKIA")
    candidate_texts = texts.filter(
        has_marker | text.rlike(f"(?<!{_RANDOM}){_RANDOM}{{24}}")
    )
    all_matches = F.concat(
        *(_extract_matches(rank, pattern) for rank, pattern in enumerate(_PATTERNS))
    )
    matches = (
        candidate_texts.select(*ROW_KEY, F.inline(all_matches))
        .distinct()
        .repartition(*ROW_KEY)
    )

    def get_pattern_attribute(attribute: str) -> Column:
        return F.lit([getattr(pattern, attribute) for pattern in _PATTERNS])[
            F.col("rank")
        ]

    pattern_window = Window.partitionBy(*ROW_KEY, "rank").orderBy("number")
    text_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    return (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(pattern_window)
        )
        .filter("valid")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {
                attribute: get_pattern_attribute(attribute)
                for attribute in ("kind", "part", "strong")
            }
        )
        .withColumn("scope", F.count_if(F.col("part") == "scope").over(text_window))
        .filter("part <> 'scope'")
        .select(*ROW_KEY, "scope", "rank", "kind", "part", "strong", "start", "end")
    )


def _extract_matches(rank: int, pattern: _CredentialPattern) -> Column:
    def build_match_structs(matches: Column) -> Column:
        pairs = F.arrays_zip(
            matches.alias("match"), F.split("text", pattern.regex).alias("gap")
        )
        match_structs = F.transform(
            F.slice(pairs, 1, F.size(matches)),
            lambda pair, index: F.struct(
                F.lit(rank).alias("rank"),
                index.alias("number"),
                F.length(pair["gap"]).alias("gap"),
                F.length(pair["match"]).alias("length"),
                pair["match"].rlike(pattern.check).alias("valid"),
            ),
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    # Bind the matches to a lambda argument so the regex runs once, however often they are used.
    return F.transform(
        F.array(F.regexp_extract_all("text", F.lit(pattern.regex), 0)),
        build_match_structs,
    )[0]


def _confirm_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary part nearby, possibly with duplicates.

    The interval join uses bins of ``reach`` characters to bound the comparisons per candidate.
    Overlapping matches, such as a token inside a URL or user name, do not confirm each other unless
    one is a ``url_login``.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        padded_start = F.col("start") - margin
        padded_end = F.col("end") + margin
        bins = F.sequence(F.floor(padded_start / reach), F.floor(padded_end / reach))
        return df.withColumn("bin", F.explode(bins))

    weak_candidates = explode_bins(candidates.filter("NOT strong"), reach).alias("own")
    all_candidates = explode_bins(candidates, 0).alias("other")
    distance = F.greatest(
        F.expr("own.start - other.end"), F.expr("other.start - own.end")
    )
    join_conditions = [
        *(F.expr(f"own.{key} <=> other.{key}") for key in (*ROW_KEY, "scope", "bin")),
        F.expr("(own.part = 'secret') <> (other.part = 'secret')"),
        distance <= reach,
        (distance >= 0) | F.expr("'url_login' IN (own.kind, other.kind)"),
    ]
    return weak_candidates.join(all_candidates, join_conditions, "left_semi").drop(
        "bin"
    )
