"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

Row = tuple[int | None, str | None]

_SYLLABLES = "ba be bi do du fa ga hé ki la lo mu na ñe pa ri so ta vu zö".split()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows() -> list[Row]:
    """Return null, empty, blank and very long texts, null and repeated IDs, and a duplicate row."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, duplicate_text),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(rng, 55)),
        (9005, random_text(rng, 55)),
        (-7, "one\N{NO-BREAK SPACE}word \N{GRINNING FACE}\x00 " + "x" * 300),
        (2**40, random_text(rng, 200_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, filling each of ``extra_columns`` with its own name."""
    docs = create_df(spark, "doc_id long, text string", rows).coalesce(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in extra_columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(x is not None, x) for x in row])


def spans_by_text(df: DataFrame, column: str) -> dict[str | None, list[tuple]]:
    return {
        text: list(map(tuple, spans))
        for text, spans in df.select("text", column).collect()
    }
