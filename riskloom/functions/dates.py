"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

_YYYYMMDD = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def parse_yyyymmdd(text: Column | str) -> Column:
    """Parse exactly eight ASCII digits as a ``YYYYMMDD`` date, returning null if invalid."""
    iso_date = F.regexp_replace(text, _YYYYMMDD, "$1-$2-$3")
    return F.when(F.rlike(text, F.lit(_YYYYMMDD)), iso_date.try_cast("date"))


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional years from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.datediff(end, start) / DAYS_PER_YEAR
