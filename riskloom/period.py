"""Date ranges and date argument parsing for jobs."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | str


def parse_date_arg(value: DateLike) -> date:
    """Convert a date or ``YYYYMMDD`` string to a date, raising ``ValueError`` if it is invalid."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch("[0-9]{8}", value):
        raise ValueError(f"{value!r} is not a date in the form YYYYMMDD")
    try:
        return date(int(value[:4]), int(value[4:6]), int(value[6:]))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real date: {error}") from None


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``begin`` to ``end``."""

    begin: date
    end: date

    def __post_init__(self) -> None:
        if self.begin > self.end:
            raise ValueError(
                f"the begin date {self.begin} is after the end date {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.begin}..{self.end}"

    @classmethod
    def parse(cls, begin: DateLike, end: DateLike) -> Period:
        return cls(parse_date_arg(begin), parse_date_arg(end))

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    def with_lookback(self, *, months: int = 0, days: int = 0) -> Period:
        """Extend the period backward, clamping to month end if the target month is too short."""
        year, month = divmod(self.begin.year * 12 + self.begin.month - 1 - months, 12)
        month_end = Period.month_of(date(year, month + 1, 1)).end
        begin = month_end.replace(day=min(self.begin.day, month_end.day))
        return Period(begin - timedelta(days=days), self.end)

    def covers(self, date_col: str = "date") -> Column:
        return F.col(date_col).between(self.begin, self.end)
