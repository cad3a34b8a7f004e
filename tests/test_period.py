from datetime import date, datetime

import pytest

from riskloom import Period


def test_parse_accepts_strings_dates_and_timestamps():
    expected = Period(date(2024, 2, 29), date(2024, 3, 1))
    assert Period.parse("20240229", "20240301") == expected
    assert Period.parse(date(2024, 2, 29), datetime(2024, 3, 1, 18)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "20240231",
        "2024-01-05",
        "2024015",
        "20240105\n",
        "２０２４０１０５",
        "",
        None,
        20240105,
    ],
)
def test_parse_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="is not a"):
        Period.parse(text, "20241231")


def test_parse_rejects_end_before_begin():
    with pytest.raises(ValueError, match="is after"):
        Period.parse("20240102", "20240101")


@pytest.mark.parametrize(
    ("begin", "lookback", "expected"),
    [
        ("20240101", {"days": 14}, date(2023, 12, 18)),
        ("20240101", {"months": 13}, date(2022, 12, 1)),
        ("20240331", {"months": 13}, date(2023, 2, 28)),
        ("20250331", {"months": 13}, date(2024, 2, 29)),
    ],
)
def test_lookback(begin, lookback, expected):
    assert Period.parse(begin, "20251231").with_lookback(**lookback).begin == expected


def test_month_of():
    assert Period.month_of(date(2024, 2, 10)) == Period.parse("20240201", "20240229")
