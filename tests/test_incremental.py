"""Tests for incremental jobs: correctness, I/O cost and restart behaviour."""

from datetime import datetime, time
from itertools import count, product

import pytest

from riskloom import Period, Store
from riskloom.operators.panel import DateAxis
from riskloom.plans.exposure.jobs import BASIC, STYLE, TECHNICAL, VALUE, MarketFactors
from riskloom.plans.exposure.prepared import roll_technical_exposures
from riskloom.plans.market import factors
from riskloom.plans.market.panels import MarketData
from riskloom.plans.market.technical_state import (
    ROLLED_FACTORS,
    TECHNICAL_STATE,
    roll_forward,
)
from riskloom.plans.upkeep import corrections, ingestion, refresh
from riskloom.sources import tables
from riskloom.sources.messages import DIVIDENDS
from riskloom.sources.tables import (
    DERIVATIVE_A,
    DERIVATIVE_HK,
    FEED_MESSAGES,
    HOLDINGS,
    QUOTES,
)
from tests.compare import assert_same_rows
from tests.costs import RawFeedFolder, measured, partition_names
from tests.frames import day, collect_sorted_rows


@pytest.fixture
def raw(spark, tmp_path):
    return RawFeedFolder(spark, tmp_path / "raw tables")


def evening_timestamp(day_number):
    return datetime.combine(day(day_number), time(18))


def fail(*args, **kwargs):
    raise OSError("cluster lost")


def quote(load_id, day_number, code, price, volume=5.0):
    return (
        load_id,
        day(day_number),
        code,
        "A",
        price,
        volume,
        evening_timestamp(day_number),
    )


def sizes(load_id, day_number, code, mv=100.0, pe=10.0, shares=50.0):
    return (
        load_id,
        day(day_number),
        code,
        mv,
        mv,
        shares,
        pe,
        2.0,
        4.0,
        evening_timestamp(day_number),
    )


def position(load_id, unit_id, day_number, code, weight=0.5):
    return (
        load_id,
        unit_id,
        day(day_number),
        code,
        10.0,
        weight,
        evening_timestamp(day_number),
    )


def dividend(load_id, code, date_text, cash, arrival_day):
    return (
        load_id,
        "dividend_a",
        None,
        code,
        date_text,
        f'{{"cash": {cash}}}',
        evening_timestamp(arrival_day),
    )


def send_classification(raw, codes, days):
    members = (
        (n, code, day(-999), None, code, code, evening_timestamp(0))
        for n, code in enumerate(codes)
    )
    raw.send(tables.INDUSTRY_MEMBERS, members)
    stock_days = enumerate(product(days, codes))
    scores = (
        (n, day(x), code, *[float(ord(code))] * 10, evening_timestamp(x))
        for n, (x, code) in stock_days
    )
    raw.send(tables.STYLE_FACTORS, scores)


def test_daily_message_refresh_does_not_rescan_history(raw, store):
    stock_days = enumerate(product(range(1, 367, 3), "abcdefghij"))
    history = [
        dividend(n, code, f"{day(x):%Y%m%d}", 1, x) for n, (x, code) in stock_days
    ]
    bad_date_rows = [dividend(5000 + x, "a", "soon", 1, x) for x in range(1, 330, 9)]
    raw.send(FEED_MESSAGES, history + bad_date_rows)
    refresh.refresh_messages(raw.feeds, store, "20240101", "20241130", DIVIDENDS)
    # Send a duplicate, a correction, a stale load_id, a new key and an unparseable date.
    new_rows = [
        dividend(9000, "a", "20241229", 2, 365),
        dividend(-1, "b", "20241229", 3, 365),
    ]
    new_rows += [
        dividend(9001, "z", "20241229", 4, 365),
        dividend(9002, "a", "2024-12", 5, 365),
    ]
    with raw.history_unreadable(), measured(store) as metrics:
        raw.send(FEED_MESSAGES, [history[-1], *new_rows])
        refresh.refresh_messages(raw.feeds, store, "20241229", "20241229", DIVIDENDS)
    assert metrics.rows_read == 20 and metrics.rows_written < 40

    stored = collect_sorted_rows(
        store.read(DIVIDENDS.table, Period(day(364), day(364))), "stk_code", "cash"
    )
    assert stored == [("a", 2), *((code, 1) for code in "bcdefghij"), ("z", 4)]
    assert (
        store.read(ingestion.REJECTED_MESSAGES).filter("reason = 'bad_date'").count()
        == 38
    )
    audit_df = (
        store.read(ingestion.MESSAGE_RUNS).filter("run_no = 2").drop("run_no", "feed")
    )
    assert collect_sorted_rows(audit_df) == [
        ("20241229", 3, 0, 1, 1, 11),
        ("unreadable", 1, 1, 0, 0, 0),
    ]
    with raw.history_unreadable(), measured(store) as metrics:
        ingestion.ingest_messages(raw.feeds, store)
    assert not metrics.read and not metrics.written


def test_factors_roll_forward_and_reread_history_only_for_old_corrections(raw, store):
    def assert_matches_full_recompute(run_no, day_number):
        expected_df = factors.technical_factors(MarketData(raw.feeds).trading_panel())
        actual_df = (
            store.read(ROLLED_FACTORS)
            .filter(f"run_no = {run_no}")
            .select(*expected_df.columns)
        )
        assert_same_rows(
            actual_df.toArrow(),
            expected_df.filter(expected_df.date == day(day_number)).toArrow(),
        )
        return {row.stk_code: row for row in actual_df.collect()}

    # "a" trades daily with one erroneous price spike. "b" has been suspended since well before the lookback window.
    prices = (
        quote(x, x, "a", 500.0 if x == 590 else 10.0 + x % 7) for x in range(1, 601)
    )
    raw.send(
        QUOTES,
        [*prices, *(quote(700 + x, x, "b", float(x), float(x)) for x in (1, 2, 3))],
    )
    raw.send(
        DERIVATIVE_A, [*(sizes(x, x, "a") for x in range(1, 601)), sizes(0, 1, "b")]
    )
    roll_forward(raw.feeds, store)
    assert assert_matches_full_recompute(0, 600)["a"].distance_1y < -0.9
    assert collect_sorted_rows(
        store.read(TECHNICAL_STATE).selectExpr("size(quotes)")
    ) == [(1,), (245,)]

    with raw.history_unreadable():
        ignored_quotes = [quote(-5, 599, "a", 900.0), quote(803, 5, "a", 900.0)]
        raw.send(
            QUOTES,
            [quote(801, 601, "a", 12.0), quote(802, 590, "a", 11.0), *ignored_quotes],
        )
        raw.send(
            DERIVATIVE_HK, [(999, day(600), "a", *[7.0] * 5, evening_timestamp(601))]
        )
        roll_forward(raw.feeds, Store(store.spark, store.folder.path))
    assert assert_matches_full_recompute(1, 601)["a"].distance_1y == pytest.approx(
        12 / 16 - 1
    )

    raw.send(QUOTES, [quote(900, 3, "b", None, None)])
    roll_forward(raw.feeds, store)
    assert assert_matches_full_recompute(2, 601)["b"].turn20 == pytest.approx(2 / 50)
    with measured(store) as metrics:
        roll_forward(raw.feeds, store)
    assert not metrics.written and store.read(ROLLED_FACTORS).count() == 6

    # The portfolio job only has a 13-month lookback, so it no longer finds factors for "b".
    raw.send(HOLDINGS, [position(1, 1, 601, "a"), position(2, 1, 601, "b")])
    period = roll_technical_exposures(raw.feeds, store)
    recomputed_df = TECHNICAL.compute(raw.feeds, period, None)
    assert_same_rows(store.read(TECHNICAL.table).toArrow(), recomputed_df.toArrow())
    assert collect_sorted_rows(store.read(TECHNICAL.table), "distance_1y") == [
        (12 / 16 - 1,)
    ]


def test_corrections_recompute_only_affected_dates(raw, spark, tmp_path):
    def apply_and_verify_corrections():
        affected_dates = corrections.apply_market_corrections(
            raw.feeds, store, day(1), day(9)
        )
        for job in (BASIC, VALUE):
            expected_df = job.compute(raw.feeds, Period(day(1), day(9)), None)
            assert_same_rows(store.read(job.table).toArrow(), expected_df.toArrow())
        return [[dt.day for dt in axis.days] for axis in affected_dates.values()]

    # "c" is in no portfolio and has a gap after day 2. "d" starts on day 8. No stock has data for day 9.
    store = Store(spark, tmp_path / "store", "day")
    days_by_code = dict.fromkeys("ab", range(1, 9))
    stock_days = [
        (x, code)
        for code, days in (days_by_code | {"c": (1, 2, 5), "d": [8]}).items()
        for x in days
    ]
    raw.send(
        DERIVATIVE_A, (sizes(n, *key, mv=100.0 + n) for n, key in enumerate(stock_days))
    )
    holdings = enumerate(product(range(1, 10), [(1, "a"), (1, "b"), (2, "d")]))
    raw.send(
        HOLDINGS, (position(n, unit, x, code) for n, (x, (unit, code)) in holdings)
    )
    refresh.load_whole(raw.feeds, store, [HOLDINGS])
    corrections.build_market_exposures(raw.feeds, store, day(1), day(9))

    raw.send(DERIVATIVE_A, [sizes(100, 2, "c", mv=7.0), sizes(101, 8, "d", mv=None)])
    raw.send(
        DERIVATIVE_A, [sizes(102, 6, "a", mv=105.0), sizes(-1, 7, "a", mv=1.0, pe=1.0)]
    )
    with measured(store) as metrics:
        assert apply_and_verify_corrections() == [[2, 3, 4, 8], []]
    assert len(
        partition_names(metrics.written, BASIC.table)
    ) == 4 and not partition_names(metrics.written, VALUE.table)
    assert collect_sorted_rows(
        store.read(BASIC.table).select("unit_id").distinct()
    ) == [(1,)]

    # Another job ingests a correction first, and it is then redelivered with a higher load_id.
    # A row whose measures are all null adds a date to the axis.
    raw.send(DERIVATIVE_A, [sizes(103, 5, "b", pe=20.0)])
    refresh.refresh_dates(raw.feeds, store, day(5), day(5), DERIVATIVE_A)
    raw.send(DERIVATIVE_A, [sizes(104, 5, "b", pe=20.0)])
    raw.send(DERIVATIVE_HK, [(1, day(9), "h", *[None] * 5, evening_timestamp(9))])
    assert apply_and_verify_corrections() == [[5, 9], [5, 9]]
    with measured(store) as metrics:
        corrections.apply_market_corrections(raw.feeds, store, day(1), day(9))
    assert not metrics.written


def test_sparse_dates_use_only_their_lookback_windows(raw):
    # "b" is suspended when the last date's window begins, and "c" is listed within that window.
    days_by_code = {
        "a": range(1, 901),
        "b": [*range(1, 500), *range(700, 901)],
        "c": range(800, 901),
    }
    stock_days = list(
        enumerate((x, code) for code in days_by_code for x in days_by_code[code])
    )
    raw.send(
        QUOTES, (quote(n, *key, 10.0 + n % 11, 1.0 + n % 5) for n, key in stock_days)
    )
    raw.send(
        DERIVATIVE_A,
        (sizes(n, *key, shares=50.0 + n % 3) for n, key in stock_days[::40]),
    )
    target_dates = DateAxis(map(day, (5, 300, 880)))
    market = MarketData(raw.feeds)
    assert (
        len(market.quote_dates.leading_up_to(target_dates, factors.YEAR))
        == 5 + 244 + 244
    )
    actual_df = (
        MarketFactors(only_dates=target_dates)
        .technical(raw.feeds, Period(day(1), day(900)))
        .rows
    )
    expected_df = factors.technical_factors(market.trading_panel()).filter(
        target_dates.contains("date")
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
