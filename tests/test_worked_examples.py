"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import datetime, time
from math import log
from pathlib import Path

import pytest
from pytest import approx

from riskloom import Feeds, Period
from riskloom.cli import QUERIES
from riskloom.operators.weighting import weighted_means_skip_nulls
from riskloom.plans.exposure.jobs import MarketFactors
from riskloom.plans.market.panels import HK_COLUMN_MAPPING
from riskloom.plans.upkeep.tasks import Request, run_task
from tests import awkward_tables
from tests.frames import day, create_df, collect_sorted_rows

SNAPSHOTS = {"stock_master", "trade_calendar", "user_units"}
INDUSTRIES = [(code, day(-99), None, code.upper(), None) for code in "abcd"]


def noon_timestamp(number):
    return datetime.combine(day(number), time(12))


@pytest.fixture
def folder(tmp_path):
    """Return a table writer that gives feed rows a load ID and a default load time on day 1."""

    def add_load_metadata(number, row):
        return (
            number,
            *row,
            *([] if isinstance(row[-1], datetime) else [noon_timestamp(1)]),
        )

    def write_tables(**inputs):
        rows_by_table = {
            name: (
                rows
                if name in SNAPSHOTS
                else [
                    add_load_metadata(*indexed_row) for indexed_row in enumerate(rows)
                ]
            )
            for name, rows in inputs.items()
        }
        return awkward_tables.write(tmp_path, rows_by_table)

    return write_tables


@pytest.fixture
def report(spark, folder):
    return lambda name, **inputs: QUERIES[name](spark, folder(**inputs))


def make_holding_rows(unit_id, number, **weights):
    return [
        (unit_id, day(number), code, 100.0, weight) for code, weight in weights.items()
    ]


def quoted(number, **prices):
    return [(day(number), code, "A", price, 1.0) for code, price in prices.items()]


def make_valuation_rows(number, **market_values):
    return [
        (day(number), code, mv, mv, 1.0, 20.0, 2.0, 4.0)
        for code, mv in market_values.items()
    ]


def test_dividend_yield_uses_trailing_one_year_window(report):
    dividends = {"20230102": 9, "20230103": 1, "20240102": 2, "20240103": 9}
    result_df = report(
        "unit_dividend_yield",
        holdings=make_holding_rows(1, 2, a=0.1, b=0.3, unpriced=0.6),
        stock_quotes=quoted(1, a=30.0, b=5.0),
        feed_messages=[
            ("dividend_a", None, "a", date, f'{{"cash": {cash}}}')
            for date, cash in dividends.items()
        ],
    )
    assert collect_sorted_rows(result_df) == [(day(2), 1, approx(0.25 * 3 / 30))]


def test_forecast_applies_from_load_date_until_stale(report):
    result_df = report(
        "unit_forecast_yield",
        holdings=[
            row
            for n in (1, 2, 3, 90, 91)
            for row in make_holding_rows(1, n, a=0.5, b=0.5)
        ],
        stock_quotes=quoted(1, a=20.0, b=5.0),
        feed_messages=[
            (
                "consensus_a",
                None,
                "a",
                "20240101",
                '{"eps": 1, "by": 1, "by": 2}',
                noon_timestamp(2),
            ),
            ("consensus_a", None, "a", "20240101", '{"eps": 2}', noon_timestamp(3)),
        ],
    )
    yields = collect_sorted_rows(result_df, "date", "forecast_yield")
    assert yields == [(day(2), 0.05), (day(3), 0.1), (day(90), 0.1)]


def test_quote_gap_spans_holidays_and_null_prices(report):
    result_df = report(
        "quote_gaps",
        stock_master=[("a", "A", "", None)],
        trade_calendar=[(day(n), n != 4, True) for n in range(1, 10)],
        stock_quotes=[
            *quoted(2, a=1.0),
            *quoted(5, a=None),
            *quoted(6, a=1.0),
            *quoted(7, a=1.0),
        ],
    )
    assert collect_sorted_rows(result_df) == [("a", day(3), day(5), 2)]


def test_concentration_spell_ends_at_threshold_and_spans_missing_dates(report):
    top_weight_by_day = {1: 0.4, 5: 0.5, 6: 0.25, 7: 0.3}
    holdings = [
        row
        for n, weight in top_weight_by_day.items()
        for row in make_holding_rows(1, n, a=weight, b=0.15, c=0.1, d=0.05)
    ]
    result_df = report(
        "concentration_spells", holdings=holdings, industry_members=INDUSTRIES
    )
    assert collect_sorted_rows(result_df) == [
        (1, day(1), day(5), 2, approx(0.75)),
        (1, day(7), day(7), 1, approx(0.55)),
    ]


def test_industry_rotation_compares_consecutive_month_ends(report):
    holdings = [
        *make_holding_rows(1, 5, c=0.9),
        *make_holding_rows(1, 31, a=0.5),
        *make_holding_rows(1, 40, b=0.25),
        *make_holding_rows(1, 100, a=1.0),
    ]
    assert collect_sorted_rows(
        report("industry_rotation", holdings=holdings, industry_members=INDUSTRIES)
    ) == [
        (1, day(40), "A", 0.5, 0, -0.5),
        (1, day(40), "B", 0, 0.25, 0.25),
    ]


def test_detects_overlaps_gaps_and_empty_intervals_in_industry_history(report):
    intervals = [(1, 10), (10, 20), (15, 30), (32, 32), (35, None), (50, None)]
    memberships = [
        ("a", day(begin), end and day(end), "A", None) for begin, end in intervals
    ]
    result_df = report("industry_history_faults", industry_members=memberships)
    assert collect_sorted_rows(result_df, "valid_from", "fault", "covered_until") == [
        (day(15), "overlap", day(20)),
        (day(32), "empty", day(30)),
        (day(35), "gap", day(30)),
        (day(50), "overlap", None),
    ]


def test_weighted_mean_preserves_tiny_weight_when_short_position_value_is_null(spark):
    df = create_df(spark, "weight double, x double", [(1e-15, 3.0), (-0.5, None)])
    assert collect_sorted_rows(df.agg(*weighted_means_skip_nulls(["x"]))) == [
        approx((3.0,))
    ]


@pytest.fixture
def one_stock(spark, folder):
    data_dir = folder(
        holdings=[*make_holding_rows(1, 2, a=0.5), *make_holding_rows(2, 2, hk=0.5)],
        user_units=[("desk", 1)],
        stock_quotes=[*quoted(0, a=16.0), *quoted(1, a=10.0), *quoted(2, a=8.0)],
        derivative_a=make_valuation_rows(2, a=50.0),
        derivative_hk=[(day(2), "hk", 70.0, 1.0, 10.0, 5.0, 8.0)],
        style_factors=[(day(2), "a", *[1.5] * 10)],
        industry_members=INDUSTRIES,
    )
    return Feeds(spark, data_dir)


@pytest.mark.parametrize(
    ("code", "table", "column", "value"),
    [
        ("basic_exposure", "unit_factor_basic", "mv_log", log(50)),
        ("technical_exposure", "unit_factor_tech", "distance_1y", -0.5),
        ("value_exposure", "unit_factor_value", "ep_ttm", 0.05),
        ("style_exposure", "unit_factor_style", "beta", 1.5),
    ],
)
def test_analysis_task_populates_output_table(
    spark, one_stock, store, code, table, column, value
):
    assert run_task(Request(code, "desk", day(1), day(31)), one_stock, store).success
    files = map(str, Path(store.folder.path, table).rglob("*.parquet"))
    assert collect_sorted_rows(spark.read.parquet(*files), "unit_id", column) == [
        (1, approx(value))
    ]


def test_jobs_accept_custom_horizons_and_column_mapping(one_stock):
    factors = MarketFactors(
        horizons=[2], stand_ins=HK_COLUMN_MAPPING | {"pb_lf": "ps_ttm"}
    )
    _, technical_job, value_job = factors.jobs()
    january = Period(day(1), day(31))
    assert collect_sorted_rows(
        technical_job.compute(one_stock, january, [1]), "mom2"
    ) == [(-0.5,)]
    assert collect_sorted_rows(value_job.compute(one_stock, january, [2]), "bp_lf") == [
        (0.125,)
    ]


def test_zero_fill_audit_classifies_zeros_by_cause(report):
    ratios = {"a": (20.0, 2.0), "b": (-20.0, 2.0), "c": (None, 2.0)}
    derivatives = [
        (day(1), code, 100.0, 100.0, 1.0, *ratios[code], 4.0) for code in ratios
    ]
    holdings = [
        *make_holding_rows(1, 1, a=0.5, b=0.5),
        *make_holding_rows(2, 1, c=0.5),
        *make_holding_rows(3, 1, a=0.3, b=-0.3, c=0.5),
    ]
    result_df = report(
        "unit_zero_fill_audit", holdings=holdings, derivative_a=derivatives
    )
    valuation_df = result_df.filter("table_name = 'unit_factor_value'")
    assert collect_sorted_rows(
        valuation_df, "unit_id", "factor", "n_positions", "n_covered", "status"
    ) == [
        (1, "ep_ttm", 2, 2, "real"),
        (2, "ep_ttm", 1, 0, "no_value"),
        (3, "ep_ttm", 3, 2, "no_weight"),
    ]


def test_quintile_backtest_skips_rebalance_in_months_with_fewer_than_five_stocks(
    report,
):
    def make_score_rows(number, codes):
        return [
            (day(number), code, *[float(rank)] * 10) for rank, code in enumerate(codes)
        ]

    # January's last date and all of February have too few scores. Zero prices count as missing.
    style_factors = [
        *make_score_rows(30, "abcdef"),
        *make_score_rows(31, "abcd"),
        *make_score_rows(65, "cabde"),
    ]
    quotes = [
        *quoted(30, **dict.fromkeys("abcdef", 10.0)),
        *quoted(31, a=20.0),
        *quoted(45, b=5.0),
    ]
    quotes += [*quoted(65, a=0.0, b=4.0), *quoted(66, c=15.0)]
    result_df = report(
        "factor_quintile_backtest", style_factors=style_factors, stock_quotes=quotes
    )
    assert collect_sorted_rows(
        result_df.filter("factor = 'beta' AND quintile = 1").drop("factor", "quintile")
    ) == [
        (day(30), 2, 1, 0),
        (day(31), 2, 1.5, 0),
        (day(45), 2, 1.25, approx(-1 / 6)),
        (day(65), 1, approx(1.2), approx(-0.2)),
        (day(66), 1, approx(1.8), 0),
    ]
