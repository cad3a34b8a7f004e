from bisect import bisect_left
from datetime import date
from math import log, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.intervals import join_spans, monthly_spans
from riskloom.operators.panel import DateAxis, fill_forward
from riskloom.operators.rolling import TrailingStat, with_trailing_stats
from riskloom.plans.market import factors
from riskloom.plans.market.panels import merge_markets
from riskloom.sources.tables import DERIVATIVE_A, DERIVATIVE_HK
from tests.frames import collect_by_date, day, create_df, collect_sorted_rows


def create_series_df(spark, column, values):
    rows = [(day(day_number), "a", value) for day_number, value in enumerate(values)]
    return create_df(spark, f"date date, stk_code string, {column} double", rows)


def test_date_axis_position_and_membership(spark):
    axis = DateAxis(
        [
            date.max,
            *(day(day_number) for day_number in range(2, 150) if day_number % 7 < 5),
        ]
    )
    dates = [*map(day, range(200)), date.max]
    dates_df = create_df(spark, "date date", [(dt,) for dt in dates])
    indexed_df = dates_df.withColumns(
        {"position": axis.position("date"), "on": axis.contains("date")}
    )
    assert collect_by_date(indexed_df, "position") == [
        bisect_left(axis.days, dt) for dt in dates
    ]
    assert collect_by_date(indexed_df, "on") == [dt in axis.days for dt in dates]


def test_forward_fills_columns_independently_from_off_axis_dates(spark):
    observations = [
        (day(1), "a", 1.0, 5.0),
        (day(4), "a", None, 0.0),
        (day(9), "a", 9.0, 9.0),
        (day(5), "b", None, None),
    ]
    df = create_df(
        spark, "date date, stk_code string, x double, y double", observations
    )
    assert collect_sorted_rows(
        fill_forward(df, DateAxis([day(2), day(3), day(5)]), ["x", "y"])
    ) == [
        (day(2), "a", 1.0, 5.0),
        (day(3), "a", 1.0, 5.0),
        (day(5), "a", 1.0, 0.0),
        (day(5), "b", None, None),
    ]


def test_a_share_row_overrides_hk_row_even_with_nulls(spark):
    a_share_df = create_df(
        spark, DERIVATIVE_A.schema, [(day(1), "both", None, 2.0, 3.0, 4.0, 5.0, 6.0)]
    )
    hk_rows = [(day(1), code, 10.0, 30.0, 40.0, 50.0, 60.0) for code in ("both", "hk")]
    assert collect_sorted_rows(
        merge_markets(a_share_df, create_df(spark, DERIVATIVE_HK.schema, hk_rows))
    ) == [
        (day(1), "both", None, 2.0, 3.0, 4.0, 5.0, 6.0),
        (day(1), "hk", 10.0, 10.0, 30.0, 40.0, 50.0, 60.0),
    ]


def test_return_over_gap_is_attributed_to_next_quote(spark):
    quotes_df = create_series_df(spark, "adj_close", [10.0, None, 12.0])
    panel = fill_forward(quotes_df, DateAxis.of(quotes_df), ["adj_close"])
    assert collect_by_date(factors.with_returns(panel), "ret") == pytest.approx(
        [None, 0.0, 0.2]
    )


def test_distance_from_high(spark):
    panel = factors.with_distance_from_high(
        create_series_df(spark, "adj_close", [10.0, 12.0, 9.0])
    )
    assert collect_by_date(panel, "distance_1y") == [0.0, 0.0, -0.25]


def test_constant_prices_have_zero_volatility(spark):
    panel = factors.with_volatility(
        create_series_df(spark, "adj_close", [1.0, 3.0, 3.0, 3.0]), [2]
    )
    assert collect_by_date(panel, "std2") == [
        None,
        None,
        pytest.approx(sqrt(2 * 243)),
        0.0,
    ]


def test_listing_age_is_negative_before_listing(spark):
    master_df = create_df(
        spark, "stk_code string, list_date date", [("a", day(2)), ("b", None)]
    )
    ages_df = factors.listing_ages(master_df, DateAxis([day(1), day(2), day(3)]))
    assert collect_by_date(ages_df, "list_years") == [-1 / 365.25, 0.0, 1 / 365.25]
    assert collect_by_date(ages_df, "list_years_log") == pytest.approx(
        [None, None, log(1 / 365.25)]
    )


@pytest.mark.parametrize("length", [2, 16, 21, 90])
def test_trailing_stats_match_numpy_with_nulls_and_outliers(spark, configure, length):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 33)
    values = 1000 + np.random.default_rng(0).normal(size=400)
    values[[3, 120]], values[150] = np.nan, 1e15
    panel = create_series_df(spark, "x", values).withColumn(
        "x", F.nanvl("x", F.lit(None))
    )
    other_stock_df = panel.withColumns({"stk_code": F.lit("0"), "x": F.lit(1e9)})
    reference_funcs = {"mean": np.mean, "std": lambda window: np.std(window, ddof=1)}
    stat_specs = {
        name: TrailingStat(name, "x", length) for name in [*reference_funcs, "max"]
    }
    actual_pdf = with_trailing_stats(panel.union(other_stock_df), stat_specs).toPandas()
    actual_pdf = actual_pdf[actual_pdf["stk_code"] == "a"].sort_values("date")

    padded = np.concatenate([np.full(length - 1, np.nan), values])
    windows = np.lib.stride_tricks.sliding_window_view(padded, length)
    for name, func in reference_funcs.items():
        np.testing.assert_allclose(
            actual_pdf[name], list(map(func, windows)), rtol=1e-9
        )
    np.testing.assert_array_equal(actual_pdf["max"], np.nanmax(windows, axis=1))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_older_membership_resumes_when_newer_one_ends(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("riskloom.operators.intervals._BROADCAST_ROWS", broadcast_rows)
    history = [
        ("a", day(3), day(70), "outer"),
        ("a", day(30), day(33), "inner"),
        ("a", day(40), day(41), None),
        ("a", day(50), day(45), "backwards"),
    ]
    expected = {2: None, 3: "outer", 30: "inner", 32: "inner", 33: "outer", 40: None}
    expected |= {47: "outer", 50: "outer", 69: "outer", 70: None}
    df = create_df(
        spark,
        "date date, stk_code string",
        [(day(day_number), "a") for day_number in expected],
    )
    schema = "stk_code string, valid_from date, valid_to date, code string"
    spans = monthly_spans(
        create_df(spark, schema, history), ["code"], DateAxis.of(df).months()
    )
    assert collect_by_date(join_spans(df, spans), "code") == list(expected.values())
