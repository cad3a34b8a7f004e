"""Exposure and concentration tests with hand-computable expected values."""

from math import inf

import pytest
from pyspark.sql import functions as F

from riskloom import Period
from riskloom.operators.winsorize import ClipWidths, winsorize_with_steps, winsorize
from riskloom.plans.allocation.industries import compute_concentration, industry_weights
from riskloom.plans.exposure import jobs
from riskloom.plans.exposure.kernel import (
    clipped_exposures,
    style_exposures,
    fill_missing_exposures,
)
from riskloom.sources.tables import HOLDINGS, STYLE_FACTORS, STYLES
from tests.compare import assert_same_rows
from tests.frames import day, create_df, collect_sorted_rows


def positions(spark, weights, unit_id=1):
    rows = [(unit_id, day(1), f"s{n}", 1.0, weight) for n, weight in enumerate(weights)]
    return create_df(spark, HOLDINGS.schema, rows)


def panel(spark, **columns):
    schema = ", ".join(f"`{name}` double" for name in columns)
    stocks = enumerate(zip(*columns.values(), strict=True))
    rows = [(day(1), f"s{n}", *values) for n, values in stocks]
    return create_df(spark, f"date date, stk_code string, {schema}", rows)


def collect_by_stock(df, column):
    return [value for _, value in collect_sorted_rows(df, "stk_code", column)]


def test_winsorize_clips_outlier_to_mad_bound(spark):
    factors = panel(spark, **{"odd.name": [1.0, 2.0, 3.0, 4.0, 100.0, None, inf]})
    clipped = collect_by_stock(winsorize(factors, ["odd.name"]), "`odd.name`")
    assert clipped == pytest.approx([1, 2, 3, 4, 7.4478, None, None])


def test_stddev_clip_applies_when_mad_clip_is_skipped(spark):
    factors = panel(spark, x=[0.0, 0.0, 0.0, 4.0])
    widths = ClipWidths(around_mean=1)
    steps = winsorize_with_steps(factors, ["x"], widths)
    assert collect_by_stock(steps, "mad_clipped") == [0, 0, 0, 4]
    assert collect_by_stock(steps, "clipped") == [0, 0, 0, 3]
    assert collect_by_stock(winsorize(factors, ["x"], widths), "x") == [0, 0, 0, 3]


def test_weights_are_renormalized_when_factor_is_missing(spark):
    factors = panel(spark, x=[10.0, None, 20.0], y=[None, None, None])
    exposures = clipped_exposures(
        positions(spark, [0.5, 0.3, 0.2]), factors, ["x", "y"]
    )
    assert collect_sorted_rows(exposures, "x", "y") == [(pytest.approx(9 / 0.7), None)]
    assert collect_sorted_rows(fill_missing_exposures(exposures), "y") == [(0.0,)]
    assert collect_sorted_rows(fill_missing_exposures(exposures.drop("x"))) == []


def test_clip_bounds_use_full_stock_universe(spark):
    factors = panel(spark, x=[100.0, 1.0, 2.0, 3.0, 4.0])
    exposures = clipped_exposures(positions(spark, [0.3]), factors, ["x"])
    assert collect_sorted_rows(exposures, "x") == [(pytest.approx(7.4478),)]


def test_missing_style_score_defaults_to_zero_and_missing_size_drops_stock(spark):
    scores = dict.fromkeys(STYLES, [1.0, 1.0, None]) | {"beta": [2.0, None, 50.0]}
    exposures = style_exposures(
        positions(spark, [0.4, 0.4, 0.2]), panel(spark, **scores)
    )
    assert collect_sorted_rows(exposures, "beta", "size") == [(1.0, 1.0)]


@pytest.mark.parametrize(
    ("weights", "expected"), [([0.1, 0.2, -0.3], None), ([1e-300, 0.0, None], 1.0)]
)
def test_exposure_is_null_for_zero_net_weight_but_not_tiny_weights(
    spark, weights, expected
):
    scores = panel(spark, **dict.fromkeys(STYLES, [1.0, 2.0, 3.0]))
    assert collect_sorted_rows(
        style_exposures(positions(spark, weights), scores), "beta"
    ) == [(expected,)]


def test_exposures_are_invariant_to_weight_scaling(feeds):
    holdings = feeds.read(HOLDINGS)
    scores = feeds.read(STYLE_FACTORS)
    scaled = holdings.withColumn("weight", F.col("weight") * 37.3)
    before, after = (
        clipped_exposures(df, scores, STYLES).toArrow() for df in (holdings, scaled)
    )
    assert_same_rows(after, before)


def test_partial_update_preserves_other_units_and_dates(feeds, store):
    snapshot = feeds.loaded_before("20240401")
    jobs.STYLE.update(snapshot, store, "20240101", "20240630")
    jobs.STYLE.update(feeds, store, "20240215", "20240515", units=[7, 8, 8, 404])

    half_year = Period.parse("20240101", "20240630")
    is_updated = (
        F.col("unit_id").isin(7, 8) & Period.parse("20240215", "20240515").covers()
    )
    unchanged = jobs.supplied_style_exposures(snapshot, half_year).filter(~is_updated)
    updated = jobs.supplied_style_exposures(feeds, half_year).filter(is_updated)
    assert_same_rows(
        store.read(jobs.STYLE.table).toArrow(), unchanged.union(updated).toArrow()
    )


@pytest.mark.parametrize(
    ("weights", "ratios"),
    [
        ([0.4, 0.4, 0.2], (0, 1, 1)),
        ([0.3, 0.2, 0.2, 0.2, 0.1], (0.3, 0.9, 1)),
        ([0.1 + 0.2, 0.3], (0, 0.6, 0.6)),
        ([-0.1], (-0.1, -0.1, -0.1)),
    ],
)
def test_concentration_uses_average_rank_for_ties(spark, weights, ratios):
    df = create_df(
        spark, "unit_id bigint, weight_ind double", [(1, weight) for weight in weights]
    )
    assert collect_sorted_rows(
        compute_concentration(df, ["unit_id"]), "cr1", "cr3", "cr5"
    ) == [pytest.approx(ratios)]


def test_industry_weights_are_net_of_shorts_and_not_rescaled(spark):
    codes = {"ind1": F.when(F.col("stk_code") != "s2", "X"), "ind2": F.lit("Y")}
    weights = industry_weights(positions(spark, [0.5, -0.25, 0.125]).withColumns(codes))
    assert collect_sorted_rows(weights, "ind_level", "ind_code", "weight_ind") == [
        (1, None, 0.125),
        (1, "X", 0.25),
        (2, "Y", 0.375),
    ]
