"""Tests that approximate aggregates stay within their documented error bounds."""

import pytest

from riskloom.plans.allocation.queries import approx_industry_breadth
from riskloom.plans.common_sql import with_shared_ctes
from riskloom.plans.exposure.queries import approx_exposure_quantiles
from riskloom.plans.market.queries import approx_clip_bounds
from tests.compare import run_sql


def exact_results_by_key(query, data_dir, *keys):
    return dict(
        list(run_sql(with_shared_ctes(query), data_dir).to_pandas().groupby(list(keys)))
    )


def assert_is_quantile(estimate, values, probability):
    assert (values <= estimate + 1e-9).mean() >= probability - 0.01
    assert (values >= estimate - 1e-9).mean() >= 0.99 - probability


def test_clip_bounds(spark, any_dir):
    groups = exact_results_by_key(
        "FROM derivatives WHERE total_mv IS NOT NULL", any_dir, "date"
    )
    for row in approx_clip_bounds(spark, any_dir).collect():
        values = groups.pop((row.date,))["total_mv"]
        assert row.n_stocks == len(values)
        assert_is_quantile(row.median_mv, values, 0.5)
        assert_is_quantile(row.mad, abs(values - row.median_mv), 0.5)
        max_deviation = 3 * 1.4826 * row.mad
        bounds = (
            [row.median_mv - max_deviation, row.median_mv + max_deviation]
            if max_deviation
            else [None, None]
        )
        assert [row.lower_bound, row.upper_bound] == pytest.approx(bounds)
    assert not groups


def test_exposure_quantiles(spark, any_dir):
    query = "SELECT *, date_trunc('month', date)::DATE AS month FROM styles_long"
    groups = exact_results_by_key(query, any_dir, "month", "factor")
    for row in approx_exposure_quantiles(spark, any_dir).collect():
        values = groups.pop((row.month_start, row.factor))["exposure"]
        assert row.n_values == len(values)
        for estimate, probability in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_is_quantile(estimate, values, probability)
    assert not groups


def test_industry_breadth(spark, any_dir):
    query = """SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period
        FROM classified WHERE mv > 0"""
    groups = exact_results_by_key(query, any_dir, "ind1", "period")
    for row in approx_industry_breadth(spark, any_dir).collect():
        positions = groups.pop((row.ind1, row.period))
        assert row.n_positions == len(positions)
        assert row.n_units == pytest.approx(
            positions["unit_id"].nunique(), rel=0.05, abs=2
        )
        assert row.n_stocks == pytest.approx(
            positions["stk_code"].nunique(), rel=0.05, abs=2
        )
    assert not groups
