"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from riskloom import Feeds, Period
from riskloom.cli import QUERIES
from riskloom.operators.panel import DateAxis
from riskloom.plans.exposure.jobs import supplied_style_exposures
from riskloom.plans.market import factors
from riskloom.plans.market.panels import MarketData
from riskloom.sources.tables import HOLDINGS
from tests.frames import get_final_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_date_range_is_pushed_down_to_every_scan(feeds, capsys):
    plan = get_final_plan(
        supplied_style_exposures(feeds, Period.parse("20240201", "20240229")), capsys
    )
    for table in ("holdings", "style_factors"):
        [scan] = find_file_scans(plan, table)
        assert (
            "GreaterThanOrEqual(date,2024-02-01), LessThanOrEqual(date,2024-02-29)"
            in scan
        )


def test_holding_dates_are_pushed_down_to_factor_scan(
    spark, data_dir, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    [scan] = find_file_scans(
        get_final_plan(QUERIES["factor_exposure"](spark, data_dir), capsys),
        "style_factors",
    )
    pushed_dates = re.search(r"PushedFilters: .*In\(date, \[(.*?)\]", scan)[1]
    holding_dates = DateAxis.of(Feeds(spark, data_dir).read(HOLDINGS))
    assert sorted(pushed_dates.split(",")) == list(map(str, holding_dates.days))


def test_unused_columns_are_pruned(spark, awkward_dir, capsys):
    [scan] = find_file_scans(
        get_final_plan(QUERIES["daily_returns"](spark, awkward_dir), capsys),
        "stock_quotes",
    )
    assert (
        "ReadSchema: struct<load_id:bigint,date:date,stk_code:string,adj_close:double>"
        in scan
    )


def test_all_technical_factors_share_one_shuffle_by_stock(feeds, capsys):
    plan = get_final_plan(
        factors.technical_factors(MarketData(feeds).trading_panel()), capsys
    )
    assert len(re.findall(r"Exchange hashpartitioning\(stk_code#\d+, \d+\)", plan)) == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("renormalized_weights", "holdings"),
        ("exposure_top_contributors", "holdings"),
        ("industry_style_contribution", "holdings"),
        ("active_industry_weights", "holdings"),
        ("unit_forecast_yield", "holdings"),
        ("top_industries", "holdings"),
        ("stock_listing_age", "stock_master"),
    ],
)
def test_query_scans_table_once_and_avoids_unscalable_operators(
    spark, awkward_dir, capsys, name, table
):
    plan = get_final_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert len(find_file_scans(plan, table)) == 1
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|BroadcastExchange", plan
    )
