"""Industry allocation queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.panel import DateAxis
from riskloom.period import DateLike
from riskloom.plans.allocation import quality, reports
from riskloom.plans.allocation.industries import (
    LEVELS,
    IndustryLookup,
    industry_weights,
    with_industry_rank,
    with_industry_name,
)
from riskloom.plans.common import (
    DEFAULT_BEGIN,
    DEFAULT_END,
    UnitFilter,
    read_permissions,
    create_temp_store,
)
from riskloom.plans.market.panels import MarketData
from riskloom.scratch import materialize
from riskloom.sources.feeds import Feeds
from riskloom.sources.tables import HOLDINGS, INDUSTRY_MEMBERS, INDUSTRY_NAMES, UNIT_DAY


def holdings_with_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position with its point-in-time industry codes and names."""
    feeds = Feeds(spark, data_dir)
    positions, industries = _read_positions_and_industries(feeds)
    df = industries.classify(positions.select(*UNIT_DAY, "stk_code", "mv", "weight"))
    for code_col in LEVELS.values():
        df = with_industry_name(
            df, feeds.read(INDUSTRY_NAMES), code_col, f"{code_col}_name"
        )
    return df


def top_industries(spark: SparkSession, data_dir: str, leading: int = 3) -> DataFrame:
    """Return each portfolio's top industries per date and level. Ties can change the row count."""
    feeds = Feeds(spark, data_dir)
    positions, industries = _read_positions_and_industries(feeds)
    group_keys = [*UNIT_DAY, "ind_level"]
    weights = industry_weights(industries.classify(positions)).filter(
        F.isnotnull("ind_code")
    )
    top_df = with_industry_rank(weights, group_keys).filter(
        F.col("avg_rank") <= leading
    )
    named_df = with_industry_name(
        top_df, feeds.read(INDUSTRY_NAMES), "ind_code", "ind_name"
    )
    return named_df.select(
        *group_keys, "ind_code", "ind_name", "weight_ind", "avg_rank"
    )


def unit_unclassified_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's unclassified weight per date and industry level."""
    positions, industries = _read_positions_and_industries(Feeds(spark, data_dir))
    return quality.unclassified_weight(industries.classify(positions))


def industry_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlaps and gaps in industry membership history, to report to the data vendor."""
    return quality.find_membership_gaps_and_overlaps(
        Feeds(spark, data_dir).read(INDUSTRY_MEMBERS)
    )


def active_industry_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's daily active industry weights (portfolio minus market weight)."""
    feeds = Feeds(spark, data_dir)
    positions = feeds.read(HOLDINGS)
    dates = DateAxis.of(positions)
    market_values = MarketData(feeds).derivative_panel(["total_mv"], dates)
    return reports.active_weights(
        positions, market_values, IndustryLookup.read(feeds, dates)
    )


def industry_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each portfolio's industry weights between consecutive month ends."""
    return reports.compute_industry_rotation(
        *_read_positions_and_industries(Feeds(spark, data_dir))
    )


def concentration_spells(
    spark: SparkSession, data_dir: str, limit: float = 0.5
) -> DataFrame:
    """Return the periods in which a portfolio's top three industries together exceed ``limit``."""
    return reports.find_concentration_streaks(
        *_read_positions_and_industries(Feeds(spark, data_dir)), limit
    )


def approx_industry_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct portfolio and stock counts per industry, by month and overall."""
    return reports.estimate_industry_breadth(
        *_read_positions_and_industries(Feeds(spark, data_dir))
    )


def _read_positions_and_industries(feeds: Feeds) -> tuple[DataFrame, IndustryLookup]:
    positions = feeds.read(HOLDINGS)
    return positions, IndustryLookup.read(feeds, DateAxis.of(positions))
