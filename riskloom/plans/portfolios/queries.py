"""Reports on portfolios and their positions, computed from a directory of raw tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.panel import DateAxis
from riskloom.period import DateLike
from riskloom.plans.common import (
    DEFAULT_BEGIN,
    DEFAULT_END,
    UnitFilter,
    read_permissions,
)
from riskloom.plans.market.panels import MarketData
from riskloom.plans.portfolios import similarity
from riskloom.sources.feeds import Feeds
from riskloom.sources.messages import UNIT_RECORDS
from riskloom.sources.tables import FEED_MESSAGES, HOLDINGS, STOCK_MASTER


def portfolio_overlap_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each portfolio's ``k`` nearest neighbours by weight overlap."""
    return similarity.find_nearest_neighbours(
        Feeds(spark, data_dir).deliveries(HOLDINGS), k
    )


def portfolio_families(
    spark: SparkSession, data_dir: str, shared: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Group portfolios into connected components of near duplicates."""
    return similarity.group_near_duplicates(
        Feeds(spark, data_dir).deliveries(HOLDINGS), shared
    )
