"""Stock-level tables and reports, computed from a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import reciprocal
from riskloom.operators.panel import count_stocks, get_axis_and_stock_count
from riskloom.operators.winsorize import winsorize_with_steps
from riskloom.period import DateLike
from riskloom.plans.allocation.industries import IndustryLookup
from riskloom.plans.common import create_temp_store
from riskloom.plans.market import factors, quality
from riskloom.plans.market.backtest import quintile_wealth
from riskloom.plans.market.panels import (
    OPEN_FLAGS,
    MarketData,
    prices_with_staleness,
    trading_days,
)
from riskloom.plans.market.stored_panels import join_panels, store_panels
from riskloom.plans.market.technical_state import ROLLED_FACTORS, roll_forward
from riskloom.scratch import scratch_path
from riskloom.sources.feeds import Feeds
from riskloom.sources.panel_store import PanelStore, estimate_bucket_count
from riskloom.sources.tables import (
    DERIVATIVE_A,
    DERIVATIVE_HK,
    QUOTES,
    STOCK_DAY,
    STOCK_MASTER,
    STYLE_FACTORS,
    STYLES,
)


def merged_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return A and HK stock size and valuation, forward-filled over the dates of both markets."""
    return MarketData(Feeds(spark, data_dir)).derivative_panel()


def limited_price_fill(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Forward-fill prices for at most ``limit`` dates, adding their source date and staleness."""
    return prices_with_staleness(MarketData(Feeds(spark, data_dir)), limit)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's price and return since the previous quote date in either market."""
    return factors.with_returns(MarketData(Feeds(spark, data_dir)).price_panel())


def stock_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's trailing return at six horizons, from a month to a year."""
    return factors.with_momentum(MarketData(Feeds(spark, data_dir)).price_panel()).drop(
        "adj_close"
    )


def stock_distance_from_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's one-year high and its price's relative distance from that high."""
    prices = MarketData(Feeds(spark, data_dir)).price_panel()
    return factors.with_distance_from_high(prices).drop("adj_close")


def stock_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualised volatility at six horizons."""
    return factors.with_volatility(
        MarketData(Feeds(spark, data_dir)).price_panel()
    ).drop("adj_close")


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily turnover (volume / free float) and its mean at six horizons."""
    panel = MarketData(Feeds(spark, data_dir)).trading_panel()
    return factors.with_turnover(panel).drop("adj_close", "vol", "free_share")


def stock_size_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's total and float market value, with their logarithms."""
    panel = MarketData(Feeds(spark, data_dir)).derivative_panel(
        ["total_mv", "float_mv"]
    )
    return factors.size_factors(panel)


def stock_valuation_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's earnings, book and sales yield."""
    panel = MarketData(Feeds(spark, data_dir)).derivative_panel(
        list(factors.YIELDS.values())
    )
    return factors.valuation_yields(panel)


def stock_listing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's listing age in years, and its logarithm, on every trading day."""
    feeds = Feeds(spark, data_dir)
    return factors.listing_ages(feeds.read(STOCK_MASTER), trading_days(feeds))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading-day gaps, from suspensions or missing quotes, that forward filling hides."""
    feeds = Feeds(spark, data_dir)
    calendars = {market: trading_days(feeds, market=market) for market in OPEN_FLAGS}
    return quality.find_price_gaps(
        MarketData(feeds).prices(), feeds.read(STOCK_MASTER), calendars
    )


def market_feed_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks per date that have both a quote and size data, only one, or a correction."""
    feeds = Feeds(spark, data_dir)
    derivatives = [feeds.deliveries(table) for table in (DERIVATIVE_A, DERIVATIVE_HK)]
    return quality.feed_alignment(feeds.deliveries(QUOTES), derivatives)


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily outlier bounds for market value, avoiding the cost of exact medians."""
    bounds = quality.estimate_clip_bounds(
        MarketData(Feeds(spark, data_dir)).derivatives, "total_mv"
    )
    return bounds.withColumnRenamed("median", "median_mv")


def winsorized_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every style score before and after each of the two winsorization steps."""
    scores = Feeds(spark, data_dir).read(STYLE_FACTORS)
    return winsorize_with_steps(scores, STYLES, n_stocks=count_stocks(scores))


def factor_quintile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily wealth and drawdown of equal-weighted style quintiles, rebalanced monthly."""
    feeds = Feeds(spark, data_dir)
    market = MarketData(feeds)
    return quintile_wealth(
        feeds.read(STYLE_FACTORS), STYLES, market.prices(), market.quote_dates
    )


def roll_technical_factors(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[DateLike] = ("20240626", "20240627", "20240628", "20240629"),
) -> DataFrame:
    """Return each stock's technical factors from successive incremental runs.

    The initial state is built from data loaded before the first cutoff. One incremental run follows
    for each later cutoff, and a final run processes the remaining data.
    """
    feeds = Feeds(spark, data_dir)
    store = create_temp_store(spark)
    for snapshot in (*map(feeds.loaded_before, cutoffs), feeds):
        roll_forward(snapshot, store)
    return store.read(ROLLED_FACTORS).filter("run_no > 0")


def join_stored_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quotes, valuations and style scores as bucketed tables and join on stock and date."""
    feeds = Feeds(spark, data_dir)
    dates, n_stocks = get_axis_and_stock_count(feeds.read(QUOTES))
    n_buckets = estimate_bucket_count(n_stocks, len(dates))
    panel_store = PanelStore(spark, scratch_path(spark, "panels"), n_buckets)
    store_panels(feeds, panel_store)
    return join_panels(panel_store)
