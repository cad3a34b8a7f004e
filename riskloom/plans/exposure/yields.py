"""Portfolio yields from dividends and analyst forecasts.

Yields are computed once per stock and date before being joined to positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import (
    DateAxis,
    align_panels,
    fill_forward,
    stock_history_window,
)
from riskloom.operators.weighting import weighted_means_nulls_as_zero
from riskloom.plans.common import filter_long_positions
from riskloom.plans.market.panels import MarketData
from riskloom.sources.tables import STOCK_DAY, UNIT_DAY

# Validity windows in calendar days, including the date of the dividend or forecast itself.
DIVIDEND_DAYS = 365
FORECAST_DAYS = 90


def trailing_dividends(dividends: DataFrame, axis: DateAxis) -> DataFrame:
    """Sum ``cash`` per share over the trailing year by stock and date, omitting empty windows."""
    expiry = F.date_add("date", DIVIDEND_DAYS)
    active_dates = axis.between(axis.position("date"), axis.position(expiry))
    payments = dividends.select(
        F.explode(active_dates).alias("date"), "stk_code", "cash"
    )
    return payments.groupBy(*STOCK_DAY).agg(F.sum("cash").alias("cash"))


def point_in_time_forecasts(forecasts: DataFrame, axis: DateAxis) -> DataFrame:
    """Return each stock's ``eps`` from the latest unexpired forecast loaded as of each date.

    ``forecasts`` must contain every valid delivery, since a correction must not apply before its
    load date. The latest forecast also expires last, so a running maximum finds it.
    """
    effective_date = F.greatest("date", F.col("loaded_at").cast("date"))
    forecast = F.struct(F.col("date").alias("dated"), "load_id", "eps")
    updates = forecasts.select(
        "stk_code", effective_date.alias("date"), forecast.alias("forecast")
    )
    daily = updates.groupBy(*STOCK_DAY).agg(F.max("forecast").alias("forecast"))
    latest = daily.withColumn(
        "forecast", F.max("forecast").over(stock_history_window())
    )
    is_unexpired = F.datediff("date", "forecast.dated") < FORECAST_DAYS
    unexpired = fill_forward(latest, axis, ["forecast"]).filter(is_unexpired)
    return unexpired.select(*STOCK_DAY, "forecast.eps")


def dividend_yields(
    positions: DataFrame, market: MarketData, dividends: DataFrame
) -> DataFrame:
    """Compute the trailing ``dividend_yield`` of priced long positions per date and unit."""
    axis = DateAxis.of(positions)
    panel = align_panels(
        market.price_panel(axis), trailing_dividends(dividends, axis), "left"
    )
    yields = _portfolio_yield(
        positions, panel.fillna(0.0, "cash"), "cash", "dividend_yield"
    )
    return yields.drop("n_covered")


def forecast_yields(
    positions: DataFrame, market: MarketData, forecasts: DataFrame
) -> DataFrame:
    """Average ``forecast_yield`` per date and unit over the ``n_covered`` long positions with one."""
    axis = DateAxis.of(positions)
    panel = align_panels(
        market.price_panel(axis), point_in_time_forecasts(forecasts, axis)
    )
    return _portfolio_yield(positions, panel, "eps", "forecast_yield")


def _portfolio_yield(
    positions: DataFrame, panel: DataFrame, per_share_col: str, yield_col: str
) -> DataFrame:
    priced_stocks = panel.filter("adj_close > 0")
    stock_yields = priced_stocks.select(
        *STOCK_DAY, F.try_divide(per_share_col, "adj_close").alias(yield_col)
    )
    covered_positions = lookup_join(
        filter_long_positions(positions), stock_yields, STOCK_DAY
    )
    unit_yields = covered_positions.groupBy(*UNIT_DAY).agg(
        *weighted_means_nulls_as_zero([yield_col]), F.count("weight").alias("n_covered")
    )
    return unit_yields.filter(F.isnotnull(yield_col))
