"""Stock factors computed on forward-filled panels. Horizons are measured in panel dates."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import years_between
from riskloom.functions.numeric import ratio, reciprocal, relative_change
from riskloom.operators.panel import DateAxis, stock_history_window
from riskloom.operators.rolling import TrailingStat, with_trailing_stats

# Trading days in a year, and the horizons of momentum, volatility and turnover.
YEAR = 243
HORIZONS = (20, 40, 60, 90, 120, 243)

SIZE_FACTORS = ("mv", "float_mv", "mv_log", "float_mv_log")
AGE_FACTORS = ("list_years", "list_years_log")
# Maps each valuation yield to the price ratio it inverts.
YIELDS = {"ep_ttm": "pe_ttm", "bp_lf": "pb_lf", "sp_ttm": "ps_ttm"}

_YEARLY_HIGH = TrailingStat("max", "adj_close", YEAR)


def size_factors(panel: DataFrame) -> DataFrame:
    """Return total and float market value and their logs, which are null for non-positive values."""
    market_values = panel.select(
        "date", "stk_code", F.col("total_mv").alias("mv"), "float_mv"
    )
    return market_values.withColumns(
        {"mv_log": F.ln("mv"), "float_mv_log": F.ln("float_mv")}
    )


def valuation_yields(panel: DataFrame) -> DataFrame:
    """Return earnings, book and sales yields. Unlike price ratios, they rank losses correctly."""
    yields = (
        reciprocal(price_ratio).alias(name) for name, price_ratio in YIELDS.items()
    )
    return panel.select("date", "stk_code", *yields)


def listing_ages(stock_master: DataFrame, axis: DateAxis) -> DataFrame:
    """Return years since listing per date (negative before it) for stocks with a listing date."""
    listed = stock_master.filter(F.isnotnull("list_date"))
    daily = listed.withColumn("date", F.explode(axis.dates()))
    return daily.select("date", "stk_code", *_listing_age_columns())


def merge_listing_ages(
    panel: DataFrame,
    axis: DateAxis,
    first_dates: DataFrame,
    stock_master: DataFrame,
    calendar: DateAxis,
) -> DataFrame:
    """Return the full outer join of a panel on ``axis`` with ``listing_ages`` on ``calendar``.

    ``first_dates`` holds the ``first_date`` from which each stock is filled. This identifies the
    panel's missing rows, so stock is the only join key and a panel partitioned by stock is not
    shuffled again.
    """
    listed = stock_master.filter(F.isnotnull("list_date")).select(
        "stk_code", "list_date"
    )
    join_condition = (F.col("stk_code") == F.col("_listed")) & calendar.contains("date")
    panel_rows = panel.join(
        listed.withColumnRenamed("stk_code", "_listed"), join_condition, "left"
    )
    daily = listed.join(first_dates, "stk_code", "left").withColumn(
        "date", F.explode(calendar.dates())
    )
    in_panel = axis.contains("date") & (F.col("first_date") <= F.col("date"))
    missing_rows = daily.filter(~in_panel.eqNullSafe(True))
    return panel_rows.unionByName(missing_rows, allowMissingColumns=True).select(
        *panel.columns, *_listing_age_columns()
    )


def with_returns(panel: DataFrame) -> DataFrame:
    """Add the daily return ``ret``: 0 during a quote gap, then the full move on the next quote."""
    return with_momentum(panel, [1]).withColumnRenamed("mom1", "ret")


def with_momentum(panel: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Add ``mom<T>``, the return over the last T dates."""
    lagged_prices = {
        f"mom{horizon}": F.lag("adj_close", horizon).over(stock_history_window())
        for horizon in horizons
    }
    return _prices_to_returns(panel.withColumns(lagged_prices), lagged_prices)


def with_volatility(panel: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Add ``std<T>``, the annualised sample stddev of the last T returns if none is missing."""
    return with_trailing_stats(
        _annualise_returns(with_returns(panel)), _volatility_specs(horizons)
    ).drop("ret")


def with_turnover(panel: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Add ``turnover`` (volume / free shares) and ``turn<T>``, its mean over a full T-date window."""
    return with_trailing_stats(
        _with_daily_turnover(panel), _mean_turnover_specs(horizons)
    )


def with_distance_from_high(panel: DataFrame) -> DataFrame:
    """Add ``high_1y``, the rolling high over up to a year, and ``distance_1y``, the return from it."""
    highs = with_trailing_stats(panel, {"high_1y": _YEARLY_HIGH})
    return highs.withColumn("distance_1y", relative_change("adj_close", "high_1y"))


def technical_factor_names(horizons: Sequence[int] = HORIZONS) -> list[str]:
    prefixes = ("mom", "std", "turn")
    return [
        "distance_1y",
        *(f"{prefix}{horizon}" for horizon in horizons for prefix in prefixes),
    ]


def technical_factors(
    trading_panel: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute all technical factors together so that they share passes over the data."""
    momentum = with_momentum(_with_daily_turnover(trading_panel), [1, *horizons])
    daily = _annualise_returns(momentum.withColumnRenamed("mom1", "ret")).drop(
        "vol", "free_share"
    )
    stat_specs = (
        {"distance_1y": _YEARLY_HIGH}
        | _volatility_specs(horizons)
        | _mean_turnover_specs(horizons)
    )
    panel = _prices_to_returns(with_trailing_stats(daily, stat_specs), ["distance_1y"])
    return panel.select("date", "stk_code", *technical_factor_names(horizons))


def _listing_age_columns() -> list[Column]:
    years = years_between("list_date", "date")
    return [years.alias("list_years"), F.ln(years).alias("list_years_log")]


def _annualise_returns(panel: DataFrame) -> DataFrame:
    return panel.withColumn("ret", F.col("ret") * math.sqrt(YEAR))


def _with_daily_turnover(panel: DataFrame) -> DataFrame:
    return panel.withColumn("turnover", ratio("vol", "free_share"))


def _volatility_specs(horizons: Sequence[int]) -> dict[str, TrailingStat]:
    return {
        f"std{horizon}": TrailingStat("std", "ret", horizon) for horizon in horizons
    }


def _mean_turnover_specs(horizons: Sequence[int]) -> dict[str, TrailingStat]:
    return {
        f"turn{horizon}": TrailingStat("mean", "turnover", horizon)
        for horizon in horizons
    }


def _prices_to_returns(panel: DataFrame, price_cols: Iterable[str]) -> DataFrame:
    """Replace each historical price column with the return from that price to the current one."""
    return panel.withColumns(
        {name: relative_change("adj_close", name) for name in price_cols}
    )
