"""A-share and HK panels on one date axis, forward-filled over holidays and suspensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import has_variation
from riskloom.operators.joins import lookup_join
from riskloom.operators.latest import (
    first_per_key,
    latest_per_key,
    deduplicate_hot_keys,
)
from riskloom.operators.panel import DateAxis, fill_forward
from riskloom.operators.sizing import broadcast_if_small, spread
from riskloom.period import Period
from riskloom.scratch import materialize
from riskloom.sources.feeds import Feeds, RawDeliverySource
from riskloom.sources.tables import (
    DERIVATIVE_A,
    DERIVATIVE_HK,
    QUOTES,
    STOCK_DAY,
    TRADE_CALENDAR,
    Source,
    Table,
)

MEASURES = tuple(name for name in DERIVATIVE_A.columns if name not in STOCK_DAY)

# Maps each A-share measure missing from the HK feed to its substitute HK column.
HK_COLUMN_MAPPING = {"float_mv": "total_mv", "free_share": "float_share", "pb_lf": "pb"}

# Maps each market to the calendar column that flags its trading days.
OPEN_FLAGS = {"A": "a_open", "HK": "hk_open"}

# Up to this many days of history before a panel's first date do not justify a compaction pass.
_SHORT_HISTORY_DAYS = 31


def merge_markets(
    a_df: DataFrame, hk_df: DataFrame, stand_ins: Mapping[str, str] = HK_COLUMN_MAPPING
) -> DataFrame:
    """Merge both size and valuation tables into the A-share schema, preferring A rows per key."""
    return latest_per_key(
        union_markets(a_df, hk_df, stand_ins), STOCK_DAY, "in_a"
    ).drop("in_a")


def union_markets(
    a_df: DataFrame, hk_df: DataFrame, stand_ins: Mapping[str, str], *extra_cols: str
) -> DataFrame:
    """Union both tables using the A-share column names, plus ``extra_cols`` and ``in_a``."""
    hk_exprs = (f"{stand_ins.get(name, name)} AS {name}" for name in MEASURES)
    return a_df.selectExpr(*STOCK_DAY, *MEASURES, *extra_cols, "true AS in_a").union(
        hk_df.selectExpr(*STOCK_DAY, *hk_exprs, *extra_cols, "false")
    )


def _deduplicate_by_stock(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate deliveries and merge markets in one shuffle and sort, reused by forward fill."""
    key = ["stk_code", "date", *extra_keys]
    order_by = [F.desc("in_a"), F.desc("load_id")]
    by_stock = spread(*deduplicate_hot_keys(df, key, order_by), "stk_code")
    return first_per_key(by_stock, key, order_by).drop("in_a", "load_id")


def _compact_history(
    df: DataFrame, measures: Sequence[str], first_day: date
) -> DataFrame:
    """Collapse each stock's rows before ``first_day`` into one row of its latest non-null values.

    ``df`` must be deduplicated within each market. Stocks with history in both markets are not
    compacted, since their A-share rows still have to override the matching HK rows.
    """
    df = df.select(*STOCK_DAY, *measures, "in_a", "load_id")
    history = df.filter(F.col("date") < first_day)
    current = df.filter(F.col("date") >= first_day)
    latest_values = (
        F.max_by(x, F.when(F.isnotnull(x), F.col("date"))).alias(x) for x in measures
    )
    agg_exprs = (
        F.max("date").alias("date"),
        *latest_values,
        has_variation("in_a").alias("in_both"),
    )
    compacted = materialize(history.groupBy("stk_code").agg(*agg_exprs))
    dual_market_stocks = broadcast_if_small(
        compacted.filter("in_both").select("stk_code")
    )
    uncompacted = current.union(
        lookup_join(history, dual_market_stocks, ["stk_code"], "left_semi")
    )
    return uncompacted.unionByName(
        compacted.filter("NOT in_both").drop("in_both"), allowMissingColumns=True
    )


def trading_days(
    source: Source, period: Period | None = None, market: str | None = None
) -> DateAxis:
    """Return the trading days of ``market``, or of either market if none is given."""
    calendar = source.read(TRADE_CALENDAR, period)
    return DateAxis.of(
        calendar.filter(F.col(OPEN_FLAGS[market])) if market else calendar
    )


class MarketData:
    """Quote, size and valuation data from a source, restricted to dates within ``period``."""

    def __init__(
        self,
        source: Source,
        period: Period | None = None,
        stand_ins: Mapping[str, str] = HK_COLUMN_MAPPING,
    ) -> None:
        self._source = source
        self._period = period
        self._stand_ins = stand_ins

    @cached_property
    def quotes(self) -> DataFrame:
        return self._source.read(QUOTES, self._period)

    @cached_property
    def quote_dates(self) -> DateAxis:
        return DateAxis.of(self.quotes)

    @cached_property
    def derivative_tables(self) -> list[DataFrame]:
        return [
            self._source.read(table, self._period)
            for table in (DERIVATIVE_A, DERIVATIVE_HK)
        ]

    @cached_property
    def derivatives(self) -> DataFrame:
        """Deduplicated size and valuation data for both markets, without forward filling."""
        return _deduplicate_by_stock(self._both_markets())

    def derivative_dates(self) -> DateAxis:
        return DateAxis.of(*self.derivative_tables)

    def prices(self) -> DataFrame:
        """Return the quotes with a non-null ``adj_close``."""
        return self.quotes.select(*STOCK_DAY, "adj_close").filter(
            F.isnotnull("adj_close")
        )

    def price_panel(self, axis: DateAxis | None = None) -> DataFrame:
        """Forward-fill prices from each stock's first price over ``axis`` or all quote dates."""
        axis = self.quote_dates if axis is None else axis
        return fill_forward(self.prices(), axis, ["adj_close"])

    def derivative_panel(
        self, measures: Sequence[str] = MEASURES, axis: DateAxis | None = None
    ) -> DataFrame:
        """Forward-fill size and valuation per stock over ``axis`` or all dates of either market."""
        axis = self.derivative_dates() if axis is None else axis
        if not self._has_long_settled_past(axis):
            return fill_forward(self.derivatives, axis, measures)
        compacted = _compact_history(self._both_markets(), measures, axis.days[0])
        return fill_forward(_deduplicate_by_stock(compacted), axis, measures)

    def trading_panel(self, axis: DateAxis | None = None) -> DataFrame:
        """Forward-fill ``adj_close``, ``vol`` and ``free_share`` from each stock's first quote."""
        quote_cols = "adj_close", "vol", F.lit(True).alias("quoted")
        quotes = self._deliveries(QUOTES).select(*STOCK_DAY, "load_id", *quote_cols)
        shares = self._both_markets().select(
            *STOCK_DAY, "load_id", "in_a", "free_share"
        )
        combined = quotes.unionByName(shares, allowMissingColumns=True)
        observations = _deduplicate_by_stock(combined, "quoted")
        measures = ["adj_close", "vol", "free_share", "quoted"]
        axis = self.quote_dates if axis is None else axis
        return (
            fill_forward(observations, axis, measures).filter("quoted").drop("quoted")
        )

    def _has_long_settled_past(self, axis: DateAxis) -> bool:
        # Raw deliveries cannot be compacted: a correction may retract the apparent latest value.
        if not axis or isinstance(self._source, Feeds):
            return False
        return (
            not self._period
            or (axis.days[0] - self._period.begin).days > _SHORT_HISTORY_DAYS
        )

    def _both_markets(self) -> DataFrame:
        a_df = self._deliveries(DERIVATIVE_A)
        hk_df = self._deliveries(DERIVATIVE_HK)
        return union_markets(a_df, hk_df, self._stand_ins, "load_id")

    def _deliveries(self, table: Table) -> DataFrame:
        df = RawDeliverySource(self._source).read(table, self._period)
        return df if "load_id" in df.columns else df.withColumn("load_id", F.lit(0))


def prices_with_staleness(market: MarketData, max_age: int) -> DataFrame:
    """Return the price panel with price date and age, nulling prices over ``max_age`` dates old."""
    axis = market.quote_dates
    dated_prices = market.prices().withColumn("price_date", F.col("date"))
    stale_dates = axis.position("date") - axis.position("price_date")
    return (
        fill_forward(dated_prices, axis, ["adj_close", "price_date"])
        .withColumn("stale_dates", stale_dates)
        .withColumn(
            "adj_close", F.when(F.col("stale_dates") <= max_age, F.col("adj_close"))
        )
    )
