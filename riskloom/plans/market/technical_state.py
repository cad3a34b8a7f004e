"""Incrementally compute the latest date's technical factors from saved state.

The state has one row per stock. It holds all deliveries since the ``horizon`` (a year and a day of
panel dates back), plus older ones whose values are still being forward-filled. Each run merges new
deliveries into that row and computes the factors from its arrays, without a window over history.
The state stores deliveries rather than aggregates, so a correction can also lower a rolling high.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal
from riskloom.functions.numeric import finite, ratio, relative_change
from riskloom.operators.joins import lookup_join
from riskloom.operators.latest import deduplicate_hot_keys
from riskloom.operators.panel import DateAxis
from riskloom.operators.sizing import spread
from riskloom.period import Period
from riskloom.plans.market.factors import HORIZONS, YEAR, technical_factor_names
from riskloom.plans.market.panels import HK_COLUMN_MAPPING
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.arrivals import Arrivals
from riskloom.sources.feeds import Feeds, highest_deliveries
from riskloom.sources.store import Store
from riskloom.sources.tables import (
    DERIVATIVE_A,
    DERIVATIVE_HK,
    QUOTES,
    Table,
    double_columns,
)

# Both series are sorted newest first. The struct field order makes the delivery that takes
# precedence for a date compare greatest. Deliveries dated before a series' floor have no effect.
TECHNICAL_STATE = Table(
    "stock_factor_tech_state",
    {
        "stk_code": "string",
        "horizon": "date",
        "quotes": "array<struct<date: date, load_id: bigint, adj_close: double, vol: double>>",
        "quotes_floor": "date",
        "shares": "array<struct<date: date, in_a: boolean, load_id: bigint, free_share: double>>",
        "shares_floor": "date",
    },
    ("stk_code",),
)
ROLLED_FACTORS = Table(
    "stock_factor_tech",
    {
        "run_no": "int",
        "stk_code": "string",
        "date": "date",
        **double_columns(technical_factor_names()),
    },
    ("date", "run_no", "stk_code"),
    grain="day",
)

_FEEDS = (QUOTES, DERIVATIVE_A, DERIVATIVE_HK)
_MEASURES = {"quotes": ("adj_close", "vol"), "shares": ("free_share",)}
_LOOKBACK_DATES = max(YEAR, *HORIZONS) + 1


@scratch_scope()
def roll_forward(feeds: Feeds, store: Store) -> None:
    """Ingest new quotes and share counts, and upsert every stock's factors for the latest date.

    Results are written to ``ROLLED_FACTORS`` with the run number and match a full recomputation
    over all ingested data. Run 0 builds the initial state. A stock's history is reread from the
    feeds only if a new delivery predates the horizon and could change a forward-filled value.
    """
    arrivals = Arrivals(feeds, store, TECHNICAL_STATE.name, _FEEDS)
    if not arrivals:
        return
    state = store.read(TECHNICAL_STATE)
    updates = materialize(_collect_series(arrivals.of))
    late_stocks = materialize(_find_stocks_with_late_data(state, updates))
    if not late_stocks.isEmpty():
        full_history = _collect_series(
            lambda feed: lookup_join(feeds.deliveries(feed), late_stocks, ["stk_code"])
        )
        updates = materialize(
            updates.join(late_stocks, "stk_code", "left_anti").union(full_history)
        )

    axis = get_lookback_dates(state, updates)
    horizon = axis.days[0] if len(axis) == _LOOKBACK_DATES else None
    combined = state.select(*updates.columns).union(updates)
    store.replace(TECHNICAL_STATE, combined, partial(_merged, horizon=horizon))
    if axis:
        factors = latest_factors(store.read(TECHNICAL_STATE), axis)
        store.upsert(
            ROLLED_FACTORS, factors.withColumn("run_no", F.lit(arrivals.run_no - 1))
        )
    arrivals.record()


def get_lookback_dates(*states: DataFrame) -> DateAxis:
    """Return the quote dates in the lookback window that ends on the latest date."""
    quote_dates = (df.select(F.explode("quotes.date").alias("date")) for df in states)
    return DateAxis(DateAxis.of(*quote_dates).days[-_LOOKBACK_DATES:])


def latest_factors(
    state: DataFrame, axis: DateAxis, since: date | None = None
) -> DataFrame:
    """Compute each stock's factors on the last date of ``axis`` (see ``get_lookback_dates``).

    If ``since`` is given, earlier data is ignored.
    """
    if since:
        recent = {
            name: F.filter(name, lambda entry: entry["date"] >= since)
            for name in _MEASURES
        }
        state = state.withColumns(recent)
        axis = axis.within(Period(since, axis.days[-1]))
    prices = F.col("adj_close")
    daily = _forward_fill_series(state.filter("size(quotes) > 0"), axis).select(
        "stk_code",
        prices,
        F.zip_with(prices, F.slice(prices, 2, len(axis)), relative_change).alias(
            "returns"
        ),
        F.zip_with("vol", "free_share", ratio).alias("turnovers"),
    )
    factors = {
        "distance_1y": relative_change(
            F.get(prices, 0), F.array_max(_last(prices, YEAR))
        )
    }
    for n_dates in HORIZONS:
        factors[f"mom{n_dates}"] = relative_change(
            F.get(prices, 0), F.get(prices, n_dates)
        )
        factors[f"std{n_dates}"] = _trailing_stddev(
            F.col("returns"), n_dates
        ) * math.sqrt(YEAR)
        factors[f"turn{n_dates}"] = _trailing_mean(F.col("turnovers"), n_dates)
    return daily.withColumns({"date": F.lit(axis.days[-1]), **factors})


def _collect_series(read_deliveries: Callable[[Table], DataFrame]) -> DataFrame:
    """Collect each stock's deliveries into unordered ``quotes`` and ``shares`` arrays.

    Deliveries are deduplicated first, so the number of dates bounds the array sizes.
    """

    def read_feed(feed: Table, *columns: str) -> DataFrame:
        df = feed.numbered.conform(read_deliveries(feed))
        return df.selectExpr("stk_code", "date", "load_id", *columns)

    feed_dfs = [
        read_feed(QUOTES, "adj_close", "vol"),
        read_feed(DERIVATIVE_A, "true AS in_a", "free_share"),
        read_feed(
            DERIVATIVE_HK,
            "false AS in_a",
            f"{HK_COLUMN_MAPPING['free_share']} AS free_share",
        ),
    ]
    deliveries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    )
    key = ["stk_code", "date", "in_a"]
    partitioned = spread(
        *deduplicate_hot_keys(deliveries, key, [F.desc("load_id")]), "stk_code"
    )
    quotes = "IF(in_a IS NULL, struct(date, load_id, adj_close, vol), NULL)"
    shares = "IF(in_a IS NULL, NULL, struct(date, in_a, load_id, free_share))"
    by_stock = highest_deliveries(partitioned, key).groupBy("stk_code")
    return by_stock.agg(
        F.expr(f"collect_list({quotes}) AS quotes"),
        F.expr(f"collect_list({shares}) AS shares"),
    )


def _find_stocks_with_late_data(state: DataFrame, updates: DataFrame) -> DataFrame:
    in_pruned_range = " OR ".join(
        f"exists({series}, new -> new.date < horizon AND nvl(new.date >= {series}_floor, true))"
        for series in _MEASURES
    )
    return (
        updates.join(state.drop(*_MEASURES), "stk_code")
        .filter(in_pruned_range)
        .select("stk_code")
    )


def _merged(both: DataFrame, key: list[str], horizon: date | None) -> DataFrame:
    """Merge saved and new deliveries into one deduplicated, pruned state row per stock."""
    by_stock = both.groupBy(*key)
    state = by_stock.agg(
        *(F.flatten(F.collect_list(series)).alias(series) for series in _MEASURES)
    )
    state = state.withColumn("horizon", F.lit(horizon).cast("date"))
    for series, measures in _MEASURES.items():
        is_first_for_date = (
            f"(entry, n) -> n = 0 OR entry.date <> get({series}, n - 1).date"
        )
        fill_source_dates = ", ".join(
            f"get(filter({series}, old -> old.date < horizon AND old.{name} IS NOT NULL), 0).date"
            for name in measures
        )
        # Always retain the latest entry, so pruning never empties a stock's series.
        should_retain = """(entry, n) ->
            n = 0 OR nvl(entry.date >= horizon, true) OR array_contains(carried, entry.date)"""
        state = (
            state.withColumn(series, F.sort_array(series, asc=False))
            .withColumn(series, F.expr(f"filter({series}, {is_first_for_date})"))
            .withColumn("carried", F.expr(f"sort_array(array({fill_source_dates}))"))
            .withColumn(series, F.expr(f"filter({series}, {should_retain})"))
            .withColumn(f"{series}_floor", F.col("carried")[0])
        )
    return state


def _forward_fill_series(state: DataFrame, axis: DateAxis) -> DataFrame:
    """Forward-fill each measure over the axis dates, as an array ordered newest first."""
    first_date = axis.days[0]
    n_days = (axis.days[-1] - axis.days[0]).days + 1
    days = (first_date + timedelta(offset) for offset in range(n_days + 1))
    n_dates_from = array_literal(
        (len(axis) - bisect_left(axis.days, day) for day in days), "int"
    )

    def count_dates_from(day: Column) -> Column:
        offset = F.greatest(F.datediff(day, F.lit(first_date)), F.lit(0))
        return n_dates_from[F.least(offset, F.lit(n_days))]

    for series, measures in _MEASURES.items():
        for name in measures:
            repeat_expr = "(value, n) -> array_repeat(value, reaches[n] - nvl(get(reaches, n - 1), 0))"
            state = (
                state.withColumn(
                    "known", F.expr(f"filter({series}, x -> x.{name} IS NOT NULL)")
                )
                .withColumn("reaches", F.transform("known.date", count_dates_from))
                .withColumn(
                    name, F.expr(f"flatten(transform(known.{name}, {repeat_expr}))")
                )
            )
    return state


def _last(values: Column, n_dates: int) -> Column:
    return F.slice(values, 1, n_dates)


def _trailing_mean(values: Column, n_dates: int) -> Column:
    """Return the mean of the latest ``n_dates`` values, or null if any are missing."""
    return F.when(F.size(values) >= n_dates, _total(_last(values, n_dates)) / n_dates)


def _trailing_stddev(values: Column, n_dates: int) -> Column:
    means = F.array_repeat(_trailing_mean(values, n_dates), n_dates)
    squared_deviations = F.zip_with(
        _last(values, n_dates), means, lambda x, mean: (x - mean) * (x - mean)
    )
    return F.sqrt(_total(squared_deviations) / (n_dates - 1))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x, finite)
