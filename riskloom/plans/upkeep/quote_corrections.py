"""Propagate late and corrected prices, volumes and share counts to the technical exposures.

A changed value is forward-filled until the stock's next observation, then remains in its rolling
windows for a year of quote dates. It affects the clipping bounds on all of those dates, so they
are recomputed for every unit.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import DateAxis
from riskloom.period import DateLike, Period
from riskloom.plans.exposure.jobs import HISTORY_LOOKBACK_MONTHS, MarketFactors
from riskloom.plans.market.factors import YEAR
from riskloom.plans.market.panels import merge_markets
from riskloom.plans.upkeep.deliveries import take_changes, ingest_feeds
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.arrivals import Arrivals
from riskloom.sources.feeds import Feeds
from riskloom.sources.store import Store
from riskloom.sources.tables import DERIVATIVE_A, DERIVATIVE_HK, QUOTES, STOCK_DAY

_FEEDS = (QUOTES, DERIVATIVE_A, DERIVATIVE_HK)
_CONSUMER_NAME = "quote_corrections"
_QUOTED = ("adj_close", "vol")
_SHARES = "free_share"


def build_technical_exposures(
    feeds: Feeds,
    store: Store,
    begin: DateLike,
    end: DateLike,
    factors: MarketFactors | None = None,
) -> None:
    """Ingest the market feeds and compute a date range's exposures as a baseline for corrections."""
    ingest_feeds(feeds, store, _FEEDS, _CONSUMER_NAME)
    _, technical_job, _ = (factors or MarketFactors()).jobs()
    technical_job.update(store, store, begin, end)


@scratch_scope()
def apply_quote_corrections(
    feeds: Feeds,
    store: Store,
    begin: DateLike,
    end: DateLike,
    factors: MarketFactors | None = None,
) -> DateAxis:
    """Ingest new quotes and share counts, then recompute and return the dates they may affect.

    The resulting table matches a full recompute of the same range, which should span the whole
    table. Deliveries that repeat stored values or only correct other measures affect no dates.
    """
    period = Period.parse(begin, end)
    factors = factors or MarketFactors()
    arrivals = Arrivals(feeds, store, _CONSUMER_NAME, _FEEDS)
    if not arrivals:
        return DateAxis([])
    history_period = period.with_lookback(months=HISTORY_LOOKBACK_MONTHS)
    watched_cols = _QUOTED, [_SHARES], [factors.stand_ins[_SHARES]]
    ingest_tasks = (
        partial(take_changes, arrivals, store, *args)
        for args in zip(_FEEDS, watched_cols)
    )
    key_dfs = (
        df.select(*STOCK_DAY) for df in run_concurrently(store.spark, ingest_tasks)
    )
    changed_keys = materialize(
        reduce(DataFrame.union, key_dfs).filter(history_period.covers()).distinct()
    )

    affected_dates = DateAxis([])
    if not changed_keys.isEmpty():
        quotes, *derivatives = (store.read(feed, history_period) for feed in _FEEDS)
        shares = merge_markets(*derivatives, factors.stand_ins).select(
            *STOCK_DAY, _SHARES
        )
        fill_ends = _find_forward_fill_ends(
            changed_keys, [quotes.select(*STOCK_DAY, *_QUOTED), shares]
        )
        max_lookback = max(YEAR, *factors.horizons)
        affected_dates = _expand_by_lookback(
            fill_ends, DateAxis.of(quotes), max_lookback
        ).within(period)
    if affected_dates:
        _, technical_job, _ = replace(factors, only_dates=affected_dates).jobs()
        stale_rows = store.read(technical_job.table, period).filter(
            affected_dates.contains("date")
        )
        store.upsert(
            technical_job.table,
            technical_job.compute(store, period, None),
            retract=stale_rows,
        )
    arrivals.record()
    return affected_dates


def _find_forward_fill_ends(
    changed_keys: DataFrame, observations: Sequence[DataFrame]
) -> dict[date, date]:
    """Map each change date to the date by which all its stocks have newer values for every measure."""
    changed_stocks = changed_keys.select("stk_code").distinct()
    combined = changed_keys.withColumn("is_change", F.lit(True))
    for df in observations:
        matched = lookup_join(df, changed_stocks, ["stk_code"], "left_semi")
        combined = combined.unionByName(matched, allowMissingColumns=True)
    later_dates_window = """OVER (PARTITION BY stk_code ORDER BY unix_date(date) DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    next_value_dates = (
        F.coalesce(
            F.expr(f"min(IF({name} IS NULL, NULL, date)) {later_dates_window}"),
            F.lit(date.max),
        )
        for name in (*_QUOTED, _SHARES)
    )
    fill_ends = combined.withColumn("end", F.greatest(*next_value_dates)).filter(
        "is_change"
    )
    return dict(fill_ends.groupBy("date").agg(F.max("end")).collect())


def _expand_by_lookback(
    fill_ends: Mapping[date, date], axis: DateAxis, max_lookback: int
) -> DateAxis:
    spans = (
        axis.days[
            bisect_left(axis.days, start) : bisect_left(axis.days, end) + max_lookback
        ]
        for start, end in fill_ends.items()
    )
    return DateAxis(day for span in spans for day in span)
