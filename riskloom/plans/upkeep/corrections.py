"""Propagate late and corrected market values to the stored size and valuation exposures.

A value is forward-filled until the stock's next value, so it affects later dates. On each of those
it shifts the winsorization bounds, and therefore every unit's exposure. The forward-filled values
are compared before and after the update, only for stocks with new rows, and each date that differs
is recomputed in full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.day_sets import DateBitmaps
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import DateAxis, fill_forward
from riskloom.operators.sizing import broadcast_if_small, spread
from riskloom.period import DateLike, Period
from riskloom.plans.exposure.jobs import (
    BASIC,
    HISTORY_LOOKBACK_MONTHS,
    SIZE_LOOKBACK_DAYS,
    SIZE_MEASURES,
    VALUE,
    MarketFactors,
)
from riskloom.plans.market.factors import YIELDS
from riskloom.plans.market.panels import merge_markets, union_markets
from riskloom.plans.upkeep.deliveries import store_deliveries, ingest_feeds
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.arrivals import Arrivals
from riskloom.sources.feeds import Feeds
from riskloom.sources.store import Store
from riskloom.sources.tables import DERIVATIVE_A, DERIVATIVE_HK, STOCK_DAY, Table

_FEEDS = (DERIVATIVE_A, DERIVATIVE_HK)
_CONSUMER_NAME = "market_corrections"
# Input measures and lookback for each result table.
_INPUTS = {
    BASIC.table.name: (SIZE_MEASURES, {"days": SIZE_LOOKBACK_DAYS}),
    VALUE.table.name: (tuple(YIELDS.values()), {"months": HISTORY_LOOKBACK_MONTHS}),
}


def build_market_exposures(
    feeds: Feeds, store: Store, begin: DateLike, end: DateLike
) -> None:
    """Ingest market values and compute both tables for a range, as the baseline for corrections."""
    ingest_feeds(feeds, store, _FEEDS, _CONSUMER_NAME)
    run_concurrently(
        store.spark,
        (partial(job.update, store, store, begin, end) for job in (BASIC, VALUE)),
    )


@scratch_scope()
def apply_market_corrections(
    feeds: Feeds,
    store: Store,
    begin: DateLike,
    end: DateLike,
    factors: MarketFactors | None = None,
) -> dict[str, DateAxis]:
    """Ingest new market values, recompute the affected dates and return those dates by table.

    Both tables then match a full recomputation over the same range, which should span all their
    dates. If another job or a failed run has already stored a new value, the previous value is
    unknown, so every date that uses the new value is recomputed.
    """
    period, factors = Period.parse(begin, end), factors or MarketFactors()
    arrivals = Arrivals(feeds, store, _CONSUMER_NAME, _FEEDS)
    if not arrivals:
        return {name: DateAxis([]) for name in _INPUTS}
    lookback_period = period.with_lookback(months=HISTORY_LOOKBACK_MONTHS)

    def ingest_changes(feed: Table) -> tuple[DataFrame, DataFrame, DataFrame]:
        new_deliveries = materialize(arrivals.of(feed))
        changed_keys = DateBitmaps(new_deliveries, "stk_code")
        before = store.read(feed.numbered, lookback_period)
        store_deliveries(store, feed, new_deliveries)
        after = store.read(feed, lookback_period)
        masked = _mask_new_deliveries(
            changed_keys.pick(before), new_deliveries, feed
        ).withColumn("is_new", F.lit(False))
        changes = masked.unionByName(
            changed_keys.pick(after).withColumn("is_new", F.lit(True))
        )
        return before, materialize(changes), after

    before, changes, after = zip(
        *run_concurrently(
            store.spark, (partial(ingest_changes, feed) for feed in _FEEDS)
        )
    )
    stock_codes = reduce(DataFrame.union, (df.select("stk_code") for df in changes))
    changed_stocks = broadcast_if_small(materialize(stock_codes.distinct()))

    def restate_table(table_name: str) -> DateAxis:
        measures, lookback = _INPUTS[table_name]
        date_filter = period.with_lookback(**lookback).covers()
        states = (
            [df.filter(date_filter) for df in state]
            for state in (before, changes, after)
        )
        dates = _affected_dates(*states, changed_stocks, measures, period, factors)
        if dates:
            [job] = (
                j
                for j in replace(factors, only_dates=dates).jobs()
                if j.table.name == table_name
            )
            stale_rows = store.read(job.table, period).filter(dates.contains("date"))
            store.upsert(
                job.table, job.compute(store, period, None), retract=stale_rows
            )
        return dates

    affected = run_concurrently(
        store.spark, (partial(restate_table, name) for name in _INPUTS)
    )
    arrivals.record()
    return dict(zip(_INPUTS, affected, strict=True))


def _mask_new_deliveries(
    stored: DataFrame, new_deliveries: DataFrame, feed: Table
) -> DataFrame:
    """Return already stored new deliveries with measures set to NaN, which no stored value equals."""
    nan_measures = {
        name: F.lit(math.nan) for name in feed.columns if name not in STOCK_DAY
    }
    already_stored = stored.join(new_deliveries, [*STOCK_DAY, "load_id"], "left_semi")
    return already_stored.withColumns(nan_measures).select(*feed.columns)


def _affected_dates(
    before: Sequence[DataFrame],
    changes: Sequence[DataFrame],
    after: Sequence[DataFrame],
    changed_stocks: DataFrame,
    measures: Sequence[str],
    period: Period,
    factors: MarketFactors,
) -> DateAxis:
    """Return the dates in ``period`` on which any forward-filled measure changed.

    Missing values compare equal to null. Each row of ``before`` is shuffled once and used for both
    the old and the new state, unless a row of ``changes`` overrides it in the state that ``is_new``
    selects.
    """
    axis = DateAxis.of(*after).within(period)
    old_columns = {name: f"{name}_was" for name in measures}

    def union_versions(stored: DataFrame, changed: DataFrame) -> DataFrame:
        stock_history = lookup_join(stored, changed_stocks, ["stk_code"], "left_semi")
        return stock_history.unionByName(changed, allowMissingColumns=True)

    def resolve_value(name: str, is_new: bool) -> Column:
        precedence = F.expr("2 * int(in_a) + int(is_new IS NOT NULL)")
        return F.max_by(
            name, F.when(F.nvl("is_new", F.lit(is_new)) == is_new, precedence)
        )

    versions = union_markets(
        *map(union_versions, before, changes), factors.stand_ins, "is_new"
    )
    by_stock_day = spread(versions, versions.count(), "stk_code").groupBy(*STOCK_DAY)
    old_and_new = by_stock_day.agg(
        *(resolve_value(name, True).alias(name) for name in measures),
        *(
            resolve_value(name, False).alias(old_name)
            for name, old_name in old_columns.items()
        ),
    )
    filled = fill_forward(old_and_new, axis, [*measures, *old_columns.values()])
    has_changed = F.expr(
        " OR ".join(
            f"NOT {name} <=> {old_name}" for name, old_name in old_columns.items()
        )
    )
    affected = DateAxis.of(filled.filter(has_changed)).days

    # A date newly added to the axis gets forward-filled values for all stocks, even unchanged ones.
    if added_dates := set(axis.days) - {*affected, *DateAxis.of(*before).days}:
        non_null_rows = merge_markets(*after, factors.stand_ins).dropna(
            how="all", subset=list(measures)
        )
        first_date = non_null_rows.agg(F.min("date")).first()[0]
        affected += [day for day in added_dates if first_date and first_date <= day]
    return DateAxis(affected)
