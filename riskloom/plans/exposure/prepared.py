"""Compute exposures from precomputed inputs, skipping the most expensive step of each job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.panel import DateAxis
from riskloom.operators.weighting import weighted_means_nulls_as_zero
from riskloom.period import Period
from riskloom.plans.common import (
    UnitFilter,
    filter_long_positions,
    read_positions,
    read_unit_rows,
)
from riskloom.plans.exposure.jobs import HISTORY_LOOKBACK_MONTHS, TECHNICAL
from riskloom.plans.exposure.kernel import clipped_exposures, fill_missing_exposures
from riskloom.plans.market import technical_state
from riskloom.plans.market.factors import technical_factor_names
from riskloom.scratch import scratch_scope
from riskloom.sources.feeds import Feeds
from riskloom.sources.panel_store import PanelStore
from riskloom.sources.store import Store
from riskloom.sources.tables import (
    HOLDINGS,
    STOCK_DAY,
    STYLE_FACTORS,
    STYLES,
    UNIT_DAY,
    Source,
)


@scratch_scope()
def roll_technical_exposures(
    feeds: Feeds, store: Store, units: UnitFilter = None
) -> Period | None:
    """Upsert technical exposures for the latest quote date and return that day, if there is one.

    The output matches the full job for that day, but is computed incrementally from the saved
    state, new deliveries and the day's positions instead of 13 months of market data.
    """
    technical_state.roll_forward(feeds, store)
    state = store.read(technical_state.TECHNICAL_STATE)
    axis = technical_state.get_lookback_dates(state)
    if not axis:
        return None
    latest_day = Period(axis.days[-1], axis.days[-1])
    lookback_start = latest_day.with_lookback(months=HISTORY_LOOKBACK_MONTHS).begin
    exposures = clipped_exposures(
        read_positions(feeds, latest_day, units),
        technical_state.latest_factors(state, axis, lookback_start),
        technical_factor_names(),
        n_stocks=state.count(),
        dates=DateAxis([latest_day.end]),
    )
    stale_rows = read_unit_rows(store, TECHNICAL.table, latest_day, units)
    store.upsert(TECHNICAL.table, fill_missing_exposures(exposures), retract=stale_rows)
    return latest_day


def store_style_inputs(
    source: Source, panels: PanelStore, period: Period | None = None
) -> None:
    """Write positions and style scores with the same bucketing, in full or for ``period``."""
    writes = (
        partial(panels.write, table, source.read(table, period), period)
        for table in (HOLDINGS, STYLE_FACTORS)
    )
    run_concurrently(panels.spark, writes)


def bucketed_style_exposures(
    panels: PanelStore, period: Period | None = None
) -> DataFrame:
    """Compute style exposures from ``store_style_inputs`` output, shuffling only partial sums.

    No salting is needed because a widely held stock's dates are spread across buckets.
    """
    scores = panels.read(STYLE_FACTORS, period).filter(F.isnotnull("size"))
    scored_positions = filter_long_positions(panels.read(HOLDINGS, period)).join(
        scores, list(STOCK_DAY)
    )
    return scored_positions.groupBy(*UNIT_DAY).agg(
        *weighted_means_nulls_as_zero(STYLES)
    )
