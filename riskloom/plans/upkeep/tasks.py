"""Task registry that lets callers run any refresh or analysis by its task code."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from riskloom.period import DateLike, Period
from riskloom.plans.allocation.analysis import update_industry_analysis
from riskloom.plans.common import UnitFilter, read_user_units
from riskloom.plans.exposure.jobs import BASIC, STYLE, TECHNICAL, VALUE
from riskloom.plans.exposure.prepared import roll_technical_exposures
from riskloom.plans.market.technical_state import roll_forward
from riskloom.plans.portfolios.positions import POSITION_ANALYSIS
from riskloom.plans.upkeep.corrections import apply_market_corrections
from riskloom.plans.upkeep.ingestion import ingest_messages
from riskloom.plans.upkeep.position_corrections import apply_position_corrections
from riskloom.plans.upkeep.quote_corrections import apply_quote_corrections
from riskloom.plans.upkeep.refresh import (
    load_whole,
    refresh_dates,
    refresh_memberships,
    refresh_messages,
    refresh_portfolios,
)
from riskloom.plans.upkeep.reruns import rerun_units, run_nightly
from riskloom.plans.upkeep.snapshot_changes import apply_snapshot_changes
from riskloom.sources import tables
from riskloom.sources.feeds import Feeds
from riskloom.sources.messages import DIVIDENDS, FORECASTS
from riskloom.sources.store import Store

Task = Callable[[tables.Source, Store, DateLike, DateLike, UnitFilter], None]


def _make_market_task(job: Callable[..., None], **options) -> Task:
    return lambda feeds, store, begin, end, units: job(
        feeds, store, begin, end, **options
    )


def _make_undated_task(job: Callable[..., None], **options) -> Task:
    return lambda feeds, store, begin, end, units: job(feeds, store, **options)


def _make_snapshot_task(table: tables.Table) -> Task:
    return _make_undated_task(load_whole, tables=[table])


def _roll_exposures(
    feeds: Feeds, store: Store, begin: DateLike, end: DateLike, units: UnitFilter
) -> None:
    roll_technical_exposures(feeds, store, units)


def apply_all_corrections(
    feeds: Feeds, store: Store, begin: DateLike, end: DateLike
) -> None:
    """Sync all six result tables with the current feeds and snapshots for a date range."""
    apply_snapshot_changes(feeds, store, begin, end)
    for apply_corrections in (
        apply_market_corrections,
        apply_quote_corrections,
        apply_position_corrections,
    ):
        apply_corrections(feeds, store, begin, end)


REFRESH_TASKS: dict[str, Task] = {
    "refresh_calendar": _make_market_task(refresh_dates, table=tables.TRADE_CALENDAR),
    "refresh_stock_master": _make_snapshot_task(tables.STOCK_MASTER),
    "refresh_industry_names": _make_snapshot_task(tables.INDUSTRY_NAMES),
    "refresh_industry_members": _make_market_task(refresh_memberships),
    "refresh_quotes_a": _make_market_task(
        refresh_dates, table=tables.QUOTES, market="A"
    ),
    "refresh_quotes_hk": _make_market_task(
        refresh_dates, table=tables.QUOTES, market="HK"
    ),
    "refresh_derivatives_a": _make_market_task(
        refresh_dates, table=tables.DERIVATIVE_A
    ),
    "refresh_derivatives_hk": _make_market_task(
        refresh_dates, table=tables.DERIVATIVE_HK
    ),
    "refresh_style_factors": _make_market_task(
        refresh_dates, table=tables.STYLE_FACTORS
    ),
    "refresh_dividends_a": _make_market_task(
        refresh_messages, kind=DIVIDENDS, market="A"
    ),
    "refresh_dividends_hk": _make_market_task(
        refresh_messages, kind=DIVIDENDS, market="HK"
    ),
    "refresh_forecasts_a": _make_market_task(
        refresh_messages, kind=FORECASTS, market="A"
    ),
    "refresh_forecasts_hk": _make_market_task(
        refresh_messages, kind=FORECASTS, market="HK"
    ),
    "refresh_portfolios": refresh_portfolios,
}
ANALYSIS_TASKS: dict[str, Task] = {
    "position_analysis": POSITION_ANALYSIS.update,
    "industry_analysis": update_industry_analysis,
    "basic_exposure": BASIC.update,
    "technical_exposure": TECHNICAL.update,
    "value_exposure": VALUE.update,
    "style_exposure": STYLE.update,
}
# These tasks ingest new feed data and incrementally update the stored results.
INCREMENTAL_TASKS: dict[str, Task] = {
    "nightly_update": run_nightly,
    "rerun_units": rerun_units,
    "market_corrections": _make_market_task(apply_market_corrections),
    "position_corrections": _make_market_task(apply_position_corrections),
    "quote_corrections": _make_market_task(apply_quote_corrections),
    "snapshot_changes": _make_market_task(apply_snapshot_changes),
    "all_corrections": _make_market_task(apply_all_corrections),
    "ingest_messages": _make_undated_task(ingest_messages),
    "roll_technical_factors": _make_undated_task(roll_forward),
    "roll_technical_exposure": _roll_exposures,
}
TASKS = REFRESH_TASKS | ANALYSIS_TASKS | INCREMENTAL_TASKS


@dataclass(frozen=True)
class Request:
    code: str
    user_code: str
    begin: DateLike
    end: DateLike


@dataclass(frozen=True)
class Outcome:
    success: bool
    message: str


def run_task(
    request: Request, feeds: Feeds, store: Store, from_store: bool = False
) -> Outcome:
    """Run the requested task for the user's units.

    An invalid date or unknown task code returns a failed result before any work starts. Exceptions
    from the job itself propagate. Analyses read the feeds, or the stored input tables if
    ``from_store`` is true.
    """
    try:
        period = Period.parse(request.begin, request.end)
    except ValueError as error:
        return Outcome(False, str(error))
    if request.code not in TASKS:
        return Outcome(False, f"{request.code!r} is not a task code")
    source = store if from_store and request.code in ANALYSIS_TASKS else feeds
    TASKS[request.code](
        source,
        store,
        period.begin,
        period.end,
        read_user_units(feeds, request.user_code),
    )
    return Outcome(True, f"ran {request.code} for {period}")
