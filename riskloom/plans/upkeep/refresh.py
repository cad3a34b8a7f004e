"""Refresh the stored input tables from their feeds. All refreshes are idempotent."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.period import DateLike, Period
from riskloom.plans.common import UnitFilter, filter_by_units, read_unit_rows
from riskloom.plans.upkeep.deliveries import (
    overwrite_from_deliveries,
    exclude_tombstoned_rows,
)
from riskloom.plans.upkeep.ingestion import ingest_messages, read_latest_messages
from riskloom.sources.feeds import Feeds
from riskloom.sources.messages import UNIT_RECORDS, MessageSpec
from riskloom.sources.store import Store
from riskloom.sources.tables import HOLDINGS, INDUSTRY_MEMBERS, Table


def load_whole(feeds: Feeds, store: Store, tables: Iterable[Table]) -> None:
    """Overwrite each stored table with the current rows of its feed or snapshot."""

    def load_table(table: Table) -> None:
        if table.snapshot:
            store.replace(table, feeds.read(table))
        else:
            overwrite_from_deliveries(store, table, feeds.deliveries(table))

    run_concurrently(store.spark, (partial(load_table, table) for table in tables))


def refresh_dates(
    feeds: Feeds,
    store: Store,
    begin: DateLike,
    end: DateLike,
    table: Table,
    market: str | None = None,
) -> None:
    """Upsert a table's rows in the date range, optionally filtered by ``market``.

    Stored rows outside the range are left unchanged, even if the feed has since corrected them.
    """
    _upsert(
        store,
        table,
        _filter_by_market(feeds.read(table.numbered, Period.parse(begin, end)), market),
    )


def refresh_memberships(
    feeds: Feeds, store: Store, begin: DateLike, end: DateLike
) -> None:
    """Upsert the industry memberships that begin or end in the date range."""
    period = Period.parse(begin, end)
    changed_in_period = period.covers("valid_from") | period.covers("valid_to")
    _upsert(
        store,
        INDUSTRY_MEMBERS,
        feeds.read(INDUSTRY_MEMBERS.numbered).filter(changed_in_period),
    )


def refresh_messages(
    feeds: Feeds,
    store: Store,
    begin: DateLike,
    end: DateLike,
    kind: MessageSpec,
    market: str | None = None,
) -> None:
    """Ingest new messages, then upsert the valid messages of ``kind`` in the date range."""
    period = Period.parse(begin, end)
    ingest_messages(feeds, store)
    store.upsert(
        kind.table, _filter_by_market(read_latest_messages(store, kind, period), market)
    )


def refresh_positions(
    feeds: Feeds, store: Store, begin: DateLike, end: DateLike, units: UnitFilter = None
) -> None:
    """Upsert the selected units' positions for the date range."""
    _upsert(
        store,
        HOLDINGS,
        read_unit_rows(feeds, HOLDINGS.numbered, Period.parse(begin, end), units),
    )


def refresh_portfolios(
    feeds: Feeds, store: Store, begin: DateLike, end: DateLike, units: UnitFilter = None
) -> None:
    """Upsert the selected units' records, then their positions, for the date range."""
    period = Period.parse(begin, end)
    ingest_messages(feeds, store)
    records = read_latest_messages(store, UNIT_RECORDS, period)
    store.upsert(UNIT_RECORDS.table, filter_by_units(records, units))
    refresh_positions(feeds, store, begin, end, units)


def _upsert(store: Store, table: Table, df: DataFrame) -> None:
    store.upsert(table.numbered, exclude_tombstoned_rows(store, table, df))


def _filter_by_market(df: DataFrame, market: str | None) -> DataFrame:
    return df if market is None else df.filter(F.col("market") == market)
