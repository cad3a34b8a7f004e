"""Upsert and delete stored positions, and recompute their downstream results.

After each job, the industry tables and style exposures match a full recompute from the stored
positions. Affected units and dates are marked stale before the positions change, and the markers
are cleared once their results are recomputed, so the next run can resume after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.period import Period
from riskloom.plans.exposure.jobs import STYLE
from riskloom.plans.upkeep.deliveries import (
    filter_newer_rows,
    exclude_tombstoned_rows,
    store_deliveries,
    read_candidate_rows,
    get_tombstone_table,
)
from riskloom.plans.upkeep.reruns import recompute
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.feeds import deduplicate_deliveries
from riskloom.sources.store import Store
from riskloom.sources.tables import HOLDINGS, UNIT_DAY, unit_day_table

WITHDRAWALS = get_tombstone_table(HOLDINGS)
STALE_RESULTS = unit_day_table("stale_results", {})


@scratch_scope()
def receive_positions(
    store: Store, deliveries: DataFrame, period: Period | None = None
) -> None:
    """Upsert deliveries with a higher ``load_id`` than their key's stored position and tombstone.

    Results for changed positions are recomputed, limited to ``period`` if given.
    """
    if store.version(HOLDINGS):
        newer_rows = materialize(filter_newer_rows(store, HOLDINGS, deliveries))
        if _mark_stale(store, newer_rows):
            store.upsert(HOLDINGS.numbered, newer_rows)
    elif _mark_stale(
        store,
        exclude_tombstoned_rows(store, HOLDINGS, HOLDINGS.numbered.conform(deliveries)),
    ):
        store_deliveries(store, HOLDINGS, deliveries)
    _recompute_stale(store, period)


@scratch_scope()
def withdraw(
    store: Store, withdrawals: DataFrame, period: Period | None = None
) -> None:
    """Delete each position whose key is in ``withdrawals`` with a higher ``load_id``.

    Unknown keys and duplicates are allowed. Every key gets a tombstone in ``WITHDRAWALS``, which
    all loads and refreshes check, so only a delivery with a higher ``load_id`` restores a position.
    Results for deleted positions are recomputed or removed, limited to ``period`` if given.
    """
    latest = materialize(deduplicate_deliveries(withdrawals, WITHDRAWALS))
    store_deliveries(store, WITHDRAWALS, latest)
    tombstones = latest.withColumnRenamed("load_id", "withdrawn_by")
    matched = read_candidate_rows(store, HOLDINGS.numbered, latest).join(
        tombstones, list(HOLDINGS.key)
    )
    rows_to_delete = materialize(
        matched.filter("load_id IS NULL OR load_id < withdrawn_by")
    )
    if _mark_stale(store, rows_to_delete):
        store.upsert(HOLDINGS.numbered, rows_to_delete.limit(0), retract=rows_to_delete)
    _recompute_stale(store, period)


def _mark_stale(store: Store, pending_changes: DataFrame) -> bool:
    """Mark units and dates with pending position changes as stale. Return False if there are none."""
    if pending_changes.isEmpty():
        return False
    store.upsert(STALE_RESULTS, pending_changes.select(*UNIT_DAY).distinct())
    return True


def _recompute_stale(store: Store, period: Period | None) -> None:
    stale_keys = store.read(STALE_RESULTS, period)
    min_date, max_date = stale_keys.agg(F.min("date"), F.max("date")).first()
    if min_date:
        recompute(store, Period(min_date, max_date), [STYLE], unit_days=stale_keys)
        store.upsert(STALE_RESULTS, stale_keys.limit(0), retract=stale_keys)
