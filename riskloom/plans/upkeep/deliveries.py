"""Load feed deliveries into the store, regardless of arrival order.

Each stored row keeps its ``load_id``, and each withdrawn key has a tombstone with the ``load_id``
of the withdrawal. A late or duplicate delivery therefore cannot overwrite a correction or restore
a deleted row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.day_sets import DateBitmaps
from riskloom.operators.latest import deduplicate_hot_keys
from riskloom.operators.sizing import spread
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.arrivals import Arrivals
from riskloom.sources.feeds import Feeds, deduplicate_deliveries, highest_deliveries
from riskloom.sources.store import Store
from riskloom.sources.tables import Table


def ingest_feeds(
    feeds: Feeds, store: Store, tables: Sequence[Table], consumer: str
) -> None:
    """Ingest changed snapshots and the deliveries that ``consumer`` has not yet processed."""

    def ingest_table(table: Table) -> None:
        if table.snapshot:
            store.replace(table, feeds.read(table))
        else:
            store_deliveries(store, table, arrivals.of(table))

    if arrivals := Arrivals(feeds, store, consumer, tables):
        run_concurrently(
            store.spark,
            (
                partial(ingest_table, table)
                for table in tables
                if arrivals.has_news(table)
            ),
        )
        arrivals.record()


def take_changes(
    arrivals: Arrivals, store: Store, table: Table, watched: Sequence[str] | None = None
) -> DataFrame:
    """Store a feed's new deliveries and return the rows whose ``watched`` columns may have changed.

    ``watched`` defaults to all non-key columns. ``was`` holds their previously stored values, if
    any. ``blurred`` is true when another job or a failed run may already have written those values
    from this same batch. The prior state is then unknown, so the row is treated as changed.
    """
    key_cols = list(table.key)
    deliveries = materialize(arrivals.of(table))
    watched_values = F.struct(
        *(watched or [name for name in table.columns if name not in key_cols])
    )
    min_load_ids = deliveries.groupBy(*key_cols).agg(
        F.min("load_id").alias("lowest_id")
    )
    stored = read_candidate_rows(store, table.numbered, deliveries)
    stored = stored.select(
        *key_cols, F.col("load_id").alias("stored_id"), watched_values.alias("was")
    )
    changes = materialize(
        deduplicate_deliveries(deliveries, table.numbered)
        .join(min_load_ids, key_cols)
        .join(stored, key_cols, "left")
        .filter("stored_id IS NULL OR stored_id <= load_id")
        .withColumn("blurred", F.expr("nvl(stored_id >= lowest_id, was IS NOT NULL)"))
        .filter(F.col("blurred") | ~watched_values.eqNullSafe(F.col("was")))
        .select(*table.columns, "was", "blurred")
    )
    if arrivals.has_news(table):
        store_deliveries(store, table, deliveries)
    return changes


@scratch_scope()
def store_deliveries(store: Store, table: Table, deliveries: DataFrame) -> None:
    """Upsert the deliveries selected by ``filter_newer_rows``."""
    if store.version(table):
        store.upsert(table.numbered, filter_newer_rows(store, table, deliveries))
    else:
        overwrite_from_deliveries(store, table, deliveries)


def overwrite_from_deliveries(
    store: Store, table: Table, deliveries: DataFrame
) -> None:
    """Overwrite the table with the latest delivery per key, excluding tombstoned rows."""
    df, row_count = _conform_deliveries(table, deliveries)
    store.replace(
        table.numbered,
        exclude_tombstoned_rows(store, table, df),
        highest_deliveries,
        row_count,
    )


def filter_newer_rows(store: Store, table: Table, deliveries: DataFrame) -> DataFrame:
    """Return each key's latest delivery by ``load_id``, if newer than any stored row or tombstone."""
    latest = highest_deliveries(
        spread(*_conform_deliveries(table, deliveries), *table.key), table.key
    )
    for stored_table in (table.numbered, get_tombstone_table(table)):
        if store.holds(stored_table):
            candidates = read_candidate_rows(
                store, stored_table, table.conform(deliveries)
            )
            latest = _drop_superseded_rows(latest, candidates.hint("merge"), table)
    return latest


def read_candidate_rows(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Read a small superset of the stored rows matching ``keys``, pruned by unit or stock and date."""
    df = store.read_near(table, keys)
    id_cols = [name for name in ("unit_id", "stk_code") if name in table.key]
    return (
        DateBitmaps(keys, id_cols[0]).pick(df)
        if id_cols and "date" in table.key
        else df
    )


def get_tombstone_table(table: Table) -> Table:
    """Return the table that records the highest withdrawal ``load_id`` for each key."""
    key_schema = {name: table.columns[name] for name in table.key}
    return Table(f"{table.name}_withdrawals", key_schema, table.key).numbered


def exclude_tombstoned_rows(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Filter out rows of the ``numbered`` table that are superseded by a tombstone."""
    tombstone_table = get_tombstone_table(table)
    if not store.holds(tombstone_table):
        return df
    return _drop_superseded_rows(df, store.read_near(tombstone_table, df), table)


def _conform_deliveries(table: Table, deliveries: DataFrame) -> tuple[DataFrame, int]:
    return deduplicate_hot_keys(
        table.numbered.conform(deliveries), table.key, [F.desc("load_id")]
    )


def _drop_superseded_rows(
    incoming: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    existing_load_ids = existing.select(*table.key, F.col("load_id").alias("_rival"))
    joined = incoming.join(existing_load_ids, list(table.key), "left")
    return joined.filter("_rival IS NULL OR load_id > _rival").drop("_rival")
