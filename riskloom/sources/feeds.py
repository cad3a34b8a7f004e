"""Raw input feeds: a directory with one Parquet dataset, ``<table>.parquet``, per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.latest import (
    first_per_key,
    latest_per_key,
    deduplicate_hot_keys,
)
from riskloom.operators.sizing import spread
from riskloom.period import DateLike, Period, parse_date_arg
from riskloom.sources.folders import list_files
from riskloom.sources.tables import Source, Table, UnitIds, filter_by_period_and_units


def deduplicate_deliveries(deliveries: DataFrame, table: Table) -> DataFrame:
    """Deduplicate late, corrected and resent rows, keeping the highest ``load_id`` per key."""
    return table.conform(latest_per_key(deliveries, table.key, "load_id"))


def highest_deliveries(deliveries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest delivery per key, for input already partitioned by a subset of the key."""
    return first_per_key(deliveries, key, [F.desc("load_id")])


def repartition_and_deduplicate(
    df: DataFrame, table: Table, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition ``RawDeliverySource`` rows by some key columns and deduplicate in one shuffle."""
    if "load_id" not in df.columns:
        return spread(df, df.count(), *partition_cols)
    df, n_rows = deduplicate_hot_keys(df, table.key, [F.desc("load_id")])
    return highest_deliveries(spread(df, n_rows, *partition_cols), table.key).drop(
        "load_id"
    )


@dataclass(frozen=True)
class Feeds:
    """Reads the raw tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str | PathLike
    cutoff: date | None = None

    def loaded_before(self, day: DateLike) -> Feeds:
        """Return the feeds as of the start of ``day``. Snapshots lack history and are unchanged."""
        return replace(self, cutoff=parse_date_arg(day))

    def deliveries(self, table: Table) -> DataFrame:
        """Read all rows delivered before any cutoff, with their ``load_id`` and ``loaded_at``."""
        df = self._scan(table, table.delivery_schema)
        if self.cutoff is None:
            return df
        return df.filter(F.col("loaded_at") < F.lit(self.cutoff).cast("timestamp_ntz"))

    def read(
        self, table: Table, period: Period | None = None, unit_ids: UnitIds = None
    ) -> DataFrame:
        """Read the table's current rows, optionally filtered by period and unit."""
        if table.snapshot:
            df = self._scan(table, table.schema)
        else:
            df = deduplicate_deliveries(self.deliveries(table), table)
        return filter_by_period_and_units(df, period, unit_ids)

    def files(self, table: Table) -> dict[str, int]:
        """Map each of the table's files to a metadata fingerprint for change detection."""
        listing = list_files(self.spark, self._path(table))
        return dict(listing.select("file", F.xxhash64(*listing.columns)).collect())

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def _scan(self, table: Table, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))


class RawDeliverySource:
    """A source for jobs that defer deduplication to a shuffle they already perform.

    Feeds return all deliveries with their ``load_id``. Rows without one are already current.
    """

    def __init__(self, source: Source) -> None:
        self.spark = source.spark
        self._source = source

    def read(
        self, table: Table, period: Period | None = None, unit_ids: UnitIds = None
    ) -> DataFrame:
        if table.snapshot or not isinstance(self._source, Feeds):
            return self._source.read(table, period, unit_ids)
        return filter_by_period_and_units(
            table.numbered.conform(self._source.deliveries(table)), period, unit_ids
        )
