"""Shared helpers for portfolio jobs: unit and date filtering, and defaults."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.literals import literal_dataframe
from riskloom.operators.joins import lookup_join
from riskloom.operators.sizing import spread
from riskloom.period import DateLike, Period
from riskloom.scratch import scratch_path, scratch_scope
from riskloom.session import get_max_group_rows
from riskloom.sources.feeds import (
    Feeds,
    RawDeliverySource,
    deduplicate_deliveries,
    highest_deliveries,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import HOLDINGS, UNIT_DAY, USER_UNITS, Source, Table

# Default reporting period for the queries that run on a data directory.
DEFAULT_BEGIN = "20240101"
DEFAULT_END = "20240630"

# Portfolio filter: a collection of IDs, a DataFrame with a `unit_id` column, or None for all.
UnitFilter = Collection[int] | DataFrame | None
# Maximum number of unit IDs to inline in the scan filter. Larger sets use a join.
MAX_LISTED = 1024
# Maximum positions per date that a single task can hold, at roughly 100 bytes each.
_MAX_POSITIONS_PER_DATE = 4_000_000


def to_unit_ids_df(spark: SparkSession, units: UnitFilter) -> DataFrame | None:
    if units is None:
        return None
    if not isinstance(units, DataFrame):
        units = literal_dataframe(
            spark, {"unit_id": "bigint"}, ([int(unit)] for unit in units)
        )
    return units.select("unit_id").distinct()


def filter_by_units(df: DataFrame, units: UnitFilter) -> DataFrame:
    unit_ids_df = to_unit_ids_df(df.sparkSession, units)
    return (
        df
        if unit_ids_df is None
        else lookup_join(df, unit_ids_df, ["unit_id"], "left_semi")
    )


def read_permissions(source: Source) -> DataFrame:
    """Return distinct (``user_code``, ``unit_id``) pairs for the units each user can access."""
    return source.read(USER_UNITS).withColumnRenamed("l_asset_id", "unit_id").distinct()


def read_user_units(source: Source, user_code: str) -> DataFrame:
    return (
        read_permissions(source)
        .filter(F.col("user_code") == user_code)
        .select("unit_id")
    )


def read_unit_rows(
    source: Source, table: Table, period: Period | None, units: UnitFilter
) -> DataFrame:
    """Read rows for the selected units, pushing the unit filter down to the source."""
    if units is None:
        return source.read(table, period)
    if isinstance(units, DataFrame):
        id_rows = to_unit_ids_df(source.spark, units).dropna().take(MAX_LISTED + 1)
        unit_ids = [unit for (unit,) in id_rows]
    else:
        units = unit_ids = [int(unit) for unit in units]
    if len(unit_ids) <= MAX_LISTED:
        return source.read(table, period, unit_ids)
    return source.read(table, period, to_unit_ids_df(source.spark, units))


def read_positions(
    source: Source, period: Period | None = None, units: UnitFilter = None
) -> DataFrame:
    return read_unit_rows(source, HOLDINGS, period, units)


def read_daily_positions(
    source: Source, period: Period | None = None, units: UnitFilter = None
) -> tuple[DataFrame, int]:
    return deduplicate_daily_positions(
        read_positions(RawDeliverySource(source), period, units)
    )


def deduplicate_daily_positions(positions: DataFrame) -> tuple[DataFrame, int]:
    """Return deduplicated ``RawDeliverySource`` positions and an upper bound on rows per date.

    If every date fits in one task, the result is partitioned by date, which is sufficient for
    computing exposures. Exposures only need the sign of ``mv``, so only the sign is kept and shuffled.
    """
    positions = positions.withColumn("mv", F.signum("mv"))
    daily_counts = [n_rows for _, n_rows in positions.groupBy("date").count().collect()]
    max_daily_count = max(daily_counts, default=0)
    is_deduplicated = "load_id" not in positions.columns
    if not date_fits_task(positions.sparkSession, max_daily_count):
        return (
            positions
            if is_deduplicated
            else deduplicate_deliveries(positions, HOLDINGS)
        ), max_daily_count
    partitioned_df = spread(positions, sum(daily_counts), "date")
    if not is_deduplicated:
        partitioned_df = highest_deliveries(
            partitioned_df, [*UNIT_DAY, "stk_code"]
        ).drop("load_id")
    return partitioned_df, max_daily_count


def date_fits_task(spark: SparkSession, n_positions: int) -> bool:
    return n_positions <= get_max_group_rows(spark, _MAX_POSITIONS_PER_DATE)


def filter_long_positions(positions: DataFrame) -> DataFrame:
    """Filter out short and closed positions, and those with a null market value."""
    return positions.filter(F.col("mv") > 0)


def create_temp_store(spark: SparkSession, **store_options) -> Store:
    """Create an empty store that lasts for the lifetime of the Spark application."""
    return Store(spark, scratch_path(spark, "store"), **store_options)


@dataclass(frozen=True)
class UnitJob:
    """A daily portfolio analysis job that upserts its results into a keyed table."""

    table: Table
    compute: Callable[[Source, Period, UnitFilter], DataFrame]

    @scratch_scope()
    def update(
        self,
        source: Source,
        store: Store,
        begin: DateLike,
        end: DateLike,
        units: UnitFilter = None,
    ) -> None:
        """Compute results for the selected units and dates in a single plan and upsert them."""
        store.upsert(self.table, self.compute(source, Period.parse(begin, end), units))

    def run_on_folder(
        self,
        spark: SparkSession,
        data_dir: str,
        begin: DateLike,
        end: DateLike,
        units: UnitFilter,
    ) -> DataFrame:
        """Update a temporary store from a directory of raw tables and return the result table."""
        store = create_temp_store(spark)
        self.update(Feeds(spark, data_dir), store, begin, end, units)
        return store.read(self.table)
