"""Bucketed panel storage, optimized for joins on date and stock.

All panels are bucketed identically on that join key and sorted within each bucket. The bucket spec
is registered in the catalog, so Spark can join or aggregate stored panels without a shuffle.
"""

from __future__ import annotations

import math
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.period import Period
from riskloom.sources.folders import Folder, VersionedOutput
from riskloom.sources.store import checked_keys
from riskloom.sources.tables import STOCK_DAY, Table

_MONTHS_FILE = "_months.json"
# One task joins a bucket across all months, so the row limit applies to the bucket's total.
_BUCKET_ROWS, _FEWEST_BUCKETS = 500_000, 8
_TRADING_DAYS_IN_TWO_YEARS = 500


def estimate_bucket_count(
    rows_per_date: int, n_dates: int = _TRADING_DAYS_IN_TWO_YEARS
) -> int:
    """Estimate the bucket count for a store's largest panel, if ``n_dates`` are read at once."""
    return max(math.ceil(rows_per_date * n_dates / _BUCKET_ROWS), _FEWEST_BUCKETS)


class PanelStore:
    """A directory of tables bucketed by ``date`` and ``stk_code`` and partitioned by month.

    The first write fixes ``n_buckets`` for the whole store. All other metadata is stored there too,
    and a session registers each version it uses as an external table in its catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        n_buckets: int = _FEWEST_BUCKETS,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._wanted_buckets = n_buckets

    def write(self, table: Table, df: DataFrame, period: Period | None = None) -> None:
        """Overwrite the table with ``df``, or only its rows within ``period`` if given.

        Only the period's months are rewritten. Null or duplicate keys raise ``KeyViolationError``.
        """
        versions = VersionedOutput(self.folder / table.name)
        with versions.new() as new_version:
            month_versions = {}
            if period:
                df = table.conform(df).filter(period.covers())
            if period and versions.exist():
                month_versions = versions.latest().read_json(_MONTHS_FILE)
                month_versions = {
                    month: month_versions[month]
                    for month in month_versions
                    if not _month_in_period(month, period)
                }
                full_months = Period(
                    Period.month_of(period.begin).begin, Period.month_of(period.end).end
                )
                df = df.union(self.read(table, full_months).filter(~period.covers()))
            with checked_keys(table, df) as validated_df:
                self._insert(table, validated_df, new_version)
            written_months = (
                name.removeprefix("month=") for (name,) in new_version.find("month=*")
            )
            new_version.write_json(
                _MONTHS_FILE,
                month_versions | dict.fromkeys(written_months, new_version.name),
            )

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Read the latest snapshot, within ``period`` if given. Later writes don't affect it."""
        latest_version = VersionedOutput(self.folder / table.name).latest()
        table_name = self._declare(table, latest_version)
        partition_specs = " ".join(
            f"PARTITION (month = '{month}') {_location_clause(self.folder / table.name / version, month)}"
            for month, version in latest_version.read_json(_MONTHS_FILE).items()
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )
        df = self.spark.table(table_name)
        if period:
            df = df.filter(_month_in_period(F.col("month"), period) & period.covers())
        return df.drop("month")

    @property
    def n_buckets(self) -> int:
        metadata_dir = self.folder / "_buckets"
        metadata_dir.claim(str(self._wanted_buckets))
        return int(metadata_dir.owner())

    def _insert(self, table: Table, df: DataFrame, version: Folder) -> None:
        # Match Spark's bucket ID so that one task writes a single file per bucket and month.
        bucket_id = F.pmod(F.hash(*STOCK_DAY), F.lit(self.n_buckets))
        n_tasks = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.n_buckets
        )
        with_month_df = df.withColumn(
            "month", F.substring(F.col("date").cast("string"), 1, 7)
        )
        with_month_df.repartition(n_tasks, "month", bucket_id).write.insertInto(
            self._declare(table, version)
        )

    def _declare(self, table: Table, version: Folder) -> str:
        table_name = f"riskloom_{table.name}_{version.owner()}"
        key = ", ".join(STOCK_DAY)
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({table.schema}, month string) USING parquet
            PARTITIONED BY (month)
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n_buckets} BUCKETS
            {_location_clause(version)}""")
        return table_name


def _month_in_period(month: str | Column, period: Period) -> bool | Column:
    return (month >= str(period.begin)[:7]) & (month <= str(period.end)[:7])


def _location_clause(version: Folder, month: str | None = None) -> str:
    path = (version / f"month={month}" if month else version).qualified()
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
