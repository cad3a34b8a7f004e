"""Helpers for collecting Spark shuffle metrics and generating synthetic feeds to measure them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom import Feeds
from riskloom.sources.tables import Table
from tests.costs import RawFeedFolder

N_DAYS, N_STOCKS, N_UNITS = 20, 50, 10
N_STOCK_DAYS = N_DAYS * N_STOCKS
N_POSITIONS = N_STOCK_DAYS * N_UNITS


@dataclass
class ShuffleMetrics:
    """Number of shuffle records written by each stage."""

    shuffles: list[int] = field(default_factory=list)

    @property
    def rows_shuffled(self) -> int:
        return sum(self.shuffles)


@contextmanager
def watched(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            metrics.shuffles.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
    assert metrics.rows_shuffled


def generate_table(spark: SparkSession, table: Table) -> DataFrame:
    """Generate one synthetic feed row per day and stock, and per unit if the table has units."""
    column_exprs = {
        "load_id": "id",
        "loaded_at": "TIMESTAMP_NTZ'2024-02-01'",
        "date": f"date_add(DATE'2024-01-01', int(id % {N_DAYS}))",
        "stk_code": f"string(id DIV {N_DAYS} % {N_STOCKS})",
        "unit_id": f"id DIV {N_STOCK_DAYS}",
        "market": "'A'",
    }
    columns = ["load_id", *table.columns, "loaded_at"]
    df = spark.range(
        N_POSITIONS if "unit_id" in columns else N_STOCK_DAYS, numPartitions=1
    )
    return df.selectExpr(
        *(f"{column_exprs.get(name, '1D + id % 7')} AS {name}" for name in columns)
    )


def generate_feeds(spark: SparkSession, base_dir: Path, *tables: Table) -> Feeds:
    """Create feeds with the given tables populated by ``generate_table`` and the rest empty."""
    feeds = RawFeedFolder(spark, base_dir / "feeds").feeds
    for table in tables:
        generate_table(spark, table).write.parquet(
            f"{feeds.folder}/{table.name}.parquet", "append"
        )
    return feeds
