"""Partitioning and broadcast decisions by row count, since compressed size is a poor proxy."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Target rows per task, and the minimum per task when splitting further to use idle cores.
TASK_ROWS, _WORTH_A_TASK = 500_000, 20_000
# Maximum row count for broadcasting a narrow DataFrame.
BROADCAST_ROWS = 1_000_000


def spread(df: DataFrame, n_rows: int, *partition_cols: str) -> DataFrame:
    """Repartition by ``partition_cols``, scaling the partition count with estimated ``n_rows``."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_rows / TASK_ROWS), min(n_cores, n_rows // _WORTH_A_TASK), 2
    )
    return df.repartition(n_partitions, *partition_cols)


def can_broadcast(df: DataFrame) -> bool:
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` has few enough rows, and a sort-merge join otherwise.

    The check runs a row count, so ``df`` should be narrow and cheap to read.
    """
    return df.hint("broadcast" if can_broadcast(df) else "merge")
