"""Temporary tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import Folder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if unscoped.
    """
    folder = Folder(spark, _shared_root(spark)) / f"riskloom-{uuid.uuid4().hex}"
    remove = folder.create_temporary()
    if cleanup := _cleanup_stack.get():
        cleanup.callback(remove)
    return (folder / label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's temporary tables on exit. No lazy result may still depend on them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so the result is broadcast only if it is small.
    """
    return materialize_and_clean_up(df.sparkSession, lambda: df, compression)


def materialize_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    compression: str | None = None,
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate temporary tables."""
    path = scratch_path(spark, "rows")
    with scratch_scope():
        df = compute()
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to one task per core, for narrow rows in a job partitioned for wide rows.

    Each task still processes its shuffle partitions sequentially, so memory use does not grow.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()
