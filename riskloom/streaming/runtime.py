"""Helpers for reading a file-source stream and starting a checkpointed streaming query."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.store import Store
from riskloom.sources.tables import Table


def read_inbox(
    spark: SparkSession,
    input_dir: str | PathLike,
    table: Table,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` using the table's declared schema."""
    schema = table.schema if table.snapshot else table.delivery_schema
    # Raise maxFileAge: by default, Spark skips files over a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(str(input_dir))


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, checkpointing to the store.

    With an ``interval`` such as ``"1 minute"``, the query polls for files on a processing-time
    trigger. Without one, it processes all available files and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = store.folder / "_streams" / name / "checkpoint"
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )
