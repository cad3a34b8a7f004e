"""Streaming jobs that clean and score card customer records.

Records are written to Spark's file sink, which keeps a log of its committed files. Reading the
sink's folder therefore returns every record exactly once, even if a failed batch left partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.segments import SegmentModel
from riskloom.plans.credit.cleaning import passes_all_rules, rules_hit
from riskloom.plans.credit.segmentation import UNASSIGNED
from riskloom.sources.store import Store
from riskloom.sources.tables import Table
from riskloom.streaming.runtime import start

ACCEPTED = "accepted_customers"
REJECTED = "rejected_customers"
SEGMENTS = "customer_segments"
# Stores the id of the last applied batch, so a replayed batch is not counted twice.
SEGMENT_SIZES = Table(
    "live_segment_sizes",
    {
        "cluster": "int",
        "center": "array<double>",
        "n_customers": "bigint",
        "last_batch": "bigint",
    },
    ("cluster",),
)


def clean_customers(
    customers: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid records to ``ACCEPTED``, and the rest to ``REJECTED`` with their ``rules_hit``."""
    rejected = customers.filter(~passes_all_rules()).withColumn(
        "rules_hit", rules_hit()
    )
    return [
        _start_append_stream(
            customers.filter(passes_all_rules()), store, ACCEPTED, every
        ),
        _start_append_stream(rejected, store, REJECTED, every),
    ]


def score_customers(
    customers: DataFrame, model: SegmentModel, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Append each customer's cluster to ``SEGMENTS``, and update ``SEGMENT_SIZES``."""
    labels = (
        model.assign(customers)
        .select("row_id", "cluster")
        .fillna(UNASSIGNED, "cluster")
    )

    def update_segment_sizes(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("cluster").agg(F.count("*").alias("n_customers"))
        stored = store.read(SEGMENT_SIZES)
        is_new_batch = stored.filter(F.col("last_batch") >= batch_id).isEmpty()
        if is_new_batch:
            all_counts = stored.select(*counts.columns).union(counts)
            sizes = all_counts.groupBy("cluster").agg(
                F.sum("n_customers").alias("n_customers")
            )
            metadata_columns = {
                "center": model.center_of(),
                "last_batch": F.lit(batch_id),
            }
            store.replace(SEGMENT_SIZES, sizes.withColumns(metadata_columns))

    return [
        _start_append_stream(labels, store, SEGMENTS, every),
        start(
            labels.writeStream.foreachBatch(update_segment_sizes),
            store,
            SEGMENT_SIZES.name,
            every,
        ),
    ]


def read_appended(store: Store, name: str) -> DataFrame:
    """Read the ``ACCEPTED``, ``REJECTED`` or ``SEGMENTS`` file sink."""
    return store.spark.read.parquet((store.folder / name).path)


def read_cleaning_outcomes(store: Store) -> DataFrame:
    """Return the ``accepted`` flag and ``rules_hit`` for every customer processed so far."""
    accepted = read_appended(store, ACCEPTED).selectExpr("row_id", "true", "array()")
    rejected = read_appended(store, REJECTED).selectExpr("row_id", "false", "rules_hit")
    return accepted.union(rejected).toDF("row_id", "accepted", "rules_hit")


def _start_append_stream(
    rows: DataFrame, store: Store, name: str, every: str | None
) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option(
        "path", (store.folder / name).path
    )
    return start(writer, store, name, every)
