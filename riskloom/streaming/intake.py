"""Daily data quality metrics for the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.sources.store import Store
from riskloom.sources.tables import Table
from riskloom.streaming.runtime import start

FEED_INTAKE = Table(
    "live_feed_intake",
    {
        "feed": "string",
        "load_date": "date",
        **dict.fromkeys(["n_messages", "n_resent", "n_bad_date", "n_late"], "bigint"),
    },
    ("feed", "load_date"),
    dated_by="load_date",
)

_MESSAGE_COLUMNS = {
    "load_id": "bigint",
    "feed": "string",
    "date": "date",
    "is_late": "boolean",
}
# Occurrence count of each message per batch, partitioned by load date.
RECEIPTS = Table(
    "live_feed_intake_receipts",
    {**_MESSAGE_COLUMNS, "count": "bigint", "batch_no": "bigint"},
    ("date", "load_id", "batch_no"),
    grain="day",
)


def keep_feed_intake(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain message and data quality counts per feed and load date in ``FEED_INTAKE``."""
    load_date = F.col("loaded_at").cast("date")
    # `is_late` is null (unknown) if the message's date cannot be parsed.
    flagged = messages.withColumns(
        {"date": load_date, "is_late": parse_yyyymmdd("date_text") < load_date}
    )
    flagged = flagged.select(*_MESSAGE_COLUMNS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch id distinguishes a resend, which is counted, from a replayed batch, which is not.
        receipts = batch.groupBy(*_MESSAGE_COLUMNS).count()
        store.append(
            RECEIPTS, receipts.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        )
        store.upsert(
            FEED_INTAKE, _daily_counts(store.read_around(RECEIPTS, batch).distinct())
        )

    return start(
        flagged.writeStream.foreachBatch(process_batch), store, FEED_INTAKE.name, every
    )


def _daily_counts(receipts: DataFrame) -> DataFrame:
    messages = receipts.groupBy(*_MESSAGE_COLUMNS).agg(F.sum("count").alias("copies"))
    return messages.groupBy("feed", F.col("date").alias("load_date")).agg(
        F.count("*").alias("n_messages"),
        F.sum(F.col("copies") - 1).alias("n_resent"),
        F.count_if(F.isnull("is_late")).alias("n_bad_date"),
        F.count_if("is_late").alias("n_late"),
    )
