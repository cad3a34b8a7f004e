"""Parse each message once into a date-partitioned table that supports refreshing any date range."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.period import Period
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.arrivals import Arrivals
from riskloom.sources.feeds import Feeds, deduplicate_deliveries
from riskloom.sources.messages import DIVIDENDS, FORECASTS, UNIT_RECORDS, MessageSpec
from riskloom.sources.store import Store
from riskloom.sources.tables import FEED_MESSAGES, Table

MESSAGE_KINDS = (DIVIDENDS, FORECASTS, UNIT_RECORDS)

# All valid messages, including superseded ones. Columns specific to other message kinds are null.
PARSED_MESSAGES = Table(
    "parsed_messages",
    {
        "feed": "string",
        "load_id": "bigint",
        **{
            name: spec.table.columns[name]
            for spec in MESSAGE_KINDS
            for name in spec.table.columns
        },
    },
    ("date", "feed", "load_id"),
    grain="day",
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    {
        "load_id": "bigint",
        **FEED_MESSAGES.columns,
        "loaded_at": "timestamp_ntz",
        "reason": "string",
    },
    ("load_id",),
    dated_by="loaded_at",
)
# Tracks ingested messages. A redelivery keeps its ``loaded_at``, which is used to look it up.
MESSAGE_RECEIPTS = Table(
    "message_receipts",
    {"load_id": "bigint", "loaded_at": "timestamp_ntz", "run_no": "int"},
    ("load_id",),
    dated_by="loaded_at",
    grain="day",
)
_KEY_COUNTS = ["n_added", "n_replaced", "n_stored"]
MESSAGE_RUNS = Table(
    "message_runs",
    {
        "run_no": "int",
        "feed": "string",
        "day": "string",
        **dict.fromkeys(["n_new", "n_rejected", *_KEY_COUNTS], "bigint"),
    },
    ("run_no", "feed", "day"),
    buckets=32,
)


@scratch_scope()
def ingest_messages(feeds: Feeds, store: Store) -> None:
    """Parse the dividend, forecast and unit messages that have not been ingested yet.

    Valid messages go to ``PARSED_MESSAGES``, and invalid ones to ``REJECTED_MESSAGES`` with a
    reason. ``MESSAGE_RUNS`` records counts per feed and day: new and rejected messages, inserted
    and updated keys, and total keys after the run. An interrupted run is retried with the same run
    number. Nothing is written if there are no new messages.
    """
    arrivals = Arrivals(feeds, store, PARSED_MESSAGES.name, [FEED_MESSAGES])
    if not arrivals:
        return
    run_no = F.lit(arrivals.run_no)
    is_known_feed = F.col("feed").isin(
        [feed for spec in MESSAGE_KINDS for feed in spec.markets]
    )
    new_messages = materialize(
        arrivals.of(FEED_MESSAGES).filter(is_known_feed).distinct()
    )
    if store.holds(MESSAGE_RECEIPTS):
        receipts = store.read_near(MESSAGE_RECEIPTS, new_messages).filter(
            F.col("run_no") < run_no
        )
        new_messages = materialize(new_messages.join(receipts, "load_id", "left_anti"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    parsed = materialize(
        reduce(union_by_name, (spec.parse(new_messages) for spec in MESSAGE_KINDS))
    )
    valid = _nullify_unrelated_id(parsed.filter(F.isnull("reason")))
    existing = store.read_around(PARSED_MESSAGES, parsed).join(
        valid, "load_id", "left_anti"
    )
    run_stats = _compute_run_stats(parsed, valid, existing).withColumn("run_no", run_no)
    writes = [
        partial(store.upsert, PARSED_MESSAGES, valid),
        partial(store.upsert, REJECTED_MESSAGES, get_rejected_messages(parsed)),
        partial(store.upsert, MESSAGE_RUNS, run_stats),
        partial(
            store.upsert, MESSAGE_RECEIPTS, new_messages.withColumn("run_no", run_no)
        ),
    ]
    run_concurrently(store.spark, writes)
    arrivals.record()


def read_latest_messages(store: Store, spec: MessageSpec, period: Period) -> DataFrame:
    """Return the latest valid message per key for ``spec``, reading only the period's partitions."""
    messages = store.read(PARSED_MESSAGES, period).filter(
        F.col("feed").isin(*spec.markets)
    )
    return deduplicate_deliveries(messages, spec.table)


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their raw columns and rejection ``reason``."""
    return (
        parsed.filter(F.isnotnull("reason"))
        .select(*REJECTED_MESSAGES.columns)
        .distinct()
    )


def _nullify_unrelated_id(messages: DataFrame) -> DataFrame:
    """Set the ID column that does not apply to each message's kind to null."""

    def id_or_null(id_col: str) -> Column:
        feeds = [
            feed
            for spec in MESSAGE_KINDS
            if spec.subject == id_col
            for feed in spec.markets
        ]
        return F.when(F.col("feed").isin(feeds), F.col(id_col))

    return messages.withColumns(
        {spec.subject: id_or_null(spec.subject) for spec in MESSAGE_KINDS}
    )


def _compute_run_stats(
    parsed: DataFrame, valid: DataFrame, existing: DataFrame
) -> DataFrame:
    key_cols = ["feed", "date", "unit_id", "stk_code"]
    load_ids = existing.selectExpr(*key_cols, "load_id AS old", "NULL AS new").union(
        valid.selectExpr(*key_cols, "NULL", "load_id")
    )
    max_load_ids = load_ids.groupBy(*key_cols).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    key_counts = max_load_ids.groupBy("feed", "date").agg(
        F.count_if(F.isnull("old")).alias("n_added"),
        F.count_if(F.col("new") > F.col("old")).alias("n_replaced"),
        F.count("*").alias("n_stored"),
    )
    message_counts = parsed.groupBy("feed", "date").agg(
        F.count("*").alias("n_new"), F.count("reason").alias("n_rejected")
    )
    day = F.coalesce(
        F.replace(F.col("date").cast("string"), F.lit("-")), F.lit("unreadable")
    )
    counts = message_counts.join(key_counts, ["feed", "date"], "left").fillna(
        0, _KEY_COUNTS
    )
    return counts.withColumn("day", day)
