"""Registry and runner for streaming jobs, which read from a folder with one inbox per table."""

from __future__ import annotations

from collections.abc import Sequence
from os import PathLike

from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.store import Store
from riskloom.sources.tables import (
    CARD_CUSTOMERS,
    FEED_MESSAGES,
    HOLDINGS,
    QUOTES,
    STYLE_FACTORS,
)
from riskloom.streaming import customers, intake, portfolios, quotes
from riskloom.streaming.runtime import read_inbox

# Maps each job name to its entry point and streaming input tables.
STREAMS = {
    "quotes": (quotes.keep_quotes, [QUOTES]),
    "distance_from_high": (quotes.keep_distance_from_high, [QUOTES]),
    "industry_concentration": (portfolios.keep_industry_concentration, [HOLDINGS]),
    "style_exposure": (portfolios.keep_style_exposure, [HOLDINGS, STYLE_FACTORS]),
    "feed_intake": (intake.keep_feed_intake, [FEED_MESSAGES]),
    "customer_cleaning": (customers.clean_customers, [CARD_CUSTOMERS]),
    "customer_scoring": (customers.score_customers, [CARD_CUSTOMERS]),
}


def run_stream(name: str, inboxes: str | PathLike, store: Store, **options) -> None:
    """Start or resume a job on ``<inboxes>/<table>``, and block until it terminates or fails.

    ``options``, such as ``every``, are passed to the job as keyword arguments.
    """
    job, input_tables = STREAMS[name]
    streams = (
        read_inbox(store.spark, f"{inboxes}/{table.name}", table)
        for table in input_tables
    )
    queries = job(*streams, store=store, **options)
    _await_all([queries] if isinstance(queries, StreamingQuery) else queries)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Poll the queries until all terminate, so a failure is detected while others are running."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
