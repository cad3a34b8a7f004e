"""Dry runs of the maintenance jobs against a directory of raw tables.

Each query builds a temporary store with the state at ``as_of``, runs the job, and returns the
resulting rows. This previews the job's effect without modifying the real store.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.joins import lookup_join
from riskloom.period import DateLike, Period, parse_date_arg
from riskloom.plans.allocation.industries import CONCENTRATION_RATIOS
from riskloom.plans.common import (
    DEFAULT_BEGIN,
    DEFAULT_END,
    create_temp_store,
    read_user_units,
)
from riskloom.plans.exposure.jobs import (
    BASIC,
    STYLE,
    TECHNICAL,
    VALUE,
    supplied_style_exposures,
)
from riskloom.plans.upkeep import (
    corrections,
    ingestion,
    quote_corrections,
    refresh,
)
from riskloom.sources import tables
from riskloom.sources.feeds import Feeds
from riskloom.sources.messages import DIVIDENDS, FORECASTS, UNIT_RECORDS, MessageSpec
from riskloom.sources.store import Store

DEFAULT_AS_OF = "20240401"
# Start one month before the store's last load to pick up late-arriving rows.
DEFAULT_REFRESH_BEGIN = "20240301"
DEFAULT_MESSAGE_RANGES = (
    ("20221101", "20240331"),
    (DEFAULT_REFRESH_BEGIN, DEFAULT_END),
)
# The day after the default range ends, when its results would first have been computed.
DEFAULT_REPORT_DAY = "20240701"
DEFAULT_USER = "equity_desk"


def refresh_calendar(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = "20240101",
    begin: DateLike = "20231201",
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Load the trading calendar before ``as_of``, refresh a date range, and return the result."""
    feeds = Feeds(spark, data_dir)
    store = create_temp_store(spark)
    table = tables.TRADE_CALENDAR
    store.replace(
        table, feeds.read(table).filter(F.col("date") < parse_date_arg(as_of))
    )
    refresh.refresh_dates(feeds, store, begin, end, table)
    return store.read(table)


def refresh_quotes(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    begin: DateLike = DEFAULT_REFRESH_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Refresh a date range and return the stored quotes for both markets."""
    return _refresh_and_read(Feeds(spark, data_dir), tables.QUOTES, as_of, begin, end)


def refresh_style_factors(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    begin: DateLike = DEFAULT_REFRESH_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Refresh a date range and return the stored style scores."""
    return _refresh_and_read(
        Feeds(spark, data_dir), tables.STYLE_FACTORS, as_of, begin, end
    )


def refresh_derivatives(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    begin: DateLike = DEFAULT_REFRESH_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Refresh a date range and return the union of both markets' size and valuation tables."""
    feeds = Feeds(spark, data_dir)
    market_tables = (tables.DERIVATIVE_A, tables.DERIVATIVE_HK)
    a_df, hk_df = run_concurrently(
        spark,
        (
            partial(_refresh_and_read, feeds, table, as_of, begin, end)
            for table in market_tables
        ),
    )
    a_df = a_df.withColumn("market", F.lit("A"))
    hk_df = hk_df.withColumn("market", F.lit("HK"))
    size_cols = ["total_mv", "float_mv", "free_share", "float_share"]
    ratio_cols = ["pe_ttm", "pb_lf", "pb", "ps_ttm"]
    combined = a_df.unionByName(hk_df, allowMissingColumns=True)
    return combined.select("market", *tables.STOCK_DAY, *size_cols, *ratio_cols)


def refresh_industry_members(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    begin: DateLike = DEFAULT_REFRESH_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Refresh memberships that changed in a date range and return the stored industry history."""
    feeds = Feeds(spark, data_dir)
    store = _build_store_as_of(feeds, as_of, [tables.INDUSTRY_MEMBERS])
    refresh.refresh_memberships(feeds, store, begin, end)
    return store.read(tables.INDUSTRY_MEMBERS)


def refresh_dividends(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[DateLike, DateLike]] = DEFAULT_MESSAGE_RANGES,
) -> DataFrame:
    """Ingest messages for each date range in order and return the stored dividends."""
    return _ingest_message_ranges(Feeds(spark, data_dir), DIVIDENDS, ranges)


def refresh_consensus_forecasts(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[DateLike, DateLike]] = DEFAULT_MESSAGE_RANGES,
) -> DataFrame:
    """Ingest messages for each date range in order and return the stored forecasts."""
    return _ingest_message_ranges(Feeds(spark, data_dir), FORECASTS, ranges)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividend, forecast and unit messages that a refresh rejects, with their reasons."""
    messages = Feeds(spark, data_dir).deliveries(tables.FEED_MESSAGES)
    rejected_dfs = (
        ingestion.get_rejected_messages(kind.parse(messages))
        for kind in ingestion.MESSAGE_KINDS
    )
    return reduce(DataFrame.union, rejected_dfs)


def ingest_new_messages(
    spark: SparkSession, data_dir: str, day: DateLike = "20240628"
) -> DataFrame:
    """Return statistics for three ingestion runs: messages loaded before, on and after ``day``.

    After the second run, the stored dividends, forecasts and unit records are refreshed for ``day``.
    """
    feeds = Feeds(spark, data_dir)
    store = create_temp_store(spark)
    end_of_day_feeds = feeds.loaded_before(parse_date_arg(day) + timedelta(1))
    ingestion.ingest_messages(feeds.loaded_before(day), store)
    ingestion.ingest_messages(end_of_day_feeds, store)
    refresh_day = partial(refresh.refresh_messages, end_of_day_feeds, store, day, day)
    run_concurrently(
        spark, (partial(refresh_day, kind) for kind in ingestion.MESSAGE_KINDS)
    )
    ingestion.ingest_messages(feeds, store)
    return store.read(ingestion.MESSAGE_RUNS)


def refresh_portfolio_tables(
    spark: SparkSession,
    data_dir: str,
    user_code: str = DEFAULT_USER,
    as_of: DateLike = DEFAULT_AS_OF,
    begin: DateLike = DEFAULT_REFRESH_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Refresh one user's units and return the stored positions joined with each unit's ``nav``."""
    feeds = Feeds(spark, data_dir)
    store = _build_store_as_of(feeds, as_of, [tables.HOLDINGS])
    initial_messages = feeds.loaded_before(as_of).deliveries(tables.FEED_MESSAGES)
    store.replace(UNIT_RECORDS.table, UNIT_RECORDS.current(initial_messages))
    refresh.refresh_portfolios(
        feeds, store, begin, end, read_user_units(feeds, user_code)
    )
    navs = store.read(UNIT_RECORDS.table).drop("stock_mv")
    return lookup_join(store.read(tables.HOLDINGS), navs, tables.UNIT_DAY, "left")


def _build_store_as_of(
    feeds: Feeds, as_of: DateLike, tables_to_load: Iterable[tables.Table]
) -> Store:
    store = create_temp_store(feeds.spark)
    refresh.load_whole(feeds.loaded_before(as_of), store, tables_to_load)
    return store


def _refresh_and_read(
    feeds: Feeds, table: tables.Table, as_of: DateLike, begin: DateLike, end: DateLike
) -> DataFrame:
    store = _build_store_as_of(feeds, as_of, [table])
    refresh.refresh_dates(feeds, store, begin, end, table)
    return store.read(table)


def _ingest_message_ranges(
    feeds: Feeds, kind: MessageSpec, ranges: Sequence[tuple[DateLike, DateLike]]
) -> DataFrame:
    store = create_temp_store(feeds.spark)
    for begin, end in ranges:
        refresh.refresh_messages(feeds, store, begin, end, kind)
    return store.read(kind.table)
