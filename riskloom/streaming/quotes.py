"""Tables updated incrementally from the quote stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.numeric import finite, relative_change
from riskloom.operators.joins import lookup_join
from riskloom.operators.latest import latest_per_key
from riskloom.plans.market.factors import YEAR
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.store import Store
from riskloom.sources.tables import QUOTES, STOCK_DAY, Table, double_columns
from riskloom.streaming.runtime import start

# Quotes are stored with their `load_id`, so an older delivery cannot overwrite a newer one.
LIVE_QUOTES = Table(
    "live_quotes", {**QUOTES.columns, "load_id": "bigint"}, STOCK_DAY, grain="day"
)

_STOCK_BUCKETS = 32
_PRICE_COLUMNS = {"date": "date", "load_id": "bigint", "adj_close": "double"}

LIVE_HIGHS = Table(
    "live_distance_from_high",
    {
        "stk_code": "string",
        "last_date": "date",
        **double_columns(["adj_close", "high_1y", "distance_1y"]),
    },
    ("stk_code",),
    buckets=_STOCK_BUCKETS,
)
# Each stock's quotes, newest first, back to ``horizon``: the start of a one-year lookback window
# counted in dates with a non-null price. ``horizon`` is null while the window is incomplete.
RECENT_PRICES = Table(
    "live_distance_from_high_recent",
    {
        "stk_code": "string",
        "horizon": "date",
        "prices": "array<struct<date: date, load_id: bigint, adj_close: double>>",
    },
    ("stk_code",),
    buckets=_STOCK_BUCKETS,
)
PRICE_JOURNAL = Table(
    "live_distance_from_high_prices",
    {"stk_code": "string", **_PRICE_COLUMNS},
    ("stk_code", "load_id"),
    buckets=_STOCK_BUCKETS,
)

_NON_NULL_PRICES_SQL = "filter(prices, price -> price.adj_close IS NOT NULL)"


def keep_quotes(
    quotes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each delivery into ``LIVE_QUOTES`` unless a later one is already stored.

    Each micro-batch reads and rewrites only the date partitions that it has quotes for.
    """

    @scratch_scope()
    def process_batch(batch: DataFrame, _: int) -> None:
        incoming = materialize(
            latest_per_key(batch.drop("loaded_at"), STOCK_DAY, "load_id")
        )
        stored = store.read_around(LIVE_QUOTES, incoming)
        stored_ids = stored.selectExpr(*STOCK_DAY, "load_id AS stored_id")
        joined = incoming.join(stored_ids, list(STOCK_DAY), "left")
        store.upsert(
            LIVE_QUOTES, joined.filter("stored_id IS NULL OR load_id > stored_id")
        )

    return start(
        quotes.writeStream.foreachBatch(process_batch), store, LIVE_QUOTES.name, every
    )


def keep_distance_from_high(
    quotes: DataFrame, store: Store, every: str | None = None, year: int = YEAR
) -> StreamingQuery:
    """Maintain ``LIVE_HIGHS``: each stock's latest price relative to its high over its last
    ``year`` dates with a non-null price.

    Each micro-batch is merged into ``RECENT_PRICES``. A stock is backfilled from ``PRICE_JOURNAL``
    only if a retracted price extends its lookback window beyond the stored prices.
    """

    @scratch_scope()
    def process_batch(batch: DataFrame, _: int) -> None:
        incoming = batch.withColumn("adj_close", finite("adj_close")).select(
            *PRICE_JOURNAL.columns
        )
        store.append(PRICE_JOURNAL, incoming)
        affected_stocks = materialize(incoming.select("stk_code").distinct())
        stored = store.read_around(RECENT_PRICES, affected_stocks).join(
            affected_stocks, "stk_code", "left_semi"
        )
        stored_prices = stored.select("stk_code", F.inline("prices"))
        recent_prices = materialize(
            _collect_last_year_prices(stored_prices.unionByName(incoming), year)
        )

        horizons = recent_prices.join(
            stored.selectExpr("stk_code", "horizon AS known_from"), "stk_code"
        )
        needs_backfill = (
            "known_from IS NOT NULL AND (horizon IS NULL OR horizon < known_from)"
        )
        backfill_stocks = materialize(
            horizons.filter(needs_backfill).select("stk_code")
        )
        if not backfill_stocks.isEmpty():
            journal = store.read_around(PRICE_JOURNAL, backfill_stocks)
            backfilled = _collect_last_year_prices(
                lookup_join(journal, backfill_stocks, ["stk_code"], "left_semi"), year
            )
            recent_prices = materialize(
                recent_prices.join(
                    backfill_stocks, "stk_code", "left_anti"
                ).unionByName(backfilled)
            )
        store.upsert(RECENT_PRICES, recent_prices)
        store.upsert(
            LIVE_HIGHS, _distance_from_high(recent_prices), retract=affected_stocks
        )

    return start(
        quotes.writeStream.foreachBatch(process_batch), store, LIVE_HIGHS.name, every
    )


def _collect_last_year_prices(deliveries: DataFrame, year: int) -> DataFrame:
    newest_first = F.sort_array(F.collect_list(F.struct(*_PRICE_COLUMNS)), asc=False)
    prices_in_window = F.expr(
        "filter(prices, price -> nvl(price.date >= horizon, true))"
    )
    return (
        latest_per_key(deliveries, STOCK_DAY, "load_id")
        .groupBy("stk_code")
        .agg(newest_first.alias("prices"))
        .withColumn("horizon", F.get(F.expr(_NON_NULL_PRICES_SQL), year - 1)["date"])
        .select("stk_code", "horizon", prices_in_window.alias("prices"))
    )


def _distance_from_high(recent_prices: DataFrame) -> DataFrame:
    valid_prices = recent_prices.selectExpr(
        "stk_code", f"{_NON_NULL_PRICES_SQL} AS priced"
    ).filter("size(priced) > 0")
    highs = valid_prices.selectExpr(
        "stk_code",
        "priced[0].date AS last_date",
        "priced[0].adj_close AS adj_close",
        "array_max(priced.adj_close) AS high_1y",
    )
    return highs.withColumn("distance_1y", relative_change("adj_close", "high_1y"))
