"""Store quotes, valuations and style scores as bucketed panels and join them on stock and date."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.period import Period
from riskloom.plans.market.panels import MarketData
from riskloom.sources.feeds import RawDeliverySource, repartition_and_deduplicate
from riskloom.sources.panel_store import PanelStore
from riskloom.sources.tables import (
    DERIVATIVE_A,
    QUOTES,
    STOCK_DAY,
    STYLE_FACTORS,
    Source,
)

# Size and valuation data for both markets, using the A-share column names.
DERIVATIVES = replace(DERIVATIVE_A, name="derivatives")

# Panels keyed by the flag column that indicates whether they have a row for a date and stock.
PANELS = {
    "has_quote": QUOTES,
    "has_derivative": DERIVATIVES,
    "has_style": STYLE_FACTORS,
}


def store_panels(
    source: Source, panel_store: PanelStore, period: Period | None = None
) -> None:
    """Write the three panels, in full or for ``period``, without forward filling or winsorizing."""
    quotes, scores = (
        repartition_and_deduplicate(
            RawDeliverySource(source).read(table, period), table, STOCK_DAY
        )
        for table in (QUOTES, STYLE_FACTORS)
    )
    panel_dfs = (quotes, MarketData(source, period).derivatives, scores)
    writes = zip(PANELS.values(), panel_dfs, strict=True)
    run_concurrently(
        panel_store.spark,
        (partial(panel_store.write, table, df, period) for table, df in writes),
    )


def join_panels(panel_store: PanelStore, period: Period | None = None) -> DataFrame:
    """Return one row per date and stock in any stored panel, with presence flags and all measures.

    A full outer join loses its output partitioning, so a second join would need a shuffle. A union
    preserves the bucketing, so a single aggregation combines all three panels with one scan of each.
    """
    # The planner only recognises the union's inputs as co-partitioned if their keys are aliased.
    aliases = {name: f"_{name}" for name in STOCK_DAY}
    flagged = (
        panel_store.read(table, period)
        .withColumnsRenamed(aliases)
        .withColumn(flag, F.lit(True))
        for flag, table in PANELS.items()
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), flagged)
    measures = [name for name, sql_type in unioned.dtypes if sql_type == "double"]
    return unioned.groupBy(
        *(F.col(alias).alias(name) for name, alias in aliases.items())
    ).agg(
        *((F.count(flag) > 0).alias(flag) for flag in PANELS),
        *(F.max(name).alias(name) for name in measures),
    )
