"""Portfolio metrics updated incrementally from the position stream.

Each micro-batch recomputes the affected units and dates, using the same code as the batch jobs.
Only the partitions for those dates are read and rewritten.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.concurrency import run_concurrently
from riskloom.operators.day_sets import DateBitmaps
from riskloom.operators.panel import DateAxis, count_stocks
from riskloom.plans.allocation.industries import (
    CONCENTRATION_RATIOS,
    IndustryLookup,
    compute_concentration,
    level_one_weights,
)
from riskloom.plans.common import deduplicate_daily_positions
from riskloom.plans.exposure.kernel import style_exposures
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.feeds import deduplicate_deliveries, repartition_and_deduplicate
from riskloom.sources.store import Store
from riskloom.sources.tables import (
    HOLDINGS,
    STOCK_DAY,
    STYLE_FACTORS,
    STYLES,
    UNIT_DAY,
    double_columns,
    unit_day_table,
)
from riskloom.streaming.journal import journal_table
from riskloom.streaming.runtime import start

_RATIO_COLUMNS = {"n_industries": "bigint", **double_columns(CONCENTRATION_RATIOS)}
LIVE_CONCENTRATION = replace(
    unit_day_table("live_industry_concentration", _RATIO_COLUMNS), grain="day"
)
LIVE_STYLE_EXPOSURE = replace(
    unit_day_table("live_style_exposure", double_columns(STYLES)), grain="day"
)


def keep_industry_concentration(
    holdings: DataFrame, memberships: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain level-1 industry metrics in ``LIVE_CONCENTRATION``; ``memberships`` is static."""
    query_name = LIVE_CONCENTRATION.name
    journal = journal_table(HOLDINGS, LIVE_CONCENTRATION)

    @scratch_scope()
    def process_batch(batch: DataFrame, _: int) -> None:
        store.append(journal, batch)
        affected_keys = materialize(batch.select(*UNIT_DAY).distinct())
        dates = DateAxis.of(affected_keys)
        deliveries = DateBitmaps(affected_keys, "unit_id").pick(
            store.read_around(journal, affected_keys)
        )
        positions = deduplicate_deliveries(deliveries, HOLDINGS)
        weights = level_one_weights(
            IndustryLookup.of(memberships, dates).classify(positions)
        )
        store.upsert(LIVE_CONCENTRATION, compute_concentration(weights, UNIT_DAY))

    return start(
        holdings.writeStream.foreachBatch(process_batch), store, query_name, every
    )


def keep_style_exposure(
    holdings: DataFrame, scores: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_STYLE_EXPOSURE`` from two streams, regardless of which arrives first.

    One query reads both streams, so the table has a single writer. A row is deleted if corrections
    leave its unit with no scored long position on that date.
    """
    query_name = LIVE_STYLE_EXPOSURE.name
    holdings_journal = journal_table(HOLDINGS, LIVE_STYLE_EXPOSURE)
    scores_journal = journal_table(STYLE_FACTORS, LIVE_STYLE_EXPOSURE)

    @scratch_scope()
    def process_batch(batch: DataFrame, _: int) -> None:
        new_holdings = batch.filter(F.isnotnull("unit_id")).select(
            *holdings_journal.columns
        )
        new_scores = batch.filter(F.isnull("unit_id"))
        dates, *_ = run_concurrently(
            batch.sparkSession,
            [
                lambda: materialize(batch.select("date").distinct()),
                lambda: store.append(holdings_journal, new_holdings),
                lambda: store.append(scores_journal, new_scores),
            ],
        )
        all_holdings = store.read_around(holdings_journal, dates)
        affected_holdings = new_holdings.union(
            DateBitmaps(new_scores, "stk_code").pick(all_holdings)
        )
        affected_keys = materialize(affected_holdings.select(*UNIT_DAY).distinct())
        deliveries = DateBitmaps(affected_keys, "unit_id").pick(all_holdings)
        positions, n_positions = deduplicate_daily_positions(
            HOLDINGS.numbered.conform(deliveries)
        )
        all_scores = STYLE_FACTORS.numbered.conform(
            store.read_around(scores_journal, dates)
        )
        latest_scores = repartition_and_deduplicate(
            all_scores, STYLE_FACTORS, STOCK_DAY
        )
        exposures = style_exposures(
            positions, latest_scores, count_stocks(all_scores), n_positions
        )
        store.upsert(LIVE_STYLE_EXPOSURE, exposures, retract=affected_keys)

    combined_stream = holdings.unionByName(scores, allowMissingColumns=True)
    return start(
        combined_stream.writeStream.foreachBatch(process_batch),
        store,
        query_name,
        every,
    )
