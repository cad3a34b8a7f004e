"""Audit stored exposure tables to distinguish true zeros from zero-filled undefined exposures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import finite
from riskloom.operators.day_sets import DateBitmaps
from riskloom.operators.joins import lookup_join
from riskloom.period import Period
from riskloom.plans.common import (
    UnitJob,
    deduplicate_daily_positions,
    filter_long_positions,
    read_daily_positions,
)
from riskloom.plans.exposure.jobs import STYLE, FactorPanel, MarketFactors
from riskloom.plans.exposure.kernel import unpivot_factors, style_exposures
from riskloom.scratch import materialize
from riskloom.sources.feeds import RawDeliverySource, repartition_and_deduplicate
from riskloom.sources.store import Store
from riskloom.sources.tables import STOCK_DAY, STYLE_FACTORS, UNIT_DAY, Source

_ZERO_TOLERANCE = 1e-12


def store_and_audit(
    source: Source, store: Store, period: Period, factors: MarketFactors | None = None
) -> DataFrame:
    """Upsert the four exposure tables and return ``classify_zero_exposures`` per ``table_name``.

    The positions and each panel are materialized once and reused for the upsert and the audit.
    """
    factors = factors or MarketFactors()
    long_positions = materialize(
        filter_long_positions(read_daily_positions(source, period)[0])
    )
    daily_positions, n_positions = deduplicate_daily_positions(long_positions)

    def upsert_and_audit(
        job: UnitJob, exposures: DataFrame, panel: DataFrame
    ) -> DataFrame:
        store.upsert(job.table, exposures)
        zeros = classify_zero_exposures(
            store.read(job.table, period), long_positions, panel
        )
        return zeros.select(F.lit(job.table.name).alias("table_name"), "*")

    def run_market_job(
        job: UnitJob, build_panel: Callable[[Source, Period], FactorPanel]
    ) -> DataFrame:
        factor_names = [name for name in job.table.columns if name not in UNIT_DAY]
        panel = build_panel(source, period)
        panel = replace(
            panel, rows=materialize(panel.rows.select(*STOCK_DAY, *factor_names))
        )
        return upsert_and_audit(
            job,
            factors.exposures(daily_positions, panel, factor_names, n_positions),
            panel.rows,
        )

    def run_style_job() -> DataFrame:
        scores = repartition_and_deduplicate(
            RawDeliverySource(source).read(STYLE_FACTORS, period),
            STYLE_FACTORS,
            STOCK_DAY,
        )
        scores = materialize(scores.filter(F.isnotnull("size")))
        return upsert_and_audit(
            STYLE,
            style_exposures(daily_positions, scores, n_positions=n_positions),
            scores,
        )

    jobs = zip(
        factors.jobs(), (factors.basic, factors.technical, factors.value), strict=True
    )
    audit_tasks = [*(partial(run_market_job, *pair) for pair in jobs), run_style_job]
    return reduce(DataFrame.union, run_concurrently(store.spark, audit_tasks))


def classify_zero_exposures(
    stored: DataFrame, positions: DataFrame, panel: DataFrame
) -> DataFrame:
    """Return one row per stored zero exposure, with its long position count and a ``status``.

    ``n_covered`` counts positions with a non-null weight and a value in ``panel``. The status is
    ``no_value`` if there are none, ``no_weight`` if their weights net to zero, otherwise ``real``.
    """
    factors = [name for name in stored.columns if name not in UNIT_DAY]
    zeros = unpivot_factors(stored).filter(F.abs("exposure") < _ZERO_TOLERANCE)
    zero_factors = zeros.groupBy(*UNIT_DAY).agg(
        F.collect_list("factor").alias("factors")
    )
    # Zeros are rare, so filter to the affected positions and stocks before any shuffle.
    affected_positions = DateBitmaps(zeros, "unit_id").pick(
        filter_long_positions(positions)
    )
    position_factors = lookup_join(affected_positions, zero_factors, UNIT_DAY)
    valid_factors = F.array(
        *(F.when(finite(name).isNotNull(), name) for name in factors)
    ).alias("known")
    stocks = (
        DateBitmaps(affected_positions, "stk_code")
        .pick(panel)
        .select(*STOCK_DAY, valid_factors)
        .hint("merge")
    )
    joined = lookup_join(position_factors, stocks, STOCK_DAY, "left").withColumn(
        "factor", F.explode("factors")
    )
    covered_weight = F.when(F.array_contains("known", F.col("factor")), F.col("weight"))
    return joined.groupBy(*UNIT_DAY, "factor").agg(
        F.count("*").alias("n_positions"),
        F.count(covered_weight).alias("n_covered"),
        _zero_exposure_status(covered_weight).alias("status"),
    )


def _zero_exposure_status(covered_weight: Column) -> Column:
    nets_to_zero = F.abs(F.sum(covered_weight)) <= _ZERO_TOLERANCE * F.sum(
        F.abs(covered_weight)
    )
    no_value = F.when(F.count(covered_weight) == 0, "no_value")
    return no_value.when(nets_to_zero, "no_weight").otherwise("real")
