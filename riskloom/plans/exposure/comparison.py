"""Compare style exposures against the market, across peer portfolios and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import month_start
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import max_group_size, with_rank
from riskloom.operators.segments import SegmentModel
from riskloom.operators.weighting import weighted_means_nulls_as_zero, weighted_sums
from riskloom.plans.exposure.kernel import unpivot_factors, scored_positions
from riskloom.plans.market.quality import SKETCH_ACCURACY
from riskloom.scratch import materialize
from riskloom.sources.tables import STOCK_DAY, STYLES, UNIT_DAY

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Round exposures to this many decimals before ranking, so floating-point error does not break ties.
_RANK_DECIMALS = 10


def compute_active_exposures(
    exposures: DataFrame, scores: DataFrame, float_values: DataFrame
) -> DataFrame:
    """Return each exposure, that date's float-weighted market exposure, and their difference."""
    float_caps = float_values.select(*STOCK_DAY, "float_mv").filter("float_mv > 0")
    stocks = scores.filter(F.isnotnull("size")).join(float_caps, list(STOCK_DAY))
    market = stocks.groupBy("date").agg(
        *weighted_means_nulls_as_zero(STYLES, "float_mv")
    )
    # Broadcast the market exposures, which have only one row per date and style.
    market = F.broadcast(unpivot_factors(market, ["date"], "market_exposure"))
    active = (F.col("exposure") - F.col("market_exposure")).alias("active_exposure")
    joined = unpivot_factors(exposures).join(market, ["date", "factor"], "left")
    return joined.select(*UNIT_DAY, "factor", "exposure", "market_exposure", active)


def book_exposures(
    positions: DataFrame, scores: DataFrame, permissions: DataFrame
) -> DataFrame:
    """Compute market-value-weighted style exposures across each user's units, per date.

    Positions are pre-aggregated per unit, so the join fans out to one row per user, unit and date.
    """
    by_unit_day = scored_positions(positions, scores).groupBy(*UNIT_DAY)
    sums = by_unit_day.agg(F.sum("mv").alias("unit_mv"), *weighted_sums(STYLES, "mv"))
    return (
        lookup_join(sums, permissions, ["unit_id"])
        .groupBy("user_code", "date")
        .agg(
            F.count("*").alias("n_units"),
            F.sum("unit_mv").alias("book_mv"),
            *(F.expr(f"sum({style}) / sum(unit_mv) AS {style}") for style in STYLES),
        )
    )


def peer_ranks(exposures: DataFrame) -> DataFrame:
    """Return each exposure's descending ``avg_rank`` among the ``n_units`` with a value that day."""
    valid = materialize(exposures.filter(F.isnotnull("size")))
    descending_key = -F.round("exposure", _RANK_DECIMALS)
    n_units = max_group_size(valid, ["date"])
    ranked = with_rank(
        unpivot_factors(valid), ["date", "factor"], descending_key, "avg_rank", n_units
    )
    # Broadcast the counts, which have only one row per date.
    counts = F.broadcast(valid.groupBy("date").agg(F.count("*").alias("n_units")))
    return ranked.join(counts, "date")


def peer_quantiles(exposures: DataFrame) -> DataFrame:
    """Compute approximate 5%, 50% and 95% quantiles per month and style over all units and dates."""
    quantiles = F.percentile_approx(
        "exposure", list(_QUANTILES.values()), SKETCH_ACCURACY
    )
    by_month = unpivot_factors(exposures).groupBy(
        month_start("date").alias("month_start"), "factor"
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return by_month.agg(F.count("*").alias("n_values"), *quantile_cols)


def cluster_peer_groups(exposures: DataFrame, k: int) -> DataFrame:
    """Average each unit's exposures across dates and assign a ``cluster`` based on those means."""
    by_unit = exposures.filter(F.isnotnull("size")).groupBy("unit_id")
    means = materialize(by_unit.agg(*(F.avg(style).alias(style) for style in STYLES)))
    return (
        SegmentModel.fit(means, STYLES, k)
        .assign(means)
        .select("unit_id", "cluster", *STYLES)
    )


def monthly_drift(exposures: DataFrame) -> DataFrame:
    """Compute the exposure mean, range and month-over-month ``drift`` per unit, month and style."""
    month = month_start("date").alias("month_start")
    by_month = unpivot_factors(exposures).groupBy("unit_id", month, "factor")
    summary = by_month.agg(
        F.count("*").alias("n_dates"),
        F.avg("exposure").alias("mean_exposure"),
        (F.max("exposure") - F.min("exposure")).alias("exposure_range"),
    )
    window = Window.partitionBy("unit_id", "factor").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    change = F.col("mean_exposure") - F.lag("mean_exposure").over(window)
    return summary.withColumn("drift", F.when(is_consecutive, change))
