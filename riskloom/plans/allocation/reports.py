"""Reports on level-1 industry weights: against the market, over time and across portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import month_start
from riskloom.functions.numeric import total
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import align_panels
from riskloom.plans.allocation.industries import (
    WEIGHT_DECIMALS,
    IndustryLookup,
    compute_concentration,
    level_one_weights,
)
from riskloom.plans.common import filter_long_positions
from riskloom.scratch import materialize
from riskloom.sources.tables import STOCK_DAY, UNIT_DAY

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def active_weights(
    positions: DataFrame, market_values: DataFrame, industries: IndustryLookup
) -> DataFrame:
    """Compute each industry's share of a unit's long weight, of market cap, and the difference."""
    portfolio_df = industries.classify(
        filter_long_positions(positions).filter("weight > 0")
    )
    market_df = industries.classify(market_values.filter("total_mv > 0"))
    joined_df = lookup_join(
        _industry_shares(portfolio_df, UNIT_DAY, "weight", "in_unit"),
        _industry_shares(market_df, ("date",), "total_mv", "in_market"),
        ["date"],
        "left",
    )
    merged_map = F.map_zip_with(
        "in_unit",
        F.coalesce("in_market", F.create_map()),
        lambda _, unit, market: F.struct(
            unit.alias("unit_share"), market.alias("market_share")
        ),
    )
    shares = joined_df.select(*UNIT_DAY, F.explode(merged_map).alias("ind1", "shares"))
    shares = shares.select(*UNIT_DAY, "ind1", "shares.*").fillna(0.0)
    return shares.withColumn(
        "active_share", F.col("unit_share") - F.col("market_share")
    )


def _industry_shares(
    classified_df: DataFrame,
    group_keys: tuple[str, ...],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Build a map per group from each industry to its share of the ``weight_col`` total."""
    non_null_df = classified_df.filter(F.isnotnull("ind1"))
    industry_totals = non_null_df.groupBy(*group_keys, "ind1").agg(
        F.sum(weight_col).alias("sum")
    )
    group_totals = industry_totals.groupBy(*group_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("ind1", "sum"))).alias("sums"),
        F.sum("sum").alias("total"),
    )
    shares = F.transform_values("sums", lambda _, amount: amount / F.col("total"))
    return group_totals.select(*group_keys, shares.alias(output_col))


def allocation_effects(
    positions: DataFrame,
    market_values: DataFrame,
    returns: DataFrame,
    industries: IndustryLookup,
) -> DataFrame:
    """Attribute each unit's next-day excess return over the market by industry (Brinson-Fachler).

    ``allocation`` is the industry weighting effect and ``selection`` is the stock selection effect.
    Only stocks with a next-day return are included; those without an industry are ``unclassified``.
    """
    portfolio_df = lookup_join(
        filter_long_positions(positions).filter("weight > 0"), returns, STOCK_DAY
    )
    market_df = align_panels(market_values.filter("total_mv > 0"), returns)
    joined_df = lookup_join(
        _industry_returns(
            industries.classify(portfolio_df), UNIT_DAY, "weight", "in_unit"
        ).drop("overall"),
        _industry_returns(
            industries.classify(market_df), ("date",), "total_mv", "in_market"
        ),
        ["date"],
    )
    merged_map = F.map_zip_with(
        "in_unit",
        "in_market",
        lambda _, unit, market: F.struct(unit.alias("u"), market.alias("m")),
    )
    comparison_df = joined_df.select(
        *UNIT_DAY, "overall", F.explode(merged_map).alias("ind1", "side")
    ).selectExpr(
        *UNIT_DAY,
        "ind1",
        "nvl(side.u.share, 0D) AS unit_share",
        "nvl(side.m.share, 0D) AS market_share",
        "coalesce(side.u.earned, side.m.earned) AS unit_return",
        "coalesce(side.m.earned, overall) AS market_return",
        "overall",
    )
    return comparison_df.selectExpr(
        "* EXCEPT (overall)",
        "(unit_share - market_share) * (market_return - overall) AS allocation",
        "unit_share * (unit_return - market_return) AS selection",
    )


def _industry_returns(
    classified_df: DataFrame,
    group_keys: tuple[str, ...],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute each group's ``overall`` return and a map from industry to its share and return."""
    industry_totals = (
        classified_df.fillna("unclassified", "ind1")
        .groupBy(*group_keys, "ind1")
        .agg(
            F.sum(weight_col).alias("sum"),
            F.sum(F.col(weight_col) * F.col("next_return")).alias("gain"),
        )
    )
    group_totals = industry_totals.groupBy(*group_keys).agg(
        F.map_from_entries(
            F.collect_list(F.struct("ind1", F.struct("sum", "gain")))
        ).alias("sums"),
        F.sum("sum").alias("total"),
        (F.sum("gain") / F.sum("sum")).alias("overall"),
    )
    metrics_lambda = (
        "(_, x) -> struct(x.sum / total AS share, x.gain / x.sum AS earned)"
    )
    return group_totals.selectExpr(
        *group_keys,
        "overall",
        f"transform_values(sums, {metrics_lambda}) AS {output_col}",
    )


def compute_industry_rotation(
    positions: DataFrame, industries: IndustryLookup
) -> DataFrame:
    """Compute month-over-month industry weight changes, using each unit's last date per month."""
    unit_month_keys = ["unit_id", "month"]
    unit_days = positions.select(*UNIT_DAY).distinct()
    month_ends = unit_days.groupBy("unit_id", month_start("date").alias("month"))
    month_ends = materialize(month_ends.agg(F.max("date").alias("date")))
    month_end_positions = lookup_join(
        positions, month_ends.drop("month"), UNIT_DAY, "left_semi"
    )
    # Emit each month-end weight twice: as "now" for its month and as "before" for the next month.
    stacked_weights = level_one_weights(
        industries.classify(month_end_positions)
    ).selectExpr(
        "unit_id",
        "ind1",
        """stack(2, trunc(date, 'month'), 0D, weight_ind,
                    add_months(trunc(date, 'month'), 1), weight_ind, 0D) AS (month, before, now)""",
    )
    weights = stacked_weights.groupBy(*unit_month_keys, "ind1").agg(
        total("before").alias("weight_before"), total("now").alias("weight_now")
    )
    next_months = month_ends.select("unit_id", F.add_months("month", 1).alias("month"))
    comparable_months = month_ends.join(next_months, unit_month_keys, "left_semi")
    weight_change = (F.col("weight_now") - F.col("weight_before")).alias(
        "weight_change"
    )
    return weights.join(comparable_months, unit_month_keys).select(
        "unit_id", "date", "ind1", "weight_before", "weight_now", weight_change
    )


def find_concentration_streaks(
    positions: DataFrame, industries: IndustryLookup, limit: float
) -> DataFrame:
    """Find each unit's streaks of consecutive holdings dates on which ``cr3`` exceeds ``limit``."""
    ratios = compute_concentration(
        level_one_weights(industries.classify(positions)), UNIT_DAY
    )
    unit_days = positions.select(*UNIT_DAY).distinct()
    daily_ratios = unit_days.join(ratios, list(UNIT_DAY), "left").fillna(0.0, "cr3")
    in_breach = F.round("cr3", WEIGHT_DECIMALS) > limit
    # Gaps and islands: dates in the same streak share a running count of compliant dates.
    streak_id = F.count_if(~in_breach).over(
        Window.partitionBy("unit_id").orderBy("date")
    )
    streaks = (
        daily_ratios.withColumn("run", streak_id)
        .filter(in_breach)
        .groupBy("unit_id", "run")
    )
    return streaks.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("n_dates"),
        F.max("cr3").alias("peak_cr3"),
    ).drop("run")


def estimate_industry_breadth(
    positions: DataFrame, industries: IndustryLookup
) -> DataFrame:
    """Count long positions and estimate distinct units and stocks per industry and period.

    Monthly HyperLogLog sketches are merged into the ``all`` period, so positions are read once.
    """
    long_positions = industries.classify(filter_long_positions(positions)).filter(
        F.isnotnull("ind1")
    )
    distinct_count_cols = {"n_units": "unit_id", "n_stocks": "stk_code"}
    monthly_sketches = long_positions.groupBy(
        "ind1", month_start("date").alias("month")
    ).agg(
        F.count("*").alias("n_positions"),
        *(
            F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K).alias(name)
            for name, column in distinct_count_cols.items()
        ),
    )
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("ind1", "period")
        .agg(
            F.sum("n_positions").alias("n_positions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_count_cols
            ),
        )
    )
