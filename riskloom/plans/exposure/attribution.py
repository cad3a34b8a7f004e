"""Portfolio style exposure attribution, return attribution and factor coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import total
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import align_panels
from riskloom.operators.weighting import (
    net_weight_agg,
    net_weight,
    weighted_means_nulls_as_zero,
    weighted_sums,
)
from riskloom.plans.allocation.industries import WEIGHT_DECIMALS, IndustryLookup
from riskloom.plans.common import filter_long_positions
from riskloom.plans.exposure.kernel import scored_positions
from riskloom.sources.tables import STOCK_DAY, STYLES, UNIT_DAY


def coverage(positions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the count and weight share of scored long positions per date, unit and style."""
    joined = lookup_join(filter_long_positions(positions), scores, STOCK_DAY, "left")
    coverage_aggs = (
        F.struct(
            F.count(style).alias("n_covered"),
            total(F.when(F.isnotnull(style), F.col("weight"))).alias("weight"),
        ).alias(style)
        for style in STYLES
    )
    sums = joined.groupBy(*UNIT_DAY).agg(
        F.count("*").alias("n_positions"),
        net_weight_agg().alias("whole"),
        *coverage_aggs,
    )
    unpivoted = sums.unpivot(
        [*UNIT_DAY, "n_positions", "whole"], list(STYLES), "factor", "covered"
    )
    share = (F.col("covered.weight") / F.col("whole")).alias("coverage")
    return unpivoted.select(
        *UNIT_DAY, "factor", "n_positions", "covered.n_covered", share
    )


def rescaled_weights(positions: DataFrame, panel: DataFrame, factor: str) -> DataFrame:
    """Normalize long positions so ``new_weight`` sums to 1, with 0 where the factor is missing."""
    joined = lookup_join(
        filter_long_positions(positions),
        panel.select(*STOCK_DAY, factor),
        STOCK_DAY,
        "left",
    )
    covered_weight = F.coalesce(
        F.when(F.isnotnull(factor), F.col("weight")), F.lit(0.0)
    )
    joined = joined.withColumns(
        {"covered": F.isnotnull(factor), "weight": covered_weight}
    )
    new_weight = (F.col("weight") / F.col("whole")).alias("new_weight")
    return _with_net_weight(joined, joined).select(
        *UNIT_DAY, "stk_code", "covered", new_weight
    )


def top_contributors(
    positions: DataFrame, scores: DataFrame, style: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` stocks per date and unit by absolute contribution to a style exposure."""
    weighted_score = F.coalesce(F.col("weight") * F.col(style), F.lit(0.0))
    scored = scored_positions(positions, scores).withColumn("weighted", weighted_score)
    magnitude = F.round(F.abs("weighted"), WEIGHT_DECIMALS)
    # Spark applies the top-N limit per unit and date within each task, before the shuffle.
    rank_window = Window.partitionBy(*UNIT_DAY).orderBy(magnitude.desc(), "stk_code")
    top = scored.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    contribution = (F.col("weighted") / F.col("whole")).alias("contribution")
    valid = _with_net_weight(top, scored).filter(F.isnotnull("whole"))
    return valid.select(*UNIT_DAY, "place", "stk_code", contribution)


def industry_contributions(
    positions: DataFrame, scores: DataFrame, industries: IndustryLookup
) -> DataFrame:
    """Return each level-1 industry's ``weight_share`` and contribution to unit style exposures."""
    classified = industries.classify(scored_positions(positions, scores)).fillna(
        "unclassified", "ind1"
    )
    sums = classified.groupBy(*UNIT_DAY, "ind1").agg(
        total("weight").alias("weight_share"),
        F.sum(F.least("weight", F.lit(0.0))).alias("negative"),
        *weighted_sums(STYLES),
    )
    unit_day_window = Window.partitionBy(*UNIT_DAY)
    totals = sums.withColumns(
        {
            "whole": F.sum("weight_share").over(unit_day_window),
            "negative": F.sum("negative").over(unit_day_window),
        }
    )
    contributions = (f"{name} / whole AS {name}" for name in ("weight_share", *STYLES))
    valid = totals.filter(net_weight("whole", "negative").isNotNull())
    return valid.selectExpr(*UNIT_DAY, "ind1", *contributions)


def return_by_style(
    positions: DataFrame,
    returns: DataFrame,
    scores: DataFrame,
    factor_returns: DataFrame,
) -> DataFrame:
    """Decompose the ``next_return`` of each unit's priced long positions into additive components.

    ``covered_weight`` is the weight share of those positions that has style scores. Within it,
    ``market`` is the intercept return, each style contributes exposure times factor return, and
    ``specific`` is the residual. ``unscored`` is the contribution of the rest, such as HK stocks.
    """
    covered = scores.filter(F.isnotnull("size")).withColumn(
        "covered_weight", F.lit(1.0)
    )
    unscored_return = F.when(F.isnull("covered_weight"), F.col("next_return"))
    stocks = align_panels(returns, covered, "left").withColumn(
        "unscored", unscored_return
    )
    by_unit_day = lookup_join(
        filter_long_positions(positions), stocks, STOCK_DAY
    ).groupBy(*UNIT_DAY)
    means = by_unit_day.agg(
        *weighted_means_nulls_as_zero(
            ["next_return", "covered_weight", "unscored", *STYLES]
        )
    )
    # Broadcast the factor returns, which have only one row per date.
    returns_lookup = F.broadcast(
        factor_returns.selectExpr("date", "struct(*) AS earned")
    )
    components = (
        means.filter(F.isnotnull("next_return"))
        .join(returns_lookup, "date", "left")
        .selectExpr(
            *UNIT_DAY,
            "next_return",
            "covered_weight",
            "nvl(covered_weight * earned.intercept, 0D) AS market",
            *(f"nvl({style} * earned.{style}, 0D) AS {style}" for style in STYLES),
            "unscored",
        )
    )
    explained = " + ".join(["market", *STYLES, "unscored"])
    return components.withColumn("specific", F.expr(f"next_return - ({explained})"))


def _with_net_weight(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``whole``, the net position weight per unit and date, or null if it is 0.

    Aggregates and joins back, since a window would send a large unit's daily rows to a single task.
    """
    return lookup_join(
        df, positions.groupBy(*UNIT_DAY).agg(net_weight_agg().alias("whole")), UNIT_DAY
    )
