"""Data quality checks for the consistency and coverage of the industry classification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import ratio, total
from riskloom.plans.allocation.industries import unpivot_industry_levels
from riskloom.sources.tables import UNIT_DAY


def find_membership_gaps_and_overlaps(memberships: DataFrame) -> DataFrame:
    """Return memberships that are empty or not contiguous with the stock's earlier memberships.

    ``fault`` is ``overlap`` or ``gap`` relative to ``covered_until``, which is null if an earlier
    membership is open-ended. One with ``valid_to <= valid_from`` is ``empty`` and adds no coverage.
    """
    valid_from = F.col("valid_from")
    valid_to = F.coalesce("valid_to", F.lit(date.max))
    stock_window = Window.partitionBy("stk_code").orderBy(valid_from)
    preceding_window = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_until = F.col("covered_until")
    fault_type = (
        F.when(valid_to <= valid_from, "empty")
        .when(valid_from < covered_until, "overlap")
        .when(valid_from > covered_until, "gap")
    )
    return (
        memberships.withColumn(
            "covered_until",
            F.max(F.when(valid_from < valid_to, valid_to)).over(preceding_window),
        )
        .withColumn("fault", fault_type)
        .filter(F.isnotnull("fault"))
        .withColumn("covered_until", F.nullif(covered_until, F.lit(date.max)))
    )


def unclassified_weight(classified_df: DataFrame) -> DataFrame:
    """Compute unclassified position count, weight and gross weight share per date, unit and level."""
    is_unclassified = F.isnull("ind_code")
    abs_weight = F.abs("weight")
    grouped = unpivot_industry_levels(classified_df).groupBy(*UNIT_DAY, "ind_level")
    return grouped.agg(
        F.count_if(is_unclassified).alias("n_unclassified"),
        total(F.when(is_unclassified, F.col("weight"))).alias("weight_unclassified"),
        ratio(total(F.when(is_unclassified, abs_weight)), F.sum(abs_weight)).alias(
            "gross_share"
        ),
    )
