"""Industry classification, industry weights and concentration ratios."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import total
from riskloom.operators.intervals import compact_spans, join_spans, monthly_spans
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import DateAxis
from riskloom.operators.ranking import average_rank
from riskloom.sources.tables import INDUSTRY_MEMBERS, UNIT_DAY, Source

# Industry code column for each classification level.
LEVELS = {1: "ind1", 2: "ind2"}

# Number of top industries included in each concentration ratio.
CONCENTRATION_RATIOS = {"cr1": 1, "cr3": 3, "cr5": 5}

# Decimal places used to compare summed weights, so floating-point summation order cannot break ties.
WEIGHT_DECIMALS = 12


@dataclass(frozen=True)
class IndustryLookup:
    """Point-in-time lookup of each stock's industries, covering the months of a date axis."""

    spans: DataFrame

    @classmethod
    def read(cls, source: Source, dates: DateAxis) -> IndustryLookup:
        return cls.of(source.read(INDUSTRY_MEMBERS), dates)

    @classmethod
    def of(cls, memberships: DataFrame, dates: DateAxis) -> IndustryLookup:
        return cls(monthly_spans(memberships, list(LEVELS.values()), dates.months()))

    @classmethod
    def compact(cls, source: Source, dates: DateAxis) -> IndustryLookup:
        """Like ``read``, but computed eagerly so ``classify`` can avoid a shuffle if possible."""
        memberships = source.read(INDUSTRY_MEMBERS)
        return cls(compact_spans(memberships, list(LEVELS.values()), dates.months()))

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the stock's ``ind1`` and ``ind2`` as of each row's date, or nulls if unclassified."""
        return join_spans(df, self.spans)


def with_industry_name(
    df: DataFrame, names_df: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Add the industry name for ``code_col``, falling back to the code if there is no name."""
    joined_df = lookup_join(
        df,
        names_df.select("ind_code", "ind_name").toDF(code_col, name_col),
        [code_col],
        "left",
    )
    return joined_df.withColumn(name_col, F.coalesce(name_col, code_col))


def unpivot_industry_levels(classified_df: DataFrame) -> DataFrame:
    """Unpivot to one row per position and ``ind_level``, with that level's ``ind_code``."""
    stack_args = ", ".join(f"{level}, {code_col}" for level, code_col in LEVELS.items())
    return classified_df.selectExpr(
        "*", f"stack({len(LEVELS)}, {stack_args}) AS (ind_level, ind_code)"
    )


def industry_weights(classified_df: DataFrame) -> DataFrame:
    """Sum ``weight_ind`` per date, unit, level and industry, net of shorts and not normalized.

    Positions that are unclassified at a level are aggregated under a null ``ind_code``.
    """
    grouped = unpivot_industry_levels(classified_df).groupBy(
        *UNIT_DAY, "ind_level", "ind_code"
    )
    return grouped.agg(total("weight").alias("weight_ind"))


def level_one_weights(classified_df: DataFrame) -> DataFrame:
    """Sum ``weight_ind`` per date, unit and ``ind1``, excluding positions with a null ``ind1``."""
    non_null_df = classified_df.filter(F.isnotnull("ind1"))
    return non_null_df.groupBy(*UNIT_DAY, "ind1").agg(
        total("weight").alias("weight_ind")
    )


def with_industry_rank(weights: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``avg_rank`` by descending weight. Window partitions stay small: one row per industry."""
    rounded_df = weights.withColumn("_rounded", F.round("weight_ind", WEIGHT_DECIMALS))
    return rounded_df.withColumn(
        "avg_rank", average_rank(group_keys, F.desc("_rounded"))
    ).drop("_rounded")


def compute_concentration(weights: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``n_industries`` and the total weight of the top 1, 3 and 5 industries per group.

    Tied industries get their average rank, so a tie for first place makes ``cr1`` 0.
    """
    return concentration_from_ranks(with_industry_rank(weights, group_keys), group_keys)


def concentration_from_ranks(
    ranked_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Like ``compute_concentration``, but for weights that already have an ``avg_rank`` column."""
    ratio_cols = (
        total(F.when(F.col("avg_rank") <= top_n, F.col("weight_ind"))).alias(name)
        for name, top_n in CONCENTRATION_RATIOS.items()
    )
    return ranked_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_industries"), *ratio_cols
    )
