"""Aggregate winsorized stock factors and standardized style scores into portfolio exposures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.functions.arrays import clip_outliers, from_arrow
from riskloom.functions.holdings import Books
from riskloom.functions.literals import quoted
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import DateAxis
from riskloom.operators.ranking import max_group_size
from riskloom.operators.weighting import (
    CANCELLATION_TOLERANCE,
    weighted_means_skip_nulls,
    weighted_means_nulls_as_zero,
)
from riskloom.operators.winsorize import DEFAULT_WIDTHS, ClipWidths, winsorize
from riskloom.plans.common import date_fits_task, filter_long_positions
from riskloom.session import get_max_group_rows
from riskloom.sources.tables import STOCK_DAY, STYLES, UNIT_DAY

# Maximum number of panel cells per date that a task holds in memory, at about 8 bytes each.
_MAX_CELLS_PER_DATE = 16_000_000


def clipped_exposures(
    positions: DataFrame,
    panel: DataFrame,
    factors: Sequence[str],
    widths: ClipWidths = DEFAULT_WIDTHS,
    n_stocks: int | None = None,
    dates: DateAxis | None = None,
    n_positions: int | None = None,
) -> DataFrame:
    """Compute the exposure to each winsorized factor per date and unit, or null if undefined.

    Winsorization covers the whole market, regardless of holdings, so units are independent. A stock
    with a missing factor is excluded from that exposure, and the other weights are renormalized.
    Only dates with positions are winsorized. Passing these ``dates``, or per-date upper bounds on
    the panel's ``n_stocks`` and on ``n_positions``, saves one scan each.
    """
    dates = DateAxis.of(positions) if dates is None else dates
    pruned_panel = panel.filter(dates.contains("date")).select(*STOCK_DAY, *factors)
    if _dates_fit_tasks(positions, pruned_panel, n_positions, n_stocks):
        limits = astuple(widths)
        return _weighted_means_by_date(
            positions, pruned_panel, lambda x: clip_outliers(from_arrow(x), *limits)
        )
    clipped = winsorize(pruned_panel, factors, widths, n_stocks)
    weights = filter_long_positions(positions).select("unit_id", *STOCK_DAY, "weight")
    return (
        lookup_join(weights, clipped, STOCK_DAY)
        .groupBy(*UNIT_DAY)
        .agg(*weighted_means_skip_nulls(factors))
    )


def fill_missing_exposures(exposures: DataFrame) -> DataFrame:
    """Drop rows where all exposures are null, and fill the remaining null exposures with 0."""
    factors = [quoted(name) for name in exposures.columns if name not in UNIT_DAY]
    fill_exprs = (f"coalesce({name}, 0D) AS {name}" for name in factors)
    return exposures.dropna(how="all", subset=factors).selectExpr(
        *UNIT_DAY, *fill_exprs
    )


def scored_positions(positions: DataFrame, scores: DataFrame) -> DataFrame:
    """Join long positions to style scores. The risk model covers stocks with a non-null ``size``."""
    return lookup_join(
        filter_long_positions(positions), scores.filter(F.isnotnull("size")), STOCK_DAY
    )


def style_exposures(
    positions: DataFrame,
    scores: DataFrame,
    n_stocks: int | None = None,
    n_positions: int | None = None,
) -> DataFrame:
    """Compute the ten unclipped style exposures per date and unit; all null if weights sum to 0.

    Scores are standardized, so missing ones are imputed with the market average, 0. See
    ``clipped_exposures`` for ``n_stocks`` and ``n_positions``.
    """
    scores = scores.select(*STOCK_DAY, *STYLES)
    if _dates_fit_tasks(positions, scores, n_positions, n_stocks):
        covered = scores.filter(F.isnotnull("size"))
        return _weighted_means_by_date(
            positions, covered, lambda x: np.nan_to_num(from_arrow(x))
        )
    return (
        scored_positions(positions, scores)
        .groupBy(*UNIT_DAY)
        .agg(*weighted_means_nulls_as_zero(STYLES))
    )


def unpivot_factors(
    exposures: DataFrame, keys: Sequence[str] = UNIT_DAY, value_col: str = "exposure"
) -> DataFrame:
    """Unpivot factor columns into one row per ``factor``, dropping null values."""
    return exposures.unpivot(list(keys), None, "factor", value_col).filter(
        F.isnotnull(value_col)
    )


def _dates_fit_tasks(
    positions: DataFrame,
    panel: DataFrame,
    n_positions: int | None,
    n_stocks: int | None,
) -> bool:
    spark = panel.sparkSession
    n_positions = (
        max_group_size(positions, ["date"]) if n_positions is None else n_positions
    )
    n_stocks = max_group_size(panel, ["date"]) if n_stocks is None else n_stocks
    max_stocks = get_max_group_rows(spark, _MAX_CELLS_PER_DATE // len(panel.columns))
    return date_fits_task(spark, n_positions) and n_stocks <= max_stocks


def _weighted_means_by_date(
    positions: DataFrame,
    panel: DataFrame,
    preprocess: Callable[[pa.ChunkedArray], np.ndarray],
) -> DataFrame:
    """Apply ``preprocess`` to each date's factors, then compute each unit's weighted means.

    Callers must check that each date fits in one task. Both sides are shuffled once, by date. A join
    on stock would spread a unit's positions across partitions and reshuffle all the factor sums.
    """
    factors = [name for name in panel.columns if name not in STOCK_DAY]
    factor_exprs = (
        f"double({quoted(name)}) AS _factor{i}" for i, name in enumerate(factors)
    )
    stocks = panel.selectExpr("date AS _date", "stk_code AS _code", *factor_exprs)
    long_positions = filter_long_positions(positions).selectExpr(
        *UNIT_DAY, "stk_code", "double(weight) AS weight"
    )
    fields = [
        *long_positions.schema[:2],
        *(StructField(name, DoubleType()) for name in factors),
    ]

    def compute_daily_means(
        daily_positions: pa.Table, daily_stocks: pa.Table
    ) -> pa.Table:
        books = Books(daily_positions, daily_stocks["_code"], CANCELLATION_TOLERANCE)
        means = [
            books.means(preprocess(daily_stocks[f"_factor{i}"]))
            for i in range(len(factors))
        ]
        keys = daily_positions["date"][: len(books.units)], books.units
        return pa.table([*keys, *means], [*UNIT_DAY, *factors])

    by_date = long_positions.groupBy("date").cogroup(stocks.groupBy("_date"))
    return by_date.applyInArrow(compute_daily_means, StructType(fields).toNullable())
