"""Cross-sectional winsorization of factor values, per date.

Values are first clipped to the exact median +/- a multiple of the scaled median absolute deviation
(MAD), which is robust to extreme outliers. The result is then clipped to its mean +/- a multiple of
its sample standard deviation. A step is a no-op if its dispersion is 0 or undefined. Null and
non-finite values are excluded from the statistics and returned as null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import MAD_TO_SIGMA, clip_outliers, from_arrow, to_arrow
from riskloom.functions.literals import literal_dataframe, quoted
from riskloom.functions.numeric import finite
from riskloom.operators.ranking import exact_median, max_group_size
from riskloom.scratch import materialize
from riskloom.session import get_max_group_rows

_GROUP_KEYS = ["date", "factor"]


@dataclass(frozen=True)
class ClipWidths:
    """Clipping thresholds: scaled MADs from the median, then standard deviations from the mean."""

    around_median: float = 3.0
    around_mean: float = 3.0


DEFAULT_WIDTHS = ClipWidths()


def winsorize(
    panel: DataFrame,
    factors: Sequence[str],
    widths: ClipWidths = DEFAULT_WIDTHS,
    n_stocks: int | None = None,
) -> DataFrame:
    """Return the panel with both clipping steps applied to each factor column.

    ``n_stocks`` is an upper bound on the row count per date, computed if omitted. It determines
    whether each date is processed in a single task or distributed; the result is the same.
    """
    aliases = {name: f"_factor{i}" for i, name in enumerate(factors)}
    aliased_df = panel.selectExpr(
        *(
            (
                f"double({quoted(name)}) AS {aliases[name]}"
                if name in aliases
                else quoted(name)
            )
            for name in panel.columns
        )
    )
    clipped_df = _clip_columns(
        aliased_df, dict.fromkeys(aliases.values(), widths), n_stocks
    )
    return clipped_df.toDF(*panel.columns)


def winsorize_with_steps(
    panel: DataFrame,
    factors: Sequence[str],
    widths: ClipWidths = DEFAULT_WIDTHS,
    n_stocks: int | None = None,
) -> DataFrame:
    """Return each finite ``raw_value`` with ``mad_clipped`` and ``clipped``, in long format."""
    mad_only_widths = replace(widths, around_mean=math.inf)
    temp_cols = {}
    widths_by_col = {}
    step_structs = []
    for i, name in enumerate(map(quoted, factors)):
        mad_col, final_col = f"_once{i}", f"_twice{i}"
        temp_cols |= dict.fromkeys([mad_col, final_col], F.expr(f"double({name})"))
        widths_by_col |= {mad_col: mad_only_widths, final_col: widths}
        fields = f"double({name}) AS raw_value, {mad_col} AS mad_clipped, {final_col} AS clipped"
        step_structs.append(F.expr(f"struct({fields}) AS {name}"))
    keys = [quoted(name) for name in panel.columns if name not in factors]
    wide_df = _clip_columns(
        panel.withColumns(temp_cols), widths_by_col, n_stocks
    ).select(*keys, *step_structs)
    long_df = wide_df.unpivot(keys, None, "factor", "steps").select(
        *keys, "factor", "steps.*"
    )
    return long_df.filter(F.isnotnull("clipped"))


def _clip_columns(
    panel: DataFrame, widths_by_col: Mapping[str, ClipWidths], n_stocks: int | None
) -> DataFrame:
    max_rows = get_max_group_rows(panel.sparkSession)
    if n_stocks is None or n_stocks > max_rows:
        panel = materialize(
            panel.withColumns({name: finite(name) for name in widths_by_col})
        )
        n_stocks = max_group_size(panel, ["date"])
    return (
        _clip_with_numpy(panel, widths_by_col)
        if n_stocks <= max_rows
        else _clip_distributed(panel, widths_by_col)
    )


def _clip_with_numpy(
    panel: DataFrame, widths_by_col: Mapping[str, ClipWidths]
) -> DataFrame:
    """Clip each date with NumPy after a single shuffle. Each date must fit in one task."""
    widths = {name: astuple(col_widths) for name, col_widths in widths_by_col.items()}

    def clip_cross_section(table: pa.Table) -> pa.Table:
        columns = dict(zip(table.column_names, table.columns, strict=True))
        for name in widths:
            columns[name] = to_arrow(
                clip_outliers(from_arrow(table[name]), *widths[name])
            )
        return pa.table(columns)

    return panel.groupBy("date").applyInArrow(
        clip_cross_section, panel.schema.toNullable()
    )


def _clip_distributed(
    panel: DataFrame, widths_by_col: Mapping[str, ClipWidths]
) -> DataFrame:
    """Clip dates of any size using distributed aggregations and broadcast joins.

    The statistics have only one row per date and factor, so they are safe to broadcast.
    """
    long_df = panel.unpivot("date", list(widths_by_col), "factor", "value").filter(
        F.isnotnull("value")
    )
    widths_df = literal_dataframe(
        panel.sparkSession,
        {"factor": "string", "around_median": "double", "around_mean": "double"},
        ((name, *astuple(col_widths)) for name, col_widths in widths_by_col.items()),
    )
    medians = materialize(exact_median(long_df, _GROUP_KEYS, "value"))
    deviations = long_df.join(F.broadcast(medians), _GROUP_KEYS).selectExpr(
        "*", "abs(value - median) AS gap"
    )
    mads = exact_median(deviations, _GROUP_KEYS, "gap").withColumnRenamed(
        "median", "mad"
    )
    low, high = _clip_bounds("median", "mad", F.col("around_median") * MAD_TO_SIGMA)
    mad_stats = mads.join(medians, _GROUP_KEYS).join(widths_df, "factor")
    mad_bounds = materialize(mad_stats.withColumns({"low": low, "high": high}))

    mad_clipped = _clip_to_bounds("value", "low", "high")
    grouped = long_df.join(F.broadcast(mad_bounds), _GROUP_KEYS).groupBy(
        *_GROUP_KEYS, "low", "high", "around_mean"
    )
    moments = grouped.agg(
        F.avg(mad_clipped).alias("mean"), F.stddev_samp(mad_clipped).alias("sigma")
    )
    low, high = _clip_bounds("mean", "sigma", F.col("around_mean"))
    # Combine both steps into one by clipping the MAD bounds to the standard deviation bounds.
    pivoted = moments.groupBy("date").pivot("factor", list(widths_by_col))
    bounds = pivoted.agg(
        F.max(F.coalesce(_clip_to_bounds("low", low, high), low)).alias("low"),
        F.max(F.coalesce(_clip_to_bounds("high", low, high), high)).alias("high"),
    )
    clipped_cols = {
        name: _clip_to_bounds(name, f"{name}_low", f"{name}_high")
        for name in widths_by_col
    }
    clipped_df = panel.join(F.broadcast(bounds), "date", "left").withColumns(
        clipped_cols
    )
    return clipped_df.select(*map(quoted, panel.columns))


def _clip_bounds(
    center_col: str, scale_col: str, width: Column
) -> tuple[Column, Column]:
    max_deviation = width * F.nullif(scale_col, F.lit(0.0))
    return F.col(center_col) - max_deviation, F.col(center_col) + max_deviation


def _clip_to_bounds(value_col: str, low: Column | str, high: Column | str) -> Column:
    """Clip to the non-null bounds. Guard null values, as ``greatest`` and ``least`` skip nulls."""
    return F.when(F.isnotnull(value_col), F.least(F.greatest(value_col, low), high))
