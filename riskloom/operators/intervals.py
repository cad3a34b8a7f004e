"""Point-in-time lookups of stock attributes from validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import month_start
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import DateAxis
from riskloom.operators.sizing import can_broadcast
from riskloom.period import Period
from riskloom.scratch import materialize

_BROADCAST_ROWS = 1_000_000
# Longest date range left unsplit by month. This bounds the number of spans compared with each row.
_MAX_UNSPLIT_DAYS = 366


def monthly_spans(
    history: DataFrame, value_cols: Sequence[str], months: Sequence[Period]
) -> DataFrame:
    """Split each stock's validity intervals into non-overlapping spans, each within one month.

    ``history`` has one row per ``stk_code`` and ``valid_from``, so at most one per stock and day.
    ``valid_to`` is exclusive, and null for open intervals. Where intervals overlap, the latest
    ``valid_from`` takes precedence, and an older interval applies again once the newer one ends.
    """
    spans = _build_spans(
        history,
        value_cols,
        DateAxis(month.begin for month in months),
        F.last_day("_month"),
    )
    # The planner's size estimate misses the per-month fan-out, so it would broadcast too readily.
    is_small = history.count() * len(months) <= _BROADCAST_ROWS
    return spans if is_small else spans.hint("merge")


def compact_spans(
    history: DataFrame, value_cols: Sequence[str], months: Sequence[Period]
) -> DataFrame:
    """Return multi-month spans if they can be broadcast, otherwise fall back to ``monthly_spans``.

    Most stocks have a single such span, so far more stocks can be looked up without a shuffle.
    """
    if months and (months[-1].end - months[0].begin).days < _MAX_UNSPLIT_DAYS:
        spans = _build_spans(
            history, value_cols, DateAxis([months[0].begin]), F.lit(months[-1].end)
        )
        spans = materialize(spans.drop("_month"))
        if can_broadcast(spans):
            return F.broadcast(spans)
    return monthly_spans(history, value_cols, months)


def _build_spans(
    history: DataFrame,
    value_cols: Sequence[str],
    start_dates: DateAxis,
    end_date: Column,
) -> DataFrame:
    """Build spans from each of ``start_dates``, stored as ``_month``, through its ``end_date``."""
    per_stock = history.groupBy("stk_code").agg(
        F.collect_list(F.struct("valid_from", "valid_to", *value_cols)).alias("history")
    )
    per_month = per_stock.withColumn("_month", F.explode(start_dates.dates()))
    change_dates = F.filter(
        F.concat("history.valid_from", "history.valid_to"),
        lambda day: day.between(F.col("_month"), end_date),
    )
    span_starts = per_month.withColumn(
        "starts", F.sort_array(F.array_union(F.array("_month"), change_dates))
    )
    first_day = F.col("_first_day")
    active_intervals = F.filter(
        "history",
        lambda row: (row.valid_from <= first_day)
        & (row.valid_to.isNull() | (first_day < row.valid_to)),
    )
    next_start = F.get("starts", F.col("index") + 1)
    return (
        span_starts.select("*", F.posexplode("starts").alias("index", "_first_day"))
        .withColumn("_last_day", F.coalesce(F.date_sub(next_start, 1), end_date))
        .withColumn("applies", F.array_max(active_intervals))
        .select(
            "stk_code",
            "_month",
            "_first_day",
            "_last_day",
            *(f"applies.{c}" for c in value_cols),
        )
    )


def join_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join the values valid for each row's stock and date, without duplicating rows.

    With the month in the join key, a row is compared with at most 31 spans.
    """
    in_span = F.col("date").between(F.col("_first_day"), F.col("_last_day"))
    if "_month" not in spans.columns:
        joined = lookup_join(df, spans, ["stk_code"], "left", in_span)
        return joined.drop("_first_day", "_last_day")
    keyed_df = df.withColumn("_month", month_start("date"))
    joined = lookup_join(keyed_df, spans, ["stk_code", "_month"], "left", in_span)
    return joined.drop("_month", "_first_day", "_last_day")
