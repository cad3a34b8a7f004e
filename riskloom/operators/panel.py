"""Panel data: one row per stock and date on a shared date axis.

After deduplication, a stock has at most a few rows per calendar day, so per-stock partitions stay
small regardless of the number of stocks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal, quoted
from riskloom.period import Period

_BLOCK_DAYS = 31
_SHORT_PERIOD_DAYS = 366


class DateAxis:
    """Sorted, distinct calendar dates, few enough to embed in query plans as literals."""

    def __init__(self, days: Iterable[date]) -> None:
        self.days = sorted(set(days))

    def __len__(self) -> int:
        return len(self.days)

    @classmethod
    def of(cls, *tables: DataFrame) -> DateAxis:
        """Build an axis from the distinct ``date`` values across all tables."""
        return cls(
            day for (day,) in _union_distinct_per_table(tables, "date").collect()
        )

    @classmethod
    def covering(cls, table: DataFrame, period: Period) -> DateAxis:
        """Build an axis that includes every date in a table read for ``period``.

        Periods of up to a year use every calendar day, which avoids a scan. Longer periods may be
        sparse, so their dates are read from the table.
        """
        n_days = (period.end - period.begin).days + 1
        if n_days > _SHORT_PERIOD_DAYS:
            return cls.of(table)
        return cls(period.begin + timedelta(offset) for offset in range(n_days))

    def within(self, period: Period | None) -> DateAxis:
        return DateAxis(
            day for day in self.days if not period or period.begin <= day <= period.end
        )

    def leading_up_to(self, targets: DateAxis, lookback: int) -> DateAxis:
        """Restrict the axis to ``targets`` and the ``lookback`` dates before each of them."""
        ends = (bisect_right(self.days, day) for day in targets.days)
        return DateAxis(
            day for end in ends for day in self.days[max(end - 1 - lookback, 0) : end]
        )

    def months(self) -> list[Period]:
        """Return the calendar months that have a date on the axis, oldest first."""
        return list(dict.fromkeys(Period.month_of(day) for day in self.days))

    def dates(self) -> Column:
        """Return the axis as a literal array column."""
        return array_literal(map(str, self.days), "string").cast("array<date>")

    def position(self, date_col: Column | str) -> Column:
        """Count the axis dates before ``date_col``, which need not be on the axis.

        Uses two lookups per row: the cumulative count and the date bitmask for its block of days.
        """
        if not self.days:
            return F.lit(0)
        span = (self.days[-1] - self.days[0]).days + 1
        masks = [0] * (span // _BLOCK_DAYS + 1)
        for day in self.days:
            block, bit = divmod((day - self.days[0]).days, _BLOCK_DAYS)
            masks[block] |= 1 << bit
        counts = accumulate((mask.bit_count() for mask in masks), initial=0)

        offset = F.least(
            F.greatest(F.datediff(date_col, F.lit(self.days[0])), F.lit(0)), F.lit(span)
        )
        block = F.floor(offset / _BLOCK_DAYS).cast("int")
        prefix_mask = F.call_function("shiftleft", F.lit(1), offset % _BLOCK_DAYS) - 1
        n_in_block = F.bit_count(
            F.get(array_literal(masks, "int"), block).bitwiseAND(prefix_mask)
        )
        return F.get(array_literal(counts, "int"), block) + n_in_block

    def contains(self, date_col: str) -> Column:
        """Build a literal ``IN`` predicate, which lets Parquet scans skip row groups."""
        literals = ", ".join(f"DATE'{day}'" for day in self.days)
        return (
            F.expr(f"{quoted(date_col)} IN ({literals})") if self.days else F.lit(False)
        )

    def between(self, start: Column, stop: Column) -> Column:
        """Return the array of dates from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        return F.slice(self.dates(), start + 1, F.greatest(stop - start, F.lit(0)))


def get_axis_and_stock_count(*tables: DataFrame) -> tuple[DateAxis, int]:
    """Compute ``DateAxis.of`` and ``count_stocks`` in one scan of each table's key columns."""
    aggs = (
        "collect_list(DISTINCT date) AS dates",
        "count(DISTINCT stk_code) AS n_stocks",
    )
    stats = reduce(
        DataFrame.union, (table.selectExpr(*aggs) for table in tables)
    ).collect()
    return DateAxis(day for row in stats for day in row.dates), sum(
        row.n_stocks for row in stats
    )


def count_stocks(*tables: DataFrame) -> int:
    """Return an upper bound on the rows per date of any panel built from the tables."""
    return _union_distinct_per_table(tables, "stk_code").count()


def first_dates(*tables: DataFrame) -> DataFrame:
    """Return each stock's earliest date across all tables as ``first_date``."""
    stock_dates = reduce(
        DataFrame.union, (table.select("stk_code", "date") for table in tables)
    )
    return stock_dates.groupBy("stk_code").agg(F.min("date").alias("first_date"))


def _union_distinct_per_table(tables: Sequence[DataFrame], column: str) -> DataFrame:
    # A distinct per table lets the optimiser skip upstream deduplication and scan only one column.
    return reduce(
        DataFrame.union, (table.select(column).distinct() for table in tables)
    )


def stock_history_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy("stk_code").orderBy("date")


def fill_forward(
    observations: DataFrame, axis: DateAxis, measures: Sequence[str]
) -> DataFrame:
    """Forward-fill a panel from each stock's first observation to the end of the axis.

    Each measure independently takes the stock's latest non-null value on or before the date.
    Observations may fall off the axis, and may share a date if they carry different measures. Each
    is exploded over the dates up to the next one, which avoids joining a full stock-by-date grid.
    """
    over_clause = "OVER (PARTITION BY stk_code ORDER BY date ROWS UNBOUNDED PRECEDING)"
    measure_cols = [quoted(name) for name in measures]
    intervals = observations.withColumn("_start", axis.position("date")).select(
        "stk_code",
        "_start",
        F.lead("_start", 1, len(axis)).over(stock_history_window()).alias("_stop"),
        *(
            F.expr(f"last({name}) IGNORE NULLS {over_clause} AS {name}")
            for name in measure_cols
        ),
    )
    fill_dates = axis.between(F.col("_start"), F.col("_stop"))
    return intervals.select(
        F.explode(fill_dates).alias("date"), "stk_code", *measure_cols
    )


def align_panels(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two panels on date and stock.

    The planner estimates a panel's size from its rows before the explode, which can be 100 times
    too low. A sort-merge join is forced so that neither side is broadcast.
    """
    return left.join(right.hint("merge"), ["date", "stk_code"], how)
