"""Running totals within groups of any size, up to an entire table.

Rows are range-partitioned so that each partition fits in one task. Each partition is summed
independently, then offset by the total of the preceding partitions. The range partitioner's
sampling never affects the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.scratch import materialize
from riskloom.session import get_max_group_rows


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    group_rows: int | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``values``.

    Values must be non-null, and ties in ``order_by`` are broken arbitrarily. If ``group_rows``, an
    upper bound on group size, shows that every group fits in one task, a single window is used.
    Otherwise ``df`` is scanned twice, so it should be cheap to read.
    """
    if group_rows is not None and group_rows <= get_max_group_rows(df.sparkSession):
        return df.withColumns(_window_sums(values, _cumulative_window(keys, order_by)))

    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*keys, "_range"]
    offset_cols = {name: f"_before_{name}" for name in values}
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(values[x]).alias(offset_cols[x]) for x in values)
    )
    offset_exprs = _window_sums(
        {name: F.col(name) for name in offset_cols.values()},
        _cumulative_window(keys, ["_range"], -1),
    )
    # Only one group can continue from an earlier range, so each range has at most one offset row.
    offsets = F.broadcast(
        totals.withColumns(offset_exprs).dropna(subset=list(offset_exprs))
    )
    local_sums = partitioned.withColumns(
        _window_sums(values, _cumulative_window(range_keys, order_by))
    )
    total_exprs = {
        name: F.col(name) + F.coalesce(offset_cols[name], F.lit(0)) for name in values
    }
    return (
        lookup_join(local_sums, offsets, range_keys, "left")
        .withColumns(total_exprs)
        .drop("_range", *offset_exprs)
    )


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str], end: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _window_sums(values: Mapping[str, Column], window: WindowSpec) -> dict[str, Column]:
    return {name: F.sum(value).over(window) for name, value in values.items()}
