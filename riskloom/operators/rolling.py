"""Trailing window statistics for each stock in a panel.

Spark partitions and sorts the rows, and NumPy computes the statistics on Arrow batches. Spark's
sliding frames would recompute every window, costing 243 updates per row for a one-year statistic.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.functions.arrays import TrailingWindows, from_arrow, to_arrow
from riskloom.operators.panel import stock_history_window


@dataclass(frozen=True)
class TrailingStat:
    """A statistic of ``column`` over the current row and the ``length - 1`` preceding rows.

    ``mean`` and ``std`` (sample standard deviation) are null unless all ``length`` values are
    non-null. ``max`` requires only one non-null value.
    """

    statistic: Literal["mean", "std", "max"]
    column: str
    length: int

    def __post_init__(self) -> None:
        if self.length < (2 if self.statistic == "std" else 1):
            raise ValueError(
                f"{self.length} rows are too few for a trailing {self.statistic}"
            )


def with_trailing_stats(
    panel: DataFrame, stats: Mapping[str, TrailingStat]
) -> DataFrame:
    """Add one column per entry in ``stats`` in a single pass, processing one batch at a time."""
    specs = [astuple(spec) for spec in stats.values()]
    input_cols = {spec.column for spec in stats.values()}
    max_length = max(spec.length for spec in stats.values())
    panel_cols = panel.columns
    output_cols = [*panel.columns, *stats]

    def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*lookback_batches, batch])
            row_index, start = table["_depth"].to_numpy(), len(table) - len(batch)
            windows = {
                c: TrailingWindows(from_arrow(table[c]), row_index) for c in input_cols
            }
            stat_arrays = [
                to_arrow(getattr(windows[column], statistic)(length)[start:])
                for statistic, column, length in specs
            ]
            yield pa.RecordBatch.from_arrays(
                batch.select(panel_cols).columns + stat_arrays, output_cols
            )
            lookback_batches = table[-max_length:].to_batches()

    numbered = panel.withColumn(
        "_depth", F.row_number().over(stock_history_window()) - 1
    )
    schema = StructType(
        [*panel.schema, *(StructField(name, DoubleType()) for name in stats)]
    )
    return numbered.sortWithinPartitions("stk_code", "date").mapInArrow(
        add_statistics, schema
    )
