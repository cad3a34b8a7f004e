"""Date bitmaps per unit or stock, for filtering large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.operators.sizing import can_broadcast
from riskloom.scratch import materialize

_BLOCK_INDEX_SQL = "shiftright(unix_date(date), 6)"
_DAY_BIT_SQL = "shiftleft(1L, nvl(unix_date(date), 0) & 63)"


class DateBitmaps:
    """A set of (``key_col``, ``date``) pairs, stored with one bit per day and 64 days per row.

    This is usually small enough to broadcast, so filtering needs no shuffle. The rows are counted
    explicitly because keys compress so well that the planner would broadcast many millions of them.
    """

    def __init__(self, pairs: DataFrame, key_col: str) -> None:
        self._key = [key_col, "_block"]
        blocks = pairs.withColumn("_block", F.expr(_BLOCK_INDEX_SQL)).groupBy(
            *self._key
        )
        masks = materialize(blocks.agg(F.expr(f"bit_or({_DAY_BIT_SQL}) AS _days")))
        self._masks = masks.hint("broadcast" if can_broadcast(masks) else "merge")

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose (key, date) pair is in the set."""
        return self._join(df, "left_semi")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows whose (key, date) pair is not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keyed_df = df.withColumn("_block", F.expr(_BLOCK_INDEX_SQL))
        is_set = F.expr(f"_days & {_DAY_BIT_SQL} <> 0")
        return lookup_join(keyed_df, self._masks, self._key, how, is_set).drop("_block")
