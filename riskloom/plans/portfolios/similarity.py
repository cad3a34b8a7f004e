"""Portfolio similarity based on overlapping holdings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.operators.near_copies import families
from riskloom.operators.overlap import closest_books
from riskloom.plans.common import filter_long_positions
from riskloom.scratch import materialize
from riskloom.sources.feeds import deduplicate_deliveries
from riskloom.sources.tables import HOLDINGS, UNIT_DAY


def get_latest_long_positions(deliveries: DataFrame) -> DataFrame:
    """Return each unit's long positions on its latest date, deduplicating only that date's rows."""
    latest_dates = materialize(
        deliveries.groupBy("unit_id").agg(F.max("date").alias("date"))
    )
    latest_deliveries = lookup_join(deliveries, latest_dates, UNIT_DAY, "left_semi")
    return filter_long_positions(deduplicate_deliveries(latest_deliveries, HOLDINGS))


def find_nearest_neighbours(deliveries: DataFrame, k: int) -> DataFrame:
    """Find each unit's ``k`` nearest neighbours by weight overlap of the latest long positions."""
    return closest_books(get_latest_long_positions(deliveries).filter("weight > 0"), k)


def group_near_duplicates(deliveries: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Assign a near-duplicate ``family_id`` and ``family_size`` to each unit with long positions."""
    members = families(get_latest_long_positions(deliveries), min_similarity)
    sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return lookup_join(members, sizes, ["family_id"])
