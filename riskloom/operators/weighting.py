"""Weighted means as ratios of sums, so any group is partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted

# Relative tolerance for the rounding error of weights that cancel out, such as 0.1, 0.2 and -0.3.
CANCELLATION_TOLERANCE = 1e-14


def net_weight(total: str, negative_sum: str) -> Column:
    """Return the ``total`` weight, or null if it is 0 within tolerance.

    The tolerance is relative to ``negative_sum``, the sum of the negative weights. Weights that
    cancel out count as 0 in any summation order, so the result does not depend on partitioning.
    """
    return F.expr(_net_weight_sql(total, negative_sum))


def net_weight_agg(weight_col: str = "weight") -> Column:
    """Build an aggregate for a group's ``net_weight``."""
    return F.expr(_net_weight_agg_sql(quoted(weight_col)))


def weighted_sums(
    value_cols: Sequence[str], weight_col: str = "weight"
) -> list[Column]:
    """Build a ``sum(weight * value)`` aggregate for each column, treating nulls as 0."""
    return [
        F.expr(f"{_weighted_sum_sql(x, quoted(weight_col))} AS {x}")
        for x in map(quoted, value_cols)
    ]


def weighted_means_nulls_as_zero(
    value_cols: Sequence[str], weight_col: str = "weight"
) -> list[Column]:
    """Build weighted means with a shared denominator. Nulls count as 0 and keep their weight."""
    w = quoted(weight_col)
    return [
        F.expr(f"{_weighted_sum_sql(x, w)} / {_net_weight_agg_sql(w)} AS {x}")
        for x in map(quoted, value_cols)
    ]


def weighted_means_skip_nulls(
    value_cols: Sequence[str], weight_col: str = "weight"
) -> list[Column]:
    """Build weighted means that ignore nulls, so each column has its own denominator."""
    w = quoted(weight_col)

    def weighted_mean(x: str) -> Column:
        denominator = _net_weight_agg_sql(f"nvl2({x}, {w}, NULL)")
        return F.expr(f"try_divide(sum({w} * {x}), {denominator}) AS {x}")

    return [weighted_mean(quoted(name)) for name in value_cols]


def _weighted_sum_sql(value: str, weight: str) -> str:
    return f"coalesce(sum({weight} * {value}), 0D)"


def _negative_weight_sum_sql(weight: str) -> str:
    return f"sum(least({weight}, 0D))"


def _net_weight_agg_sql(weight: str) -> str:
    return _net_weight_sql(f"sum({weight})", _negative_weight_sum_sql(weight))


def _net_weight_sql(total: str, negative_sum: str) -> str:
    return (
        f"IF(abs({total}) > -{CANCELLATION_TOLERANCE}D * {negative_sum}, {total}, NULL)"
    )
