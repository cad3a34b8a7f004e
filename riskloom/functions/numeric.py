"""Numeric expressions that treat NaN, infinity and division by zero as missing values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column | str) -> Column:
    """Replace NaN and +/- infinity with null in a column or SQL expression.

    Spark orders NaN above infinity, so one comparison rules out all three.
    """
    if isinstance(value, str):
        return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")
    return F.when(F.abs(value) < math.inf, value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if it is not finite."""
    return finite(F.try_divide(numerator, denominator))


def reciprocal(value: Column | str) -> Column:
    return ratio(F.lit(1.0), value)


def relative_change(value: Column | str, base: Column | str) -> Column:
    return ratio(value, base) - 1


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def has_variation(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value.

    Compares min and max because the computed variance of identical values may not be exactly 0.
    """
    return F.min(value) < F.max(value)
