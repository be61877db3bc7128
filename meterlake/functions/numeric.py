"""Exact integer arithmetic helpers used by the battery what-if."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(x: Column | int) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def int_div(num: Column, den: Column | int) -> Column:
    """Integer division of ``long`` values, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", num, _lit(den))


def round_div_half_away(num: Column, den: Column | int) -> Column:
    """``num / den`` rounded to an integer, ties away from zero.

    Both arguments are ``long`` and ``den`` > 0.  No floating point is used,
    so the result never depends on summation order or magnitude.
    """
    den_c = _lit(den).cast("long")
    mag = int_div(F.abs(num) * 2 + den_c, den_c * 2)
    return F.when(num < 0, -mag).otherwise(mag)


def wh_to_kwh(wh: Column) -> Column:
    """Whole watt-hours (``long``) to kilowatt-hours as an exact decimal(10,3)."""
    return (wh.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(10,3)")


def kwh_to_wh(kwh: Column) -> Column:
    """A kWh decimal with three places as whole watt-hours (``long``)."""
    return (kwh * F.lit(1000)).cast("long")
