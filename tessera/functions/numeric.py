"""Numeric column expressions with NumPy-compatible semantics where reports depend on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Scale, round to the nearest even integer, unscale: 0.125 -> 0.12, 0.575 -> 0.57 (binary value)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent_label(c: Column | str) -> Column:
    """A signed whole percentage of a ratio, such as '+12%' or '-33%'; zero takes '+'; NULL stays NULL."""
    column = _col(c)
    whole = F.rint(column * F.lit(100.0)).cast("long")
    return F.when(column.isNotNull(), F.format_string("%+d%%", whole))


def clip(c: Column | str, lo: Column, hi: Column) -> Column:
    """Clamp to [lo, hi]; a missing value stays missing (``least``/``greatest`` would turn it into a bound)."""
    column = _col(c)
    return F.when(column < lo, lo).when(column > hi, hi).otherwise(column)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
