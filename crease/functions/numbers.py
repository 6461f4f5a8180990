"""Exact half-up rounding of ratios of counts, and percentage labels.

Rounding a ratio of two non-negative integers through integer arithmetic gives the same answer
on every engine, where rounding the double ``n / d`` can differ on values such as ``1.005``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, int):
        return F.lit(c)
    return c


def round_half_up_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals, as a double.

    Both sides must be non-negative integers. NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10**places
    units = F.floor(F.try_divide(n * (2 * scale) + d, d * 2))
    return units / F.lit(float(scale))


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half-up to ``places`` decimals."""
    return round_half_up_ratio(_col(part).cast("long") * 100, whole, places)


def percent_label(value: Column) -> Column:
    """A percentage as shortest decimal text with at least one fraction digit, plus ``%``:
    ``77.78%``, ``100.0%``."""
    return F.concat(value.cast("string"), F.lit("%"))
