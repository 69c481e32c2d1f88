"""Exact decimal rounding and means.

Every stored measure is rounded half away from zero to its column's scale,
as a fixed-point column type would do on insert.  Spark's cast from double
(or from numeric text) to ``decimal(p, s)`` rounds half up on the decimal
representation of the value, which is half away from zero; ``try_cast``
turns an overflow into NULL so callers can tell "did not fit" from "was
NULL" (input not NULL, result NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round ``col`` half away from zero into ``decimal(precision, scale)``; NULL on overflow."""
    return col.try_cast(f"decimal({precision},{scale})")


def to_rounded_int(col: Column) -> Column:
    """Round ``col`` half away from zero to a whole number as ``int``; NULL on overflow."""
    return col.try_cast("decimal(38,0)").try_cast("int")


def round_half_away(col: Column, places: int) -> Column:
    """Round a decimal or numeric expression half away from zero to ``places`` digits."""
    return F.round(col, places)


def exact_mean(col: Column) -> Column:
    """Exact mean of the non-NULL values of ``col`` as a high-scale decimal.

    ``sum`` and ``count`` are combined map-side and divided once at the end,
    so no intermediate rounding happens (``avg`` on decimals rounds to six
    places first, which can flip the second decimal).  NULL when the group
    holds no value.
    """
    total = F.sum(col.cast("decimal(18,2)"))
    n = F.count(col).cast("decimal(20,0)")
    return F.try_divide(total, n)


def avg2(col: Column) -> Column:
    """Mean of the non-NULL values rounded half away from zero to 2 places, as ``decimal(8,2)``."""
    return round_half_away(exact_mean(col), 2).cast("decimal(8,2)")


def avg2_from_parts(total: Column, n: Column) -> Column:
    """avg2 from a pre-aggregated sum and count (for two-level aggregation)."""
    mean = F.try_divide(total.cast("decimal(28,2)"), n.cast("decimal(20,0)"))
    return round_half_away(mean, 2).cast("decimal(8,2)")
