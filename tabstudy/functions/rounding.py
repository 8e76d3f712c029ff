"""Exact percentage rounding.

Rounding a double such as 12.25 can go either way depending on its binary form, so the
share is rounded with integer arithmetic on the counts, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half away from zero to one decimal; NULL when whole is 0.

    For non-negative counts, round(1000 * part / whole) = floor((2000 * part + whole) / (2 * whole)).
    """
    p = part.cast("bigint")
    w = whole.cast("bigint")
    tenths = F.floor((F.lit(2000) * p + w) / (F.lit(2) * w))
    return F.when(w > 0, tenths / F.lit(10.0))
