"""Exact numeric helpers for reported ratios and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Computed in exact decimal integer arithmetic, so a mean such as
    376.225 rounds up even though its nearest double is 376.22499...;
    NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    doubled = F.abs(n) * F.lit(2 * scale) + d
    two_d = d * F.lit(2)
    q = ((doubled - F.pmod(doubled, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, (signed / F.lit(scale)).cast("double"))
