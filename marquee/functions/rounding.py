"""Rounding in the two modes the reports use.

Derived metrics round the way array libraries do: scale the double, round to the nearest
integer with ties to even, and scale back (0.5015 gives 0.501 at 3 decimals, because
the double 501.49999 is below the tie). Store reports round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even in double, scale back."""
    if digits == 0:
        return F.rint(x)
    factor = float(10**digits)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def mean_half_up(total: Column, count: Column) -> Column:
    """The mean ``total / count`` of integers, rounded half away from zero, exactly.

    Works on integer sums (for example ratings scaled by 100), so no binary fraction
    can move a tie. Null when ``count`` is 0.
    """
    num = F.abs(total) * 2 + count
    den = count * 2
    return F.when(count > 0, F.signum(total).cast("bigint") * F.floor(num / den).cast("bigint"))
