"""Labels derived from film figures: budget tier, commercial performance and decade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.rules import BUDGET_TIERS, PERFORMANCE_BANDS


def _right_closed_bins(x: Column, bins) -> Column:
    """Label ``x`` by bins closed on the right: the first bin whose upper bound holds it."""
    expr = None
    for upper, label in bins:
        if upper is None:
            expr = F.lit(label) if expr is None else expr.otherwise(F.lit(label))
            break
        cond = x <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(x.isNotNull(), expr)


def budget_tier(budget: Column) -> Column:
    """Budget tier; exactly 10M is Low and exactly 150M is High."""
    return _right_closed_bins(budget, BUDGET_TIERS)


def performance(roi: Column) -> Column:
    """Commercial performance on the rounded return multiple; 1.0 is a Flop, 2.0 Profitable."""
    return _right_closed_bins(roi, PERFORMANCE_BANDS)


def decade(year: Column) -> Column:
    """'2010s' for 2014; null for a null year."""
    return F.concat((year - F.pmod(year, F.lit(10))).cast("string"), F.lit("s"))
