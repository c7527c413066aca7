"""Ratios and percentages with the edge cases the dashboards need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_pct(num, den, places: int = 2) -> Column:
    """num / den x 100 rounded half-to-even; 0.0 when den is 0 or NULL."""
    num, den = _col(num), _col(den)
    # Multiplied first: 46 of 320 is 14.375 exactly, but 46 / 320 is not 0.14375 exactly.
    pct = F.bround(num.cast("double") * F.lit(100.0) / den.cast("double"), places)
    return F.when(den > 0, pct).otherwise(F.lit(0.0))


def ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def share_pct(count, total) -> Column:
    """count x 100 / total, unrounded; NULL when total is 0."""
    return F.try_divide(_col(count).cast("double") * F.lit(100.0), _col(total).cast("double"))


def gauge_max(n) -> Column:
    """Upper end of the risk gauge: the larger of 150 and n + 50."""
    return F.greatest(F.lit(150).cast("bigint"), _col(n) + F.lit(50))
