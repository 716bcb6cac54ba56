"""Years of service and loyalty tiers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names and bounds: under 3 whole years, 3 to 5, and longer.
BRONZE, SILVER, GOLD = "Bronze", "Silver", "Gold"
TIER_BOUNDS = (3, 5)


def as_of_midnight(as_of: _dt.date | str | None) -> Column:
    """Midnight of ``as_of`` as ``TIMESTAMP_NTZ``; today's date when omitted."""
    if as_of is None:
        return F.current_date().cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def years_between(start: Column, as_of: _dt.date | str | None = None) -> Column:
    """Whole years from ``start`` to midnight of ``as_of``, truncated toward zero
    (negative for a future start, null for a null one)."""
    return F.timestamp_diff("YEAR", start.cast("timestamp_ntz"), as_of_midnight(as_of)).cast("int")


def tenure_tier(years: Column, bounds: tuple[int, int] = TIER_BOUNDS) -> Column:
    """``Bronze`` below the lower bound, ``Silver`` up to the upper bound, else
    ``Gold`` (so unknown tenure is ``Gold``)."""
    low, high = bounds
    return F.when(years < low, BRONZE).when(years.between(low, high), SILVER).otherwise(GOLD)
