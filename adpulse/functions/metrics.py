"""Event flags and the click rate.

``view_type`` 1 is an impression and 2 a click; other codes are neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPRESSION = 1
CLICK = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_impression(view_type: Column | str = "view_type") -> Column:
    """True for an impression, false for any other code, NULL for NULL."""
    return _col(view_type) == IMPRESSION


def is_click(view_type: Column | str = "view_type") -> Column:
    """True for a click, false for any other code, NULL for NULL."""
    return _col(view_type) == CLICK


def click_rate(click: Column | str = "click", pv: Column | str = "pv") -> Column:
    """Clicks per impression as a 32-bit float; 0 when there are no impressions.

    Both counts are narrowed to float before dividing, as the reports have
    always done, and the rate is never averaged: compute it from summed counts.
    It may exceed 1 when a day has more clicks than impressions.
    """
    c, p = _col(click), _col(pv)
    rate = (c.cast("float") / p.cast("float")).cast("float")
    return F.when(p != 0, rate).otherwise(F.lit(0.0).cast("float"))
