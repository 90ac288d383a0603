"""Threshold labelling and scores.

``band`` turns an ordered list of (threshold, label) pairs into a ``CASE``
chain where the first match wins.  The presets below are the marketplace's
standard scales; reports pick the one they publish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_OPS = {
    ">=": lambda c, t: c >= t,
    ">": lambda c, t: c > t,
    "<=": lambda c, t: c <= t,
    "<": lambda c, t: c < t,
}


def band(value, thresholds: Sequence[tuple[float, str]], default: str,
         null_label: str | None = None, op: str = ">=") -> Column:
    """Label ``value`` by the first threshold it passes under ``op``.

    A null value gets ``null_label`` when given, else falls through to ``default``
    (a null comparison is never true).
    """
    c = _col(value)
    test = _OPS[op]
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for threshold, label in thresholds:
        cond = test(c, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Rating scale used by the restaurant reports (first match wins, inclusive lower bounds).
RATING_STANDARD = [(4.5, "Excellent"), (4.0, "Very Good"), (3.5, "Good"), (3.0, "Average")]
# Review-volume scale (strict lower bounds).
REVIEW_VOLUME = [(5000, "Extremely Popular"), (3000, "Very Popular"), (1000, "Popular")]
# Order-value categories of the orders ETL (strict lower bounds).
ORDER_VALUE_CATEGORY = [(50, "High"), (25, "Medium")]
# Order-size scale (inclusive lower bounds).
ORDER_SIZE = [(100, "Large Order"), (50, "Medium Order")]
# Delivery-time buckets in minutes (strict upper bounds).
DELIVERY_TIME_BUCKETS = [(15, "Very Fast (<15min)"), (30, "Fast (15-30min)"),
                         (45, "Normal (30-45min)")]
# Order-value histogram bands (inclusive upper bounds).
ORDER_VALUE_HISTOGRAM = [(25, "Low"), (50, "Medium")]
# Right-closed rating bins (0,2], (2,3], (3,4], (4,5] and their labels.
RATING_BINS = [0.0, 2.0, 3.0, 4.0, 5.0]
RATING_BIN_LABELS = ["Poor", "Average", "Good", "Excellent"]


def rating_band(rating, null_label: str | None = None) -> Column:
    return band(rating, RATING_STANDARD, "Poor", null_label=null_label)


def review_volume_band(reviews) -> Column:
    return band(reviews, REVIEW_VOLUME, "Standard", op=">")


def order_value_band(amount) -> Column:
    return band(amount, ORDER_VALUE_CATEGORY, "Low", op=">")


def order_size_band(amount) -> Column:
    return band(amount, ORDER_SIZE, "Small Order", null_label="Unknown")


def right_closed_bins(value, edges: Sequence[float] = RATING_BINS,
                      labels: Sequence[str] = RATING_BIN_LABELS) -> Column:
    """pandas-style ``cut``: bins (e0,e1], (e1,e2], ...; values outside give null."""
    c = _col(value)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def popularity_score(rating, reviews, scale: float = 1000.0, digits: int | None = 2) -> Column:
    """Rating weighted by review volume: ``rating * sqrt(reviews / scale)``."""
    score = _col(rating) * F.sqrt(_col(reviews) / F.lit(scale))
    return F.round(score, digits) if digits is not None else score


def customer_segment(amount, items) -> Column:
    """Premium above 75; High Value above 40 with 4+ items; Regular above 25; else Basic."""
    a, n = _col(amount), _col(items)
    return (F.when(a > 75, "Premium")
            .when((a > 40) & F.coalesce(n >= 4, F.lit(False)), "High Value")
            .when(a > 25, "Regular")
            .otherwise("Basic"))
