"""Exact ratios and safe numeric casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator, denominator, places: int = 2) -> Column:
    """numerator / denominator rounded half up to ``places`` decimals, as a double.

    Both inputs are non-negative whole numbers; the rounding is done in integer
    arithmetic, so 0.125 really rounds to 0.13. NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    scale = 10 ** places
    # floor((2 * scale * n + d) / (2 * d)), computed exactly: subtract the remainder first.
    a = n * (2 * scale) + d
    b = d * 2
    scaled = (a - F.pmod(a, b)) / b
    return F.when(d > 0, scaled / F.lit(float(scale)))


def percent(part, whole, places: int = 2) -> Column:
    """100 * part / whole rounded half up to two places; NULL when whole is 0."""
    return round_ratio(_col(part).cast("bigint") * 100, whole, places)


def digits_to_long(c) -> Column:
    """Trimmed text that is only digits, as a bigint; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint")).cast("bigint")


def digits_to_int(c) -> Column:
    """Text that is only digits, as an int; anything else ('varies') is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int")).cast("int")


def safe_divide(numerator, denominator) -> Column:
    """Division that gives NULL for a zero denominator instead of failing."""
    return F.try_divide(_col(numerator), _col(denominator))
