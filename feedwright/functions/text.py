"""Text cleaning: missing values, trimming and the venue matching key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """NULL or exactly '' (a value of blanks is present)."""
    c = _col(c)
    return c.isNull() | (c == "")


def is_blank(c) -> Column:
    """NULL, '' or only blanks."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"\S")


def trim_to_null(c) -> Column:
    """Outer blanks removed; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def venue_key(c) -> Column:
    """Matching key of a venue spelling.

    Every '@' and every space is removed, a lower-case 'é' becomes 'e', then the text is
    lower-cased; so 'É' ends as 'é', and tabs or other blanks stay.
    """
    key = _col(c)
    for part, plain in (("@", ""), (" ", ""), ("é", "e")):
        key = F.replace(key, F.lit(part), F.lit(plain))
    return F.lower(key)
