"""Facts read from landed file names such as ``kiosk_sales_C000123_2026_10_05.json``.

A name is ``<feed prefix>_<subject>_YYYY_MM_DD.<ext>``; the subject is a campus code
or, for dining-hall reports, a location id. The file date is the last three '_' parts
of the name without its last extension (so ``..._2026_10_11.csv.part`` has no date).

Names are taken apart with plain string functions (no backtracking patterns), so
parsing stays cheap even where it runs on every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed prefixes of landed file names, and the extension each feed uses.
FEED_PREFIX = {
    "retail_orders": "retail_orders",
    "kiosk_sales": "kiosk_sales",
    "payment_events": "payment_events",
    "plan_swipes": "dining_hall_swipes",
}
FEED_EXTENSION = {
    "retail_orders": "csv",
    "kiosk_sales": "json",
    "payment_events": "json",
    "plan_swipes": "csv",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(c) -> Column:
    """File name without any folder."""
    return F.substring_index(_col(c), "/", -1)


def stem(c) -> Column:
    """File name without folder and without its last extension."""
    name = base_name(c)
    extension = F.substring_index(name, ".", -1)
    return F.when(F.instr(name, ".") > 0, F.left(name, F.length(name) - F.length(extension) - 1)).otherwise(name)


def _date_tail(c) -> Column:
    """The last three '_' parts of the stem, still joined by '_' (the whole stem with fewer parts)."""
    return F.substring_index(stem(c), "_", -3)


def file_date_text(c) -> Column:
    """Last three '_' parts of the stem joined with '-', unvalidated."""
    return F.translate(_date_tail(c), "_", "-")


def file_date(c) -> Column:
    """Date from the last three '_' parts of the stem, read as yyyy, MM, dd; NULL unless a real date."""
    text = file_date_text(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date")).cast("date")


def subject(c, prefix: str) -> Column:
    """The part between ``<prefix>_`` and the date, e.g. the campus code; NULL if the name has another shape."""
    s = stem(c)
    head = prefix + "_"
    rest = F.substring(s, len(head) + 1, 1 << 20)
    value = F.left(rest, F.length(rest) - F.length(_date_tail(c)) - 1)
    has_shape = s.startswith(head) & (F.size(F.split(rest, "_")) >= 4)
    return F.when(has_shape & (value != ""), value)


def campus_code(c, feed: str) -> Column:
    """Campus code of a feed file name (the subject of order, kiosk and payment files)."""
    return subject(c, FEED_PREFIX[feed])


def expected_file_name(feed: str, subject_col, day_col) -> Column:
    """The name a feed file for ``subject`` and ``day`` must have."""
    return F.concat(
        F.lit(FEED_PREFIX[feed] + "_"),
        _col(subject_col),
        F.lit("_"),
        F.date_format(_col(day_col), "yyyy_MM_dd"),
        F.lit("." + FEED_EXTENSION[feed]),
    )
