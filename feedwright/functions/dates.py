"""Date and time columns.

Order dates arrive as text in one of three shapes, kiosk times as loosely formatted ISO
text, payment times as epoch seconds and report dates in a quoted title line. Every
parser returns NULL for text it cannot read instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The three order-date shapes, tried in this order: month first with '/', month first with '-', ISO.
# Each is fixed-width, so the parts are read by position once the shape matches.
ORDER_DATE_SHAPES = (
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "mdy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "mdy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "ymd"),
)

# ISO date-time: 'T' or one space, optional fraction, optional 'Z' or +hh:mm / -hh:mm.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# Labels of the date-format profile, by the shape of the whole text (no calendar check).
DATE_FORMAT_LABELS = (
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/DD/YYYY"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "MM-DD-YYYY"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "YYYY-MM-DD"),
)


def order_day(c) -> Column:
    """Calendar day of an order-date text: MM/dd/yyyy, else MM-dd-yyyy, else yyyy-MM-dd.

    The whole trimmed text must match, months and days have two digits, and the
    date must exist; otherwise NULL.
    """
    t = F.trim(_col(c))
    month_first = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2))
    out = None
    for pattern, order in ORDER_DATE_SHAPES:
        iso = month_first if order == "mdy" else t
        parsed = iso.try_cast("date")
        out = F.when(t.rlike(pattern), parsed) if out is None else out.when(t.rlike(pattern), parsed)
    return out.cast("date")


def date_format_label(c) -> Column:
    """'MM/DD/YYYY', 'MM-DD-YYYY', 'YYYY-MM-DD' or 'UNKNOWN' (NULL too), by shape only."""
    c = _col(c)
    out = None
    for pattern, label in DATE_FORMAT_LABELS:
        out = F.when(c.rlike(pattern), F.lit(label)) if out is None else out.when(c.rlike(pattern), F.lit(label))
    return F.coalesce(out.otherwise(F.lit("UNKNOWN")), F.lit("UNKNOWN"))


def iso_instant(c) -> Column:
    """Instant of an ISO date-time text; no zone means UTC. Anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp")).cast("timestamp")


def epoch_instant(c) -> Column:
    """Instant of epoch seconds."""
    return F.timestamp_seconds(_col(c))


def utc_day(ts) -> Column:
    """UTC calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def title_date(line) -> Column:
    """Report date from a title such as '"North Hall Report - October 05, 2026"'.

    Blanks, then double quotes, are stripped from both ends; the second ' - ' piece
    must be a whole 'Month d, yyyy' date.
    """
    t = F.btrim(F.trim(_col(line)), F.lit('"'))
    piece = F.get(F.split(t, " - "), 1)
    return F.try_to_date(piece, "MMMM d, yyyy")


def week_of(day) -> Column:
    """The Thursday on or before a day."""
    return F.date_sub(F.next_day(_col(day), "THU"), 7)


def fiscal_week_start(ts, weekday: str = "THU", hour: int = 4) -> Column:
    """Start of the fiscal week holding ``ts``: the latest ``weekday`` ``hour``:00 UTC at or before it."""
    shifted = _col(ts) - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(hour))
    day = F.to_date(shifted)
    start_day = F.date_sub(F.next_day(day, weekday), 7)
    return F.to_timestamp(start_day) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(hour))
