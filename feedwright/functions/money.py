"""Money columns: feeds carry amounts as text or integer cents; we type them as decimal(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A plain signed decimal: optional sign, digits with an optional fraction (or a bare fraction).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c) -> Column:
    """Text that is a plain signed decimal, as decimal(18,2); anything else is NULL.

    No symbols are stripped, so '7,25', 'NaN' and 'N/A' give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(MONEY)).cast(MONEY)


def parse_money(c) -> Column:
    """Order totals such as '$1,234.50': remove every '$' and ',', ignore outer blanks, then read a plain decimal."""
    return plain_decimal(F.trim(F.translate(_col(c), "$,", "")))


def cents_to_dollars(c) -> Column:
    """Integer cents as decimal dollars."""
    return (_col(c).cast("decimal(20,0)") / 100).cast(MONEY)
