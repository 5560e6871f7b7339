"""Dates stored as text.

The application keeps dates in text columns. A value counts as a date when,
after trimming blanks, it reads year-month-day with a 4-digit year and a 1-2
digit month and day, and names a real calendar day; anything else (``n/a``,
``31/12/2024``, ``2024-02-30``, empty text) becomes NULL instead of failing
the job. Year 0000 is not a calendar year (the era starts at year 1).

Once the text has that shape, Spark's own string-to-date cast accepts it
exactly when the day exists, and is several times cheaper per row than a
pattern-based parser; the shape check keeps out what the cast would also
accept (a bare year, a time part, signed or longer years).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with a 4-digit year and 1-2 digit month and day
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Parse date text; NULL when the text is not a valid calendar date."""
    text = F.trim(_col(c))
    shaped = text.rlike(ISO_DATE_TEXT) & ~text.startswith("0000")
    return F.when(shaped, text.try_cast("date"))


def is_bad_date(c: str | Column) -> Column:
    """True for non-NULL date text that does not parse."""
    raw = _col(c)
    return raw.isNotNull() & parse_date(raw).isNull()


def months_before(d: str | Column, months: int) -> Column:
    """``d`` minus whole calendar months, the day clipped to the month's end.

    2024-05-31 minus 3 months is 2024-02-29, as SQL's ``DATE_SUB(d, INTERVAL
    3 MONTH)`` gives.
    """
    return F.add_months(_col(d), -months)
