"""Text comparison that ignores case and accents but not trailing blanks.

The inventory application stores text under a case- and accent-insensitive
collation, so 'Sale', 'sale' and 'SALE' are one movement type and 'Café
Supplies' equals 'Cafe Supplies', while 'Sale ' with a trailing blank is a
different value. Spark's ICU collation ``UNICODE_CI_AI`` has exactly these
semantics, so every text predicate, grouping and sort goes through ``ci``.
The collation lives only inside expressions; result columns stay plain
strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: str | Column) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(_col(c), CI_AI)


def ci_eq(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and accents (NULL stays NULL)."""
    return ci(c) == F.lit(value)


def ci_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c`` equals any of ``values`` ignoring case and accents."""
    cond = None
    for v in values:
        term = ci_eq(c, v)
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.lit(False)
    return cond


def first_spelling(c: str | Column) -> Column:
    """Aggregate: the smallest spelling of a group in code-point order.

    Plain strings compare by UTF-8 bytes, which is code-point order, so the
    binary ``min`` of the raw column is the group's display value.
    """
    return F.min(_col(c))
