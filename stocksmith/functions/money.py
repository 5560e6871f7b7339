"""Exact money arithmetic.

Prices are stored as doubles. Sums of quantity x price are computed in
decimal so that totals do not depend on how rows are split across partitions
(floating-point addition is not associative), then rounded half up to cents
and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# decimal type for prices; a product with units keeps 6 decimals
PRICE_TYPE = "decimal(28,8)"
# decimal type for unit totals
UNITS_TYPE = "decimal(20,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_term(units: str | Column, price: str | Column) -> Column:
    """``units x price`` as an exact decimal (NULL if either is NULL)."""
    return _col(units).cast(UNITS_TYPE) * _col(price).cast(PRICE_TYPE)


def round_money(amount: str | Column) -> Column:
    """Round a decimal amount half up to cents and return it as a double."""
    return F.round(_col(amount), 2).cast("double")


def money(total: str | Column, empty_as_zero: bool = True) -> Column:
    """Final form of a summed amount: cents, double, 0 (or NULL) when empty."""
    rounded = round_money(total)
    return F.coalesce(rounded, F.lit(0.0)) if empty_as_zero else rounded
