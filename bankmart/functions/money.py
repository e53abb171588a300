"""Exact money arithmetic.

Amounts arrive as doubles but are summed and converted as decimals so that results do not
depend on row order. A money value is ``decimal(23,8)``; a rate keeps 8 decimals in
``decimal(14,8)``, so ``money * rate`` is an exact ``decimal(38,16)`` that is rounded once,
half-up, back to 8 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)


def zero() -> Column:
    """Money zero."""
    return F.lit(0).cast(MONEY)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    """Cast a number to ``decimal(23,8)``."""
    return col_of(c).cast(MONEY)


def to_rate(c: str | Column) -> Column:
    """Cast a rate to 8 decimals; a missing rate becomes 1."""
    return F.coalesce(col_of(c).cast(RATE), F.lit(1).cast(RATE))


def at_rate(amount: str | Column, rate: str | Column) -> Column:
    """``amount * rate`` rounded half-up to 8 decimals; NULL amount stays NULL."""
    product = to_money(amount) * to_rate(rate)
    # Most amounts are in roubles, at rate 1; taking them over costs far less than multiplying.
    return F.when(to_rate(rate) == 1, to_money(amount)).otherwise(F.round(product, 8).cast(MONEY))


def money_sum(c: str | Column) -> Column:
    """Exact sum of money values, 0 when there is nothing to add."""
    return F.coalesce(F.sum(to_money(c)), zero()).cast(MONEY)
