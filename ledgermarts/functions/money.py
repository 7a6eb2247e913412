"""Exact decimal money expressions.

Amounts stay exact decimals end to end. Rounding happens once, after a sum,
with halves away from zero (Spark's decimal cast rounds HALF_UP). A value that
does not fit the target type becomes NULL instead of failing the job, which
``try_cast`` gives under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DecimalType

from ledgermarts.schemas import MONEY


def to_money(c: Column) -> Column:
    """Round to decimal(16,2); NULL when the result needs more than 14 integer digits."""
    return c.try_cast(MONEY)


def round_cents(c: Column, precision: int = 38) -> Column:
    """Round to two decimal places as decimal(precision, 2)."""
    return c.try_cast(DecimalType(precision, 2))


def money_overflows(unrounded: Column) -> Column:
    """True when a non-NULL sum rounds to more than 14 integer digits."""
    return unrounded.isNotNull() & to_money(unrounded).isNull()
