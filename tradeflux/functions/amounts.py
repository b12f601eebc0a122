"""Exact arithmetic on declared amounts, kept inside Spark's decimal type.

Amounts are ``decimal(18,2)``. Sums stay decimal (``decimal(28,2)``), so they
do not depend on row order and give the same answer on any cluster layout.
Means are rendered in whole dollars, halves rounded away from zero. Dividing two
decimals in Spark rounds the quotient to a fixed scale first, which can round a
value a hair below ``k + 0.5`` up to ``k + 0.5`` on very large groups; the
rounded mean is therefore computed with an exact integer quotient instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero, as ``bigint``.

    ``total`` is an exact decimal sum and ``count`` the number of values
    summed. The result is null when ``count`` is zero (the mean of nothing).
    With ``a = |total|`` the rounded mean is ``floor((2a + count) / (2count))``,
    and the floor of a non-negative decimal quotient is exact when taken as
    ``(x - x mod y) / y``.
    """
    numerator = F.abs(total) * 2 + count
    denominator = count * 2
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return F.when(count > 0, F.when(total < 0, -quotient).otherwise(quotient))


def whole_number(amount: Column) -> Column:
    """A decimal amount rounded to whole dollars, halves away from zero, as ``bigint``."""
    return F.round(amount, 0).cast("long")


def whole_number_text(amount: Column) -> Column:
    """Whole-dollar rendering for reports: plain digits, ``-`` if negative, empty if null."""
    return F.coalesce(whole_number(amount).cast("string"), F.lit(""))
