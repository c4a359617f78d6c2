"""Exact decimal arithmetic for money figures.

Spark's decimal ``avg`` and ``/`` round their result to a fixed scale before
any later ``round(…, 2)``, so a half-cent boundary can be crossed twice.  The
helpers here divide exactly and round once, halves away from zero, which is
how the bank's figures are defined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded once to ``scale`` decimals, halves away from zero.

    Exact for decimal and integer inputs: with ``x = 2·|num|·10^scale + |den|``
    and ``y = 2·|den|`` the rounded magnitude is ``floor(x / y)``.  Spark's
    decimal division rounds ``x / y`` at six or more decimals, which can only
    push the floor up by one; multiplying back detects and undoes that.
    Returns ``decimal(38, scale)``; null when ``den`` is 0 or an input is null.
    """
    a = F.abs(num)
    b = F.abs(den)
    x = a * F.lit(2 * 10 ** scale) + b
    y = b * F.lit(2)
    q0 = F.floor(F.try_divide(x, y))
    q = q0 - F.when(q0 * y > x, 1).otherwise(0)
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    value = (sign * q).cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(den != 0, value.cast(f"decimal(38,{scale})"))


def avg2(col: str | Column) -> Column:
    """Aggregate: the average of the non-null values, rounded once to 2 decimals.

    Null when the group has no non-null value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return rounded_ratio(F.sum(c), F.count(c))


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 · part / whole`` rounded once, halves away from zero."""
    return rounded_ratio(part * F.lit(100), whole, scale)


def money(col: str | Column, precision: int = 24) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},2)")

