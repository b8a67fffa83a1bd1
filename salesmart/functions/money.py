"""Money and ratio rules.

Amounts stay exact decimals inside every job. Reports round only at the end:
half away from zero for the SQL-style reports, half to even for the chart
tables, and turn the rounded value into a double for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(22, 2)


def sum_or_zero(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0.00 when there is no value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast(TOTAL))


def percent(part: Column, whole: Column) -> Column:
    """100 x part / whole of two amounts; null when whole is zero or either side is null.

    Sums of sums are typed so wide that a quotient would keep few decimals and
    be rounded twice; amounts fit TOTAL.
    """
    return F.try_divide(part.cast(TOTAL) * F.lit(100), whole.cast(TOTAL))


def mean(total: Column, count: Column) -> Column:
    """total / count with enough decimals to be rounded once; null when there is nothing to count."""
    return F.try_divide(total.cast(TOTAL), count.cast("decimal(15,0)"))


def divide_or_zero(part: Column, whole: Column) -> Column:
    """part / whole, but 0 when whole is zero or missing (dashboard rule).

    A missing numerator over a valid divisor stays missing.
    """
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.try_divide(part, whole).cast("double")
    )


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round an exact value half away from zero, as a double."""
    return F.round(c, places).cast("double")


def round_half_even(c: Column, places: int = 1) -> Column:
    """Round an exact value with exact halves to the even neighbour, as a double."""
    return F.bround(c, places).cast("double")
