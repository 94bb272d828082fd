"""Exact money arithmetic.

Amounts are decimal(10,2). Sums widen to decimal(20,2). Means and ratios are
rounded half-up exactly, in integer cents, because Spark's decimal division
rounds to a fixed scale first and would round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptally.sources.schemas import MONEY, SUM_MONEY

WHOLE = "decimal(38,0)"


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def amount(col: str | Column) -> Column:
    """A money column with NULL counted as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, zero())


def total(col: str | Column) -> Column:
    """Sum of a money column, NULLs as 0, as decimal(20,2); 0 over no rows."""
    return F.coalesce(F.sum(amount(col)), F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY)


def cents(col: Column) -> Column:
    """An amount with two decimals as whole cents."""
    return (col * 100).cast(WHOLE)


def div_half_up(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, on whole numbers, exactly."""
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    a = F.abs(n) * 2 + F.abs(d)
    m = F.abs(d) * 2
    q = ((a - F.pmod(a, m)) / m).cast(WHOLE)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d == 0, F.lit(None)).otherwise(q * sign).cast(WHOLE)


def mean_half_up(sum_amount: Column, count: Column, dtype: str = "decimal(14,2)") -> Column:
    """Mean of amounts rounded half-up to cents; 0 when the count is 0."""
    q = div_half_up(cents(sum_amount), count)
    return F.when(count == 0, F.lit(0)).otherwise(q / 100).cast(dtype)


def margin_pct(profit: Column, revenue: Column) -> Column:
    """100 * profit / revenue rounded half-up to two places when revenue > 0, else 0."""
    pct = div_half_up(cents(profit) * 10000, cents(revenue))
    return F.when(revenue > 0, (pct / 100).cast("double")).otherwise(F.lit(0.0))
