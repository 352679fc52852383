"""Money arithmetic that gives the same answer on every engine.

Prices and amounts are stored as doubles, but sums and means are taken over
``decimal(24,6)`` so that the order of addition cannot change a result and
rounding half away from zero at a given number of places is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"


def money(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def exact_sum(col: str | Column) -> Column:
    """Sum of a money column without floating-point drift, returned as double."""
    return F.sum(money(col)).cast("double")


def rounded_mean(col: str | Column, places: int) -> Column:
    """Mean of a money column, rounded half away from zero; null when no value."""
    return F.round(F.avg(money(col)), places).cast("double")


def exact_mean(col: str | Column) -> Column:
    return F.avg(money(col)).cast("double")


def rounded_ratio_pct(num: Column, den: Column, places: int) -> Column:
    """(num - den) / den x 100, rounded half away from zero; null when den is null or 0."""
    # Whole millionths on both sides: the quotient is rounded once, by adding half the divisor.
    n = (num.cast(MONEY) * 1_000_000).cast("decimal(24,0)")
    d = (den.cast(MONEY) * 1_000_000).cast("decimal(24,0)")
    scaled = F.abs(n - d) * F.lit(2 * 10 ** (places + 2)).cast("decimal(10,0)") + F.abs(d)
    whole = F.call_function("div", scaled, F.abs(d) * 2)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(
        F.signum(n - d) * F.signum(d) * whole / 10 ** places).cast("double")


def monthly_payment(loan: Column, annual_rate_pct: Column, years: Column) -> Column:
    """Level payment repaying ``loan`` over ``years`` x 12 months at ``annual_rate_pct`` / 1200 a month."""
    n = years * 12
    r = annual_rate_pct / 1200.0
    pay = F.when(r == 0, loan / n).otherwise(loan * r / (1 - F.pow(1 + r, -n)))
    bad = loan.isNull() | annual_rate_pct.isNull() | years.isNull() | (years <= 0)
    return F.when(bad, F.lit(None).cast("double")).otherwise(pay)
