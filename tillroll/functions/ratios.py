"""Ratios that are NULL instead of failing when the divisor is zero or NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_RATIO_TYPE = "decimal(38,8)"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_ratio(amount: Column, count: Column) -> Column:
    """Decimal amount per unit, rounded half up to 8 decimals; NULL on a zero count."""
    exact = F.try_divide(amount, F.nullif(count, F.lit(0)))
    return F.round(exact, 8).cast(MONEY_RATIO_TYPE)
