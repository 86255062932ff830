"""Exact decimal arithmetic for monetary amounts, means and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def ratio(
    numerator: Column, denominator: Column, result_type: str = TOTAL_TYPE
) -> Column:
    """Divide and round half away from zero to two decimals; null if the denominator is zero.

    Decimal division and ``avg`` already round their result, and double rounding can be off by a
    cent. Truncating the quotient to three decimals keeps all the precision that rounding needs.
    """
    thousandths = F.call_function(
        "div", numerator * F.lit(Decimal(1000)), F.when(denominator != 0, denominator)
    )
    return F.round(thousandths * F.lit(Decimal("0.001")), 2).cast(result_type)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimals."""
    return ratio(part * 100, whole)


def rounded_mean(column: str) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded to two decimals."""
    return ratio(F.sum(column), F.count(column), AMOUNT_TYPE)


def total(column: str | Column) -> Column:
    """Aggregate function: sum amounts as ``TOTAL_TYPE`` so repeated sums do not widen the type."""
    return F.sum(column).cast(TOTAL_TYPE)


def or_zero(column: str) -> Column:
    """Replace nulls in a numeric column with zero, preserving the column name."""
    return F.coalesce(column, F.lit(0)).alias(column)
