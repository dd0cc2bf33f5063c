"""Sums, ratios and rounding for monetary amounts.

Rounded values are computed as decimals and rounded half away from zero. As a double, a mean of exactly 1.005 is
stored slightly below the midpoint and would round down by a cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTIENT_SCALE = 18


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is not positive."""
    return F.when(
        denominator > 0,
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round the exact quotient of two monetary amounts to ``scale`` places (at most 6). Null for a zero denominator.

    Decimal division already rounds, and double rounding can push a value across the midpoint. Subtracting the
    remainder first avoids this by truncating the quotient to ``scale + 1`` places.
    """
    scaled = numerator.cast("decimal(28,2)") * 10 ** (scale + 1)
    divisor = F.nullif(denominator.cast("decimal(28,2)"), F.lit(0))
    truncated = ((scaled - scaled % divisor) / divisor).cast("decimal(30,0)")
    return F.round(truncated * F.lit(Decimal(1).scaleb(-scale - 1)), scale)


def precise_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two monetary amounts or counts to 18 decimal places, for use with ``rounded_mean``."""
    # Spark reduces the result scale as operand precision grows, so try narrow decimal types first.
    narrow_ratio = F.try_divide(
        numerator.try_cast("decimal(20,2)"), denominator.try_cast("decimal(20,2)")
    )
    wide_ratio = F.try_divide(numerator, denominator).try_cast(
        f"decimal(38,{QUOTIENT_SCALE})"
    )
    return F.coalesce(narrow_ratio, wide_ratio)


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """Return the mean of ``count`` precise ratios that sum to ``total``, rounded to ``scale`` places.

    The 18th decimal place carries the ratios' own rounding error. Rounding it off first restores a mean such as
    (1/3 + 1/3 + 1/3 + 0.02) / 4 to the exact midpoint.
    """
    return F.round(F.round(F.try_divide(total, count), QUOTIENT_SCALE - 1), scale)


def apply_share(share: Column, total: Column) -> Column:
    """Multiply a share with six decimal places by an exact total and round to cents."""
    # As with division, the narrow type preserves more of the result scale. Only extreme shares overflow it.
    narrow_product = F.round(share.try_cast("decimal(14,6)") * total, 2)
    return F.coalesce(narrow_product, F.round(F.try_multiply(share, total), 2))
