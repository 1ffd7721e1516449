"""Sums and ratios that handle division by zero and are independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
# Wide enough for monetary totals, narrow enough to multiply by a weight without precision loss.
MONEY_TOTAL = "decimal(28,2)"
_OPERAND_TYPE = "decimal(29,8)"


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a decimal amount to two places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY_TOTAL)


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int, factor: int = 1
) -> Column:
    """Return ``factor * dividend / divisor`` to ``scale`` decimals, or null for a zero divisor.

    Ties round away from zero. The exact remainder determines the last digit to avoid double
    rounding, since a double or decimal quotient has already been rounded once.
    """
    numerator = as_column(dividend).cast(_OPERAND_TYPE) * (factor * 10**scale)
    denominator = as_column(divisor).cast(_OPERAND_TYPE)
    remainder = F.try_mod(numerator, denominator)
    quotient = F.try_divide(numerator - remainder, denominator).cast("double")
    carry = F.when(
        F.abs(remainder) * 2 >= F.abs(denominator),
        F.signum(numerator) * F.signum(denominator),
    )
    return (quotient + F.coalesce(carry, F.lit(0.0))) / 10**scale


def percentage(part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total`` to ``scale`` decimals, or null for a zero total."""
    return rounded_ratio(part, total, scale, factor=100)
