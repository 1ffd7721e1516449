"""Marketing KPI expressions. Each ratio is null if an operand is null or the divisor is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.columns import ColumnOrName, as_column
from touchledger.functions.numbers import percentage, rounded_ratio

BREAK_EVEN_ROAS = 1
TARGET_ROAS = 2


def cpc(spend: ColumnOrName, clicks: ColumnOrName) -> Column:
    """Return cost per click, rounded to four decimal places."""
    return rounded_ratio(spend, clicks, 4)


def ctr(clicks: ColumnOrName, impressions: ColumnOrName) -> Column:
    """Return click-through rate as a percentage, rounded to four decimal places."""
    return percentage(clicks, impressions, 4)


def roas(revenue: ColumnOrName, spend: ColumnOrName) -> Column:
    """Compute return on ad spend, rounded to three decimal places."""
    return rounded_ratio(revenue, spend, 3)


def cac(spend: ColumnOrName, conversions: ColumnOrName) -> Column:
    """Return customer acquisition cost, rounded to two decimal places."""
    return rounded_ratio(spend, conversions, 2)


def conversion_rate(conversions: ColumnOrName, clicks: ColumnOrName) -> Column:
    """Return conversions as a percentage of clicks, rounded to three decimal places."""
    return percentage(conversions, clicks, 3)


def average_order_value(revenue: ColumnOrName) -> Column:
    """Aggregate non-null revenue into its mean, rounded to two decimal places."""
    return rounded_ratio(F.sum(revenue), F.count(revenue), 2)


def roas_band(
    actual_roas: ColumnOrName,
    spend: ColumnOrName,
    target: float = TARGET_ROAS,
    break_even: float = BREAK_EVEN_ROAS,
) -> Column:
    """Classify ROAS as ``no_spend``, ``target``, ``break_even`` or ``below``."""
    actual_roas = as_column(actual_roas)
    return (
        F.when(as_column(spend) == 0, "no_spend")
        .when(actual_roas >= target, "target")
        .when(actual_roas >= break_even, "break_even")
        .otherwise("below")
    )
