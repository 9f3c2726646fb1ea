"""Column expressions for monetary amounts. Sums and means use exact arithmetic; only ratios are floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from reliefledger.schemas import MONEY, MONEY_TOTAL

# Size category labels and the inclusive lower bounds for Medium and Large.
SIZE_LABELS = ("Small", "Medium", "Large")
MEDIUM_AMOUNT = 10_000
LARGE_AMOUNT = 100_000


def amount_category(amount: Column) -> Column:
    """Return the size category of an amount. Zero and negative amounts are Small; null returns null."""
    small, medium, large = SIZE_LABELS
    return (
        when(amount < MEDIUM_AMOUNT, small)
        .when(amount < LARGE_AMOUNT, medium)
        .when(amount.isNotNull(), large)
    )


def is_large_project(amount: Column) -> Column:
    """Return true above ``LARGE_AMOUNT``. An amount equal to the threshold is categorized as Large but not flagged."""
    return amount > LARGE_AMOUNT


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def sum_or_null(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, treating nulls as 0."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * Decimal("0.01")).cast(MONEY)


def mean_to_cents(amount: Column | str) -> Column:
    """Average the non-null amounts in a group, rounding with ``divide_to_cents``."""
    return divide_to_cents(F.sum(amount), F.count(amount))


def divide_to_cents(total: Column, count: Column) -> Column:
    """Divide ``total`` by ``count`` and round once to cents, half away from zero. Return null if ``count`` is 0.

    Spark's ``avg`` rounds to six decimal places first, so a mean just below half a cent can end up
    rounded up. Integer division avoids this double rounding.
    """
    cents = total * 100
    numerator = cents * 2 + when(cents < 0, -count).otherwise(count)
    return when(count > 0, from_cents(call_function("div", numerator, count * 2)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
