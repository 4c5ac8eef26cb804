"""Exact arithmetic on amounts. Results are decimals, with halves rounded away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.config import USD_RATE
from ledgersift.schema import AMOUNT, MONEY_TYPE, MONEY_TOTAL_TYPE


def total(amount: Column | str = AMOUNT) -> Column:
    """Return the sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def total_or_zero(amount: Column | str = AMOUNT) -> Column:
    """Return the sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def mean(amount: Column | str = AMOUNT) -> Column:
    """Return the mean amount, rounded to the cent.

    ``avg`` keeps only six decimal places, which can shift the result by a cent in large groups.
    """
    return F.round(F.try_divide(F.sum(amount), F.count(amount)), 2).cast(MONEY_TYPE)


def amount_in_cents() -> Column:
    """Convert the amount to integer cents."""
    return (F.col(AMOUNT) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def amount_in_usd(rate: Decimal = USD_RATE) -> Column:
    """Convert the amount to USD at a fixed exchange rate."""
    return F.round(F.col(AMOUNT) * F.lit(rate), 2).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
