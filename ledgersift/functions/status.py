"""Transaction predicates. String matching is case-insensitive and does not trim whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_status(*statuses: str) -> Column:
    """Return whether the status is in ``statuses``, which must be uppercase."""
    return F.upper("transaction_status").isin(*statuses)


def has_direction(*directions: str) -> Column:
    """Return whether the direction is in ``directions``, which must be uppercase."""
    return F.upper("transaction_direction").isin(*directions)


def is_success() -> Column:
    """Return whether the transaction succeeded."""
    return has_status("SUCCESS")


def is_successful_debit() -> Column:
    """Return whether the transaction is a successful debit."""
    return is_success() & has_direction("DEBIT")


def is_confirmed_fraud() -> Column:
    """Return whether the source labels the row as fraud."""
    return F.col("is_fraud") == 1


def is_labelled() -> Column:
    """Return whether the fraud label is valid (0 or 1)."""
    return F.col("is_fraud").isin(0, 1)
