"""Reconciliation of the two legs of a transfer: the payer's debit and the payee's credit.

Legs share no transfer id, so they are matched on payer, payee and amount. Legs with the same key
are matched by their daily counts rather than paired individually.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions import clock, money
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import has_direction, is_success
from ledgersift.operators.networks import PAYEE, PAYER, is_between_two
from ledgersift.operators.records import get_latest_records
from ledgersift.schema import AMOUNT

# Allowed lags in days from a debit to its credit, in the order in which matches are tried.
BOOKING_LAGS = {"same_day": 0, "next_day": 1, "day_before": -1}


def reconcile(records: DataFrame) -> DataFrame:
    """Match the bank's same-day debits and credits, returning monthly matched and unmatched totals."""
    return _match_legs_by_month(_get_bank_legs(records), {"matched": 0})


def reconcile_with_clearing(records: DataFrame, clearing: DataFrame) -> DataFrame:
    """Reconcile the combined bank and clearing system legs by month, allowing for ``BOOKING_LAGS``.

    A match counts in the month of its debit. Clearing system legs are deduplicated.
    """
    clearing_legs = (
        clearing.filter(_is_leg())
        .select("leg_id", *_leg_columns())
        .distinct()
        .drop("leg_id")
    )
    return _match_legs_by_month(
        _get_bank_legs(records).unionByName(clearing_legs), BOOKING_LAGS
    )


def _is_leg() -> Column:
    return (
        has_direction("DEBIT", "CREDIT")
        & is_between_two()
        & all_not_null("transaction_date")
    )


def _leg_columns() -> list[Column | str]:
    is_debit = has_direction("DEBIT")
    parties = F.when(is_debit, F.array(PAYER, PAYEE)).otherwise(F.array(PAYEE, PAYER))
    return [
        parties.alias("parties"),
        "transaction_date",
        AMOUNT,
        is_debit.alias("is_debit"),
    ]


def _get_bank_legs(records: DataFrame) -> DataFrame:
    return get_latest_records(records, _leg_columns(), is_success() & _is_leg()).drop(
        "transaction_id"
    )


def _match_legs_by_month(legs: DataFrame, lags: dict[str, int]) -> DataFrame:
    """Match each leg at most once, trying ``lags`` (-1, 0 or 1 days) in order, and total by month."""
    day, debits, credits = map(F.col, ["transaction_date", "debit_only", "credit_only"])
    daily_counts = legs.groupBy("parties", AMOUNT, day).agg(
        F.count_if("is_debit").alias("debit_only"),
        F.count_if(~F.col("is_debit")).alias("credit_only"),
    )
    # Each window partition has at most one row per day, however many legs share its key.
    window = Window.partitionBy("parties", AMOUNT).orderBy(day)

    def get_count_at_offset(count: Column, offset: int) -> Column:
        is_target_day = F.lead(day, offset).over(window) == F.date_add(day, offset)
        return (
            F.when(is_target_day, F.lead(count, offset).over(window)).otherwise(0)
            if offset
            else count
        )

    for match_type, lag in lags.items():
        daily_counts = daily_counts.withColumn(
            match_type, F.least(debits, get_count_at_offset(credits, lag))
        )
        daily_counts = daily_counts.withColumn("debit_only", debits - F.col(match_type))
        daily_counts = daily_counts.withColumn(
            "credit_only", credits - get_count_at_offset(F.col(match_type), -lag)
        )
    match_types = [*lags, "debit_only", "credit_only"]
    return daily_counts.groupBy(*clock.year_and_month()).agg(
        *(F.sum(match_type).alias(f"n_{match_type}") for match_type in match_types),
        *(
            money.total(F.col(match_type) * F.col(AMOUNT)).alias(f"{match_type}_amount")
            for match_type in match_types
        ),
    )
