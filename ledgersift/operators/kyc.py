"""Know Your Customer (KYC) status history, derived from each customer's transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions import money, risk
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_success
from ledgersift.operators.skew import join_lookup
from ledgersift.operators.timeline import Timeline, running_sum
from ledgersift.schema import AMOUNT, HISTORY_ORDER


def build_status_periods(rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a status, valid until the next run starts."""
    is_period_start = ~F.col("kyc_status").eqNullSafe(F.col("status_before"))
    numbered = (
        Timeline.of(
            rows,
            ["customer_id"],
            [*HISTORY_ORDER, "kyc_status"],
            _get_status_observations,
        )
        .previous(status_before="kyc_status")
        .so_far(own_period=running_sum(is_period_start.cast("int")))
        .rows
    )
    # Also assign each period's first row to the previous period. This supplies its end date
    # without another window over all of a customer's periods.
    row_period = F.col("own_period").cast("int")
    periods = F.when(
        is_period_start & (row_period > 1), F.array(row_period, row_period - 1)
    ).otherwise(F.array(row_period))
    is_in_period = F.col("period_no") == row_period
    valid_to = F.min(F.when(~is_in_period, F.col("transaction_date")))
    status = F.when(is_in_period, F.col("kyc_status")).otherwise(F.col("status_before"))
    return (
        numbered.withColumn("period_no", F.explode(periods))
        .groupBy("customer_id", "period_no", status.alias("kyc_status"))
        .agg(
            F.min("transaction_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.count_if(is_in_period).alias("n_rows"),
        )
    )


def compute_unverified_exposure(
    rows: DataFrame, as_of: date, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Aggregate each currently unverified customer's transactions since they were last verified.

    Verified rows, the vast majority, are reduced to one sort key per customer before the shuffle.
    """
    observations = _get_status_observations(rows)
    sort_key = F.struct(*HISTORY_ORDER)
    is_verified = F.col("kyc_status") == risk.VERIFIED
    last_verified = (
        observations.filter(is_verified)
        .groupBy("customer_id")
        .agg(F.max(sort_key).alias("last"))
    )
    unverified = join_lookup(
        observations.filter(~is_verified), last_verified, ["customer_id"], "left"
    )
    unverified_since = F.min("transaction_date")
    is_high_amount = risk.factor_flags(policy)["high_amount"]
    return (
        unverified.filter(F.isnull("last") | (sort_key > F.col("last")))
        .groupBy("customer_id")
        .agg(
            F.max_by("kyc_status", sort_key).alias("kyc_status"),
            unverified_since.alias("unverified_since"),
            F.date_diff(F.lit(as_of), unverified_since).alias("days_unverified"),
            F.count_if(is_success()).alias("success_rows"),
            money.total_or_zero(F.when(is_success(), F.col(AMOUNT))).alias(
                "success_amount"
            ),
            F.count_if(is_success() & is_high_amount).alias("high_amount_rows"),
        )
    )


def _get_status_observations(rows: DataFrame) -> DataFrame:
    observations = rows.filter(
        all_not_null("customer_id", "transaction_date", "kyc_status")
    )
    return observations.withColumn("kyc_status", F.upper("kyc_status"))
