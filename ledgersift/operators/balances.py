"""Account balances over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions import clock
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import has_direction, is_success
from ledgersift.operators.records import EVENT_ORDER, build_event_timeline
from ledgersift.schema import AMOUNT, HISTORY_ORDER, MONEY_TYPE


def find_continuity_breaks(records_df: DataFrame) -> DataFrame:
    """Find successful transactions whose balance is not the previous balance plus the signed amount."""
    amount = F.when(is_success(), F.col(AMOUNT))
    signed_amount = F.when(has_direction("CREDIT"), amount).when(
        has_direction("DEBIT"), -amount
    )
    timeline = build_event_timeline(
        records_df,
        [signed_amount.alias("movement"), "account_balance"],
        order=[*EVENT_ORDER, "account_balance"],
    ).previous(previous_balance="account_balance")
    expected = F.col("previous_balance") + F.col("movement")
    difference = F.col("account_balance") - expected
    return timeline.rows.filter(difference != 0).select(
        "transaction_id",
        "customer_id",
        "previous_balance",
        expected.alias("expected_balance"),
        "account_balance",
        difference.alias("difference"),
    )


def compute_average_daily_balance(
    df: DataFrame,
    start_date: date,
    end_date: date,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
) -> DataFrame:
    """Compute the mean closing balance and days below the limit per customer and month in a period.

    A closing balance is carried forward until the next day with a transaction. Weighting it by the
    days it covers in each month avoids exploding to one row per customer and day.
    """
    day = F.col("transaction_date")
    closing_balances_df = (
        df.filter(
            all_not_null("customer_id", "account_balance") & (day <= F.lit(end_date))
        )
        .groupBy("customer_id", F.greatest(day, F.lit(start_date)).alias("since"))
        .agg(F.max_by("account_balance", F.struct(*HISTORY_ORDER)).alias("balance"))
    )
    next_date = F.lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    intervals_df = closing_balances_df.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), F.lit(end_date))
    )

    first_month = clock.month_index("since")
    last_month = clock.month_index("until")
    month_start = F.add_months(F.trunc("since", "month"), F.col("months_on"))
    overlap_start = F.greatest("since", "month_start")
    overlap_end = F.least("until", F.last_day("month_start"))
    monthly_intervals_df = (
        intervals_df.withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), last_month - first_month))
        )
        .withColumn("month_start", month_start)
        .withColumn("days", F.date_diff(overlap_end, overlap_start) + 1)
    )
    weighted_mean = F.sum(F.col("balance") * F.col("days")) / F.sum("days")
    low_days = F.when(F.col("balance") < policy.balance_limit, F.col("days")).otherwise(
        0
    )
    return monthly_intervals_df.groupBy("customer_id", "month_start").agg(
        F.sum("days").cast("int").alias("n_days"),
        F.round(weighted_mean, 2).cast(MONEY_TYPE).alias("avg_daily_balance"),
        F.sum(low_days).cast("int").alias("low_days"),
    )
