"""Detection of suspicious patterns in a customer's transaction history.

These operators use a ``Timeline`` or daily aggregates instead of per-customer self-joins, so the
cost stays linear even when the data is heavily skewed towards one customer.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY
from ledgersift.functions import clock, money, status
from ledgersift.functions.columns import holds, all_not_null
from ledgersift.functions.status import is_success
from ledgersift.operators import skew
from ledgersift.operators.records import (
    EVENT_ORDER,
    build_event_timeline,
    get_latest_records,
    filter_valid_events,
)
from ledgersift.operators.timeline import running_max, running_min
from ledgersift.schema import AMOUNT, MONEY_TOTAL_TYPE, RECORD_KEY
from ledgersift.sources.folders import stage

_CUSTOMER_DAY_KEY = ("customer_id", "transaction_date")


def compute_velocity(df: DataFrame) -> DataFrame:
    """For each event, compute the customer's trailing 1h and 24h counts and 24h total amount.

    Hot keys are pre-aggregated per second, which bounds their row count by the time range. These
    totals are windowed in weekly partitions that include the preceding day, then joined back.
    """
    event_second = F.col("event_second")
    events_df = filter_valid_events(df).select(
        *RECORD_KEY, "customer_id", event_second, AMOUNT
    )
    hot_keys = skew.find_hot_keys(df, ["customer_id"])
    hot_df, regular_df = (
        (None, events_df) if hot_keys is None else skew.split(events_df, hot_keys)
    )
    result_df = _with_trailing_totals(regular_df, ["customer_id"], F.lit(1))
    if hot_df is not None:
        per_second_df = hot_df.groupBy("customer_id", event_second).agg(
            F.count("*").alias("n"), money.total().alias(AMOUNT)
        )
        event_week, next_day_week = (
            F.floor(ts / clock.WEEK) for ts in (event_second, event_second + clock.DAY)
        )
        bucketed_df = per_second_df.withColumn(
            "week", F.explode(F.sequence(event_week, next_day_week))
        )
        windowed_df = _with_trailing_totals(
            bucketed_df, ["customer_id", "week"], F.col("n")
        )
        metrics_df = windowed_df.filter(F.col("week") == event_week).drop("week", "n")
        join_keys = ["customer_id", "event_second"]
        result_df = result_df.unionByName(
            skew.join_lookup(hot_df.drop(AMOUNT), metrics_df, join_keys)
        )
    event_time = clock.from_epoch_seconds(event_second).alias("event_time")
    return result_df.select(
        *RECORD_KEY, "customer_id", event_time, "count_1h", "count_24h", "amount_24h"
    )


def _with_trailing_totals(
    events_df: DataFrame, partition_keys: list[str], weight: Column
) -> DataFrame:
    """Replace the amount column with velocity metrics, each the difference of two running sums.

    A sliding window frame would re-aggregate a high-volume customer's entire day for every row.
    """
    time_window = Window.partitionBy(*partition_keys).orderBy("event_second")

    def trailing_sum(seconds: int, value: Column) -> Column:
        current_sum, lagged_sum = (
            F.zeroifnull(
                F.sum(value).over(
                    time_window.rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for end in (Window.currentRow, -seconds)
        )
        return current_sum - lagged_sum

    metrics = {
        "count_1h": trailing_sum(clock.HOUR, weight),
        "count_24h": trailing_sum(clock.DAY, weight),
        "amount_24h": trailing_sum(clock.DAY, F.col(AMOUNT)).cast(MONEY_TOTAL_TYPE),
    }
    return events_df.withColumns(metrics).drop(AMOUNT)


def detect_baseline_spikes(
    df: DataFrame, baseline_days: int = 30, factor: int = 3, min_rows: int = 3
) -> DataFrame:
    """Find amounts above ``factor`` times the mean of the customer's recent successful payments."""
    payments_df = df.filter(all_not_null(*_CUSTOMER_DAY_KEY) & (F.col(AMOUNT) > 0))
    daily_df = payments_df.groupBy(*_CUSTOMER_DAY_KEY).agg(
        F.count_if(is_success()).alias("n"),
        F.sum(F.when(is_success(), F.col(AMOUNT))).alias("total"),
        F.max(AMOUNT).alias("peak"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("transaction_date")
    )
    baseline_window = customer_window.rangeBetween(-baseline_days, -1)
    n = F.col("baseline_rows")
    total = F.col("baseline_total")

    def is_spike(amount_column: str) -> Column:
        return (n >= min_rows) & (F.col(amount_column) * n > total * factor)

    baselines_df = daily_df.withColumns(
        {
            "baseline_rows": F.sum("n").over(baseline_window),
            "baseline_total": F.sum("total").over(baseline_window),
        }
    )
    spike_days_df = baselines_df.filter(is_spike("peak")).select(
        *_CUSTOMER_DAY_KEY, n, total
    )
    mean = money.ratio(total, n)
    return (
        skew.join_lookup(payments_df, spike_days_df, _CUSTOMER_DAY_KEY)
        .filter(is_spike(AMOUNT))
        .select(*RECORD_KEY, *_CUSTOMER_DAY_KEY, AMOUNT, n, mean.alias("baseline_mean"))
        .withColumn("ratio", money.ratio(F.col(AMOUNT), F.col("baseline_mean")))
    )


def detect_rapid_state_changes(
    records_df: DataFrame, within_seconds: int = clock.HOUR
) -> DataFrame:
    """Find transactions made shortly after the customer's previous one but in a different state."""
    timeline = build_event_timeline(
        records_df, ["state"], all_not_null("state"), order=[*EVENT_ORDER, "state"]
    )
    transitions = timeline.previous(
        previous_transaction_id="transaction_id",
        previous_state="state",
        previous_second="event_second",
    )
    gap = F.col("event_second") - F.col("previous_second")
    state_changed = F.upper("state") != F.upper("previous_state")
    return transitions.rows.filter(state_changed & (gap <= within_seconds)).select(
        "transaction_id",
        "customer_id",
        clock.from_epoch_seconds("event_second").alias("event_time"),
        "state",
        "previous_transaction_id",
        "previous_state",
        gap.alias("gap_seconds"),
    )


def detect_success_after_failures(
    records_df: DataFrame, within_seconds: int = 1800, min_attempts: int = 3
) -> DataFrame:
    """Find successful transactions that directly follow a run of recent consecutive failures.

    Each failure is tagged with the next non-failed row, then failures are grouped by that row.
    """
    is_failed = F.col("failed")
    status_flags = [
        holds(status.has_status("FAILED")).alias("failed"),
        is_success().alias("ok"),
    ]
    outcome = F.struct(*EVENT_ORDER, "ok", AMOUNT, "is_fraud")
    timeline = build_event_timeline(
        records_df, [*status_flags, AMOUNT, "is_fraud"]
    ).from_here(end=running_min(F.when(~is_failed, outcome)))
    is_recent = F.col("end.event_second") - F.col("event_second") <= within_seconds
    return (
        timeline.rows.filter(is_failed & F.col("end.ok") & is_recent)
        .groupBy("customer_id", "end")
        .agg(
            F.count("*").alias("failed_attempts"),
            F.min("event_second").alias("first_second"),
        )
        .filter(F.col("failed_attempts") >= min_attempts)
        .select(
            "end.transaction_id",
            "customer_id",
            clock.from_epoch_seconds("end.event_second").alias("event_time"),
            f"end.{AMOUNT}",
            "end.is_fraud",
            "failed_attempts",
            clock.from_epoch_seconds("first_second").alias("first_failure_time"),
        )
    )


def detect_split_payments(
    records_df: DataFrame,
    min_amount: Decimal = Decimal("40000"),
    limit: Decimal = DEFAULT_RISK_POLICY.amount_limit,
    min_payments: int = 2,
) -> DataFrame:
    """Find days when a customer made several same-direction payments at or just under the limit."""
    is_near_limit = (
        F.col(AMOUNT).between(min_amount, limit)
        & is_success()
        & all_not_null(*_CUSTOMER_DAY_KEY)
        & status.has_direction("DEBIT", "CREDIT")
    )
    direction = F.upper("transaction_direction").alias("transaction_direction")
    columns = [*_CUSTOMER_DAY_KEY, direction, AMOUNT, "channel", "is_fraud"]
    near_limit_df = get_latest_records(records_df, columns, is_near_limit)
    daily_df = near_limit_df.groupBy(*_CUSTOMER_DAY_KEY, "transaction_direction").agg(
        F.count("*").alias("n_payments"),
        money.total().alias("total_amount"),
        F.count_distinct("channel").alias("n_channels"),
        F.count_if(status.is_confirmed_fraud()).alias("fraud_rows"),
    )
    return daily_df.filter(F.col("n_payments") >= min_payments)


def detect_reactivations(df: DataFrame, min_idle_days: int = 90) -> DataFrame:
    """Find days on which a dormant account became active again, with its largest prior amount."""
    daily_df = (
        df.filter(is_success() & all_not_null(*_CUSTOMER_DAY_KEY))
        .groupBy(*_CUSTOMER_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            money.total().alias("day_amount"),
            F.max(AMOUNT).alias("peak"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_date = F.lag("transaction_date").over(customer_window)
    return daily_df.select(
        *_CUSTOMER_DAY_KEY,
        previous_date.alias("previous_date"),
        F.date_diff("transaction_date", previous_date).alias("idle_days"),
        "n_rows",
        "day_amount",
        F.max("peak").over(preceding_window).alias("earlier_max_amount"),
    ).filter(F.col("idle_days") >= min_idle_days)


def detect_new_devices(df: DataFrame, min_history_days: int = 30) -> DataFrame:
    """Return first-day activity on new devices for customers with an established device history."""
    device_key = ["customer_id", "device_id"]
    daily_df = (
        df.filter(all_not_null(*device_key, "transaction_date"))
        .groupBy(*device_key, F.col("transaction_date").alias("first_date"))
        .agg(
            F.count("*").alias("n_rows"),
            money.total_or_zero().alias("total_amount"),
            F.count_if(status.is_confirmed_fraud()).alias("fraud_rows"),
        )
    )
    first_day = F.min(F.struct("first_date", "n_rows", "total_amount", "fraud_rows"))
    first_seen_df = (
        daily_df.groupBy(*device_key)
        .agg(first_day.alias("day"))
        .select(*device_key, "day.*")
    )
    first_seen_df = stage(first_seen_df, "device_debuts")
    customers_df = first_seen_df.groupBy("customer_id").agg(
        F.min("first_date").alias("known_since")
    )
    joined_df = skew.join_lookup(first_seen_df, customers_df, ["customer_id"])
    return joined_df.filter(
        F.date_diff("first_date", "known_since") >= min_history_days
    )


def detect_double_charges(
    records_df: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Find debits made shortly after one with the same customer, amount, channel and category."""
    match_columns = [AMOUNT, "channel", "merchant_category"]
    timeline = build_event_timeline(
        records_df,
        match_columns,
        keep=status.is_successful_debit() & (F.col(AMOUNT) > 0),
        key=["customer_id", *match_columns],
    ).previous(previous_transaction_id="transaction_id", previous_second="event_second")
    gap = F.col("event_second") - F.col("previous_second")
    return timeline.rows.filter(gap <= within_seconds).select(
        "transaction_id",
        "customer_id",
        AMOUNT,
        "previous_transaction_id",
        gap.alias("gap_seconds"),
    )


def match_reversals(
    records_df: DataFrame, within_seconds: int = clock.WEEK
) -> DataFrame:
    """Match each reversal to the customer's latest successful debit of that amount, if recent."""
    has_reversed_status = status.has_status("REVERSED")
    is_reversal = F.col("is_reversal")
    timeline = build_event_timeline(
        records_df,
        [AMOUNT, has_reversed_status.alias("is_reversal")],
        keep=has_reversed_status
        | (status.is_successful_debit() & all_not_null(AMOUNT)),
        key=["customer_id", AMOUNT],
        order=["event_second"],
    ).so_far(debit=running_max(F.when(~is_reversal, F.struct(*EVENT_ORDER))))
    gap = F.col("event_second") - F.col("debit.event_second")
    is_recent = gap <= within_seconds
    return timeline.rows.filter(is_reversal).select(
        "transaction_id",
        "customer_id",
        AMOUNT,
        F.when(is_recent, F.col("debit.transaction_id")).alias(
            "original_transaction_id"
        ),
        F.when(is_recent, gap).alias("gap_seconds"),
    )
