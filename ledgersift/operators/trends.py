"""Fraud and volume trends by segment and time, computed from pre-aggregated transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions import clock, money
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_confirmed_fraud, is_labelled, is_success
from ledgersift.schema import AMOUNT, MONEY_TOTAL_TYPE

# Maps each dimension of the fraud breakdown to the flag column that marks its subtotal rows.
SEGMENTS = {
    "state": "all_states",
    "channel": "all_channels",
    "merchant_category": "all_categories",
}

PATTERN_ATTRIBUTES = (
    "account_type",
    "channel",
    "hour_band",
    "kyc_status",
    "merchant_category",
    "state",
)


def summarize_fraud_by_segment(df: DataFrame) -> DataFrame:
    """Aggregate fraud in labelled rows by state, channel and category, with all subtotals."""
    is_fraud = is_confirmed_fraud()
    partials_df = (
        df.filter(is_labelled())
        .groupBy(*SEGMENTS, F.when(is_fraud, F.col("customer_id")).alias("defrauded"))
        .agg(
            *_fraud_counts(),
            F.sum(F.when(is_fraud, F.col(AMOUNT))).alias("fraud_amount"),
        )
    )
    measures = {
        "n_rows": F.sum("n_rows"),
        "fraud_rows": F.sum("fraud_rows"),
        "fraud_customers": F.count_distinct("defrauded"),
        "fraud_amount": money.total_or_zero("fraud_amount"),
    }
    totals_df = partials_df.cube(*SEGMENTS).agg(
        *((F.grouping(column) == 1).alias(flag) for column, flag in SEGMENTS.items()),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return totals_df.select(*SEGMENTS.values(), *SEGMENTS, *measures, _fraud_rate())


def summarize_fraud_by_time_of_week(enriched_df: DataFrame) -> DataFrame:
    """Aggregate fraud and spikes by day of week and hour band."""
    grouped = enriched_df.groupBy("txn_day_of_week", "hour_band", "is_weekend")
    counts_df = grouped.agg(
        *_fraud_counts(), F.count_if("spike_flag").alias("spike_rows")
    )
    return counts_df.select("*", _fraud_rate())


def compute_channel_trend(df: DataFrame) -> DataFrame:
    """Compute monthly successful volume per channel, with growth, share and year-to-date total."""
    monthly_df = (
        df.filter(is_success() & all_not_null("transaction_date", AMOUNT))
        .groupBy(*clock.year_and_month(), "channel")
        .agg(money.total().alias("total_amount"))
    )
    total = F.col("total_amount")
    channel_window = Window.partitionBy("channel").orderBy(
        F.col("txn_year") * 12 + F.col("txn_month")
    )
    previous_total = F.max(total).over(channel_window.rangeBetween(-1, -1))
    month_total = F.sum(total).over(Window.partitionBy("txn_year", "txn_month"))
    year_to_date = F.sum(total).over(
        Window.partitionBy("channel", "txn_year").orderBy("txn_month")
    )
    return monthly_df.select(
        "*",
        previous_total.alias("previous_total"),
        money.ratio(total - previous_total, previous_total).alias("growth"),
        money.ratio(total, month_total).alias("month_share"),
        year_to_date.cast(MONEY_TOTAL_TYPE).alias("year_to_date"),
    )


def detect_fraud_surges(
    df: DataFrame, baseline_days: int = 28, factor: int = 3, min_rows: int = 3
) -> DataFrame:
    """Count fraud per channel and day, flagging counts far above the trailing daily mean."""
    daily_df = (
        df.filter(is_confirmed_fraud() & all_not_null("transaction_date"))
        .groupBy("channel", "transaction_date")
        .agg(F.count("*").alias("fraud_rows"))
    )
    daily_count = F.col("fraud_rows")
    channel_window = Window.partitionBy("channel").orderBy(
        F.unix_date("transaction_date")
    )
    trailing_count = F.coalesce(
        F.sum(daily_count).over(channel_window.rangeBetween(-baseline_days, -1)),
        F.lit(0),
    )
    is_surge = (daily_count >= min_rows) & (
        daily_count * baseline_days > trailing_count * factor
    )
    return daily_df.withColumns(
        {"baseline": trailing_count / baseline_days, "is_surge": is_surge}
    )


def find_fraud_patterns(
    df: DataFrame,
    min_lift: int = 2,
    min_fraud_rows: int = 5,
    min_fraud_percent: int = 1,
) -> DataFrame:
    """Find itemsets of attribute values that meet the minimum fraud support and lift.

    The attribute list is fixed, so a cube over the grouped counts covers every itemset exactly,
    without Apriori-style candidate generation. Thresholds are compared using integer arithmetic.
    """
    labelled_df = df.filter(is_labelled()).withColumn("hour_band", clock.hour_band())
    counts_df = labelled_df.groupBy(*PATTERN_ATTRIBUTES).agg(*_fraud_counts())
    items = {
        name: F.concat(F.lit(f"{name}="), F.upper(name)) for name in PATTERN_ATTRIBUTES
    }
    patterns_df = (
        counts_df.withColumns(items)
        .cube(*PATTERN_ATTRIBUTES)
        .agg(
            (len(items) - F.bit_count(F.grouping_id())).alias("n_items"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("fraud_rows").alias("fraud_rows"),
        )
        .withColumn("overall", labelled_df.agg(F.struct(*_fraud_counts())).scalar())
    )
    n_items = F.col("n_items")
    n_rows = F.col("n_rows")
    fraud_rows = F.col("fraud_rows")
    total_rows = F.col("overall.n_rows").cast("decimal(19,0)")
    total_fraud = F.col("overall.fraud_rows").cast("decimal(19,0)")
    has_no_null_item = (
        sum(F.col(name).isNotNull().cast("int") for name in items) == n_items
    )
    has_min_support = fraud_rows * 100 >= total_fraud * min_fraud_percent
    is_frequent = (fraud_rows >= min_fraud_rows) & has_min_support
    has_min_lift = fraud_rows * total_rows >= n_rows * total_fraud * min_lift
    return patterns_df.filter(
        (n_items > 0) & has_no_null_item & is_frequent & has_min_lift
    ).select(
        F.concat_ws(";", *items).alias("pattern_text"),
        n_items,
        n_rows,
        fraud_rows,
        money.ratio(fraud_rows * total_rows, n_rows * total_fraud).alias("lift"),
    )


def _fraud_counts() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count_if(is_confirmed_fraud()).alias("fraud_rows"),
    ]


def _fraud_rate() -> Column:
    return money.ratio(F.col("fraud_rows"), F.col("n_rows")).alias("fraud_rate")
