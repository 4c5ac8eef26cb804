"""Monthly totals and customer risk profiles built from clean transactions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions import clock, money, risk
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_confirmed_fraud
from ledgersift.operators.ranking import top
from ledgersift.schema import AMOUNT

MONTHLY_KEY = ("txn_year", "txn_month", "channel", "transaction_direction")

UNRATED = "NONE"


def monthly_grouping_columns() -> list[Column]:
    """Return the grouping expressions for ``MONTHLY_KEY``."""
    direction = F.upper("transaction_direction").alias("transaction_direction")
    return [*clock.year_and_month(), F.col("channel"), direction]


def monthly_summary(clean_df: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by month, channel and direction.

    ``total_count`` counts non-null amounts, not rows, and ``fraud_count`` sums the raw label.
    """
    return clean_df.groupBy(*monthly_grouping_columns()).agg(
        money.total().alias("total_amount"),
        F.count(AMOUNT).alias("total_count"),
        money.mean().alias("average_amount"),
        F.max(AMOUNT).alias("max_amount"),
        F.sum("is_fraud").try_cast("int").alias("fraud_count"),
    )


def customer_aggregations(*names: str) -> list[Column]:
    """Return the named customer profile aggregates, or all by default. Each ignores nulls."""
    metrics = {
        "total_transactions": F.count("transaction_id"),
        "total_amount": money.total(),
        "avg_amount": money.mean(),
        "max_single_txn": F.max(AMOUNT),
        "fraud_incidents": F.sum("is_fraud"),
        "avg_credit_score": F.round(F.avg("credit_score")),
        "avg_balance": money.mean("account_balance"),
        "max_risk_score": F.max("risk_score"),
        "spike_count": F.count_if("spike_flag"),
        "unique_merchants": F.count_distinct("merchant_category"),
        "unique_states": F.count_distinct("state"),
        "last_txn_date": F.max("transaction_date"),
    }
    return [metrics[name].alias(name) for name in names or metrics]


def build_customer_profiles(
    clean_df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return one row per customer with all metrics and ``customer_risk_tier``."""
    profiles_df = clean_df.groupBy("customer_id").agg(*customer_aggregations())
    return profiles_df.withColumn("customer_risk_tier", classify_risk_tier(policy))


def classify_risk_tier(policy: RiskPolicy = DEFAULT_RISK_POLICY) -> Column:
    """Return a profile's risk tier. The credit check uses the rounded mean credit score."""
    has_fraud = F.col("fraud_incidents") > 0
    has_high_score = F.col("max_risk_score") >= policy.high_from
    has_excess_spikes = F.col("spike_count") > policy.tolerated_spikes
    has_poor_credit = F.col("avg_credit_score") < policy.credit_limit
    return risk.classify_risk_level(
        has_fraud | has_high_score, has_excess_spikes | has_poor_credit
    )


def compute_customer_tiers(
    clean_df: DataFrame, *periods: Column, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Compute each customer's risk tier and its input metrics, overall or per period."""
    tier_metrics = customer_aggregations(
        "fraud_incidents", "max_risk_score", "spike_count", "avg_credit_score"
    )
    metrics_df = clean_df.groupBy("customer_id", *periods).agg(*tier_metrics)
    return metrics_df.withColumn("customer_risk_tier", classify_risk_tier(policy))


def compute_tier_distribution(tiers_df: DataFrame) -> DataFrame:
    """Count customers per risk tier, sorted alphabetically by tier."""
    counts_df = tiers_df.groupBy("customer_risk_tier").agg(
        F.count("*").alias("n_customers")
    )
    return counts_df.orderBy("customer_risk_tier")


def compute_tier_migration(
    clean_df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Count customers for each quarter-over-quarter risk tier transition."""
    quarter = F.trunc("transaction_date", "quarter").alias("quarter_start")
    valid_df = clean_df.filter(all_not_null("customer_id", "transaction_date"))
    window = Window.partitionBy("customer_id").orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(window) == F.add_months(
        "quarter_start", -3
    )
    from_tier = F.when(
        is_consecutive, F.lag("customer_risk_tier").over(window)
    ).otherwise(UNRATED)
    transitions_df = compute_customer_tiers(valid_df, quarter, policy=policy).select(
        "quarter_start",
        from_tier.alias("from_tier"),
        F.col("customer_risk_tier").alias("to_tier"),
    )
    return transitions_df.groupBy(*transitions_df.columns).agg(
        F.count("*").alias("n_customers")
    )


def risk_sort_order(get_column: Callable[[str], Column] = F.col) -> list[Column]:
    """Return sort keys for profiles, riskiest first, with customer id as a unique tiebreaker."""
    risk_keys = (
        get_column(name).desc() for name in ("fraud_incidents", "max_risk_score")
    )
    return [*risk_keys, get_column("customer_id").asc_nulls_last()]


def riskiest_customers(clean_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` riskiest customers. The input needs ``risk_score`` but no spike columns."""
    metrics = customer_aggregations("fraud_incidents", "max_risk_score", "total_amount")
    return top(clean_df.groupBy("customer_id").agg(*metrics), risk_sort_order(), n)


def summarize_regional_activity(clean_df: DataFrame) -> DataFrame:
    """Return row, customer and fraud counts and the USD total per state and month."""
    return clean_df.groupBy("state", "txn_year", "txn_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_if(is_confirmed_fraud()).alias("fraud_rows"),
        money.total("amount_usd").alias("total_usd"),
    )
