"""Monthly totals and customer risk profiles."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import enrichment, ranking, summaries
from ledgersift.plans import sql_parts as sql
from ledgersift.sources.tables import read_transactions


def _load_scored_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.filter_successful(
        enrichment.with_risk_and_spike_columns(read_transactions(spark, data_dir))
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful transactions by month, channel and direction, sorted by those keys."""
    clean_df = enrichment.filter_successful(read_transactions(spark, data_dir))
    return summaries.monthly_summary(clean_df).orderBy(*summaries.MONTHLY_KEY)


MONTHLY_SUMMARY_SQL = f"""
SELECT {sql.YEAR_AND_MONTH}, channel, upper(transaction_direction) AS transaction_direction,
    {sql.total()} AS total_amount, count(transaction_amount) AS total_count,
    {sql.mean()} AS average_amount, max(transaction_amount) AS max_amount,
    sum(is_fraud)::INT AS fraud_count
FROM bank_txns WHERE {sql.SUCCESS} GROUP BY 1, 2, 3, 4
"""


def monthly_summary_preview(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows of the monthly summary as a sanity check for a run."""
    return ranking.top(monthly_summary(spark, data_dir), summaries.MONTHLY_KEY, n)


MONTHLY_SUMMARY_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY txn_year NULLS FIRST, txn_month NULLS FIRST,
    channel NULLS FIRST, transaction_direction NULLS FIRST)::INT AS place, *
FROM ({MONTHLY_SUMMARY_SQL}) QUALIFY place <= 5
"""


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's risk profile and tier from their successful transactions."""
    return summaries.build_customer_profiles(
        _load_scored_clean_transactions(spark, data_dir)
    )


def customers_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer profiles, sorted by descending risk."""
    return customer_profiles(spark, data_dir).orderBy(*summaries.risk_sort_order())


CUSTOMER_PROFILES_SQL = f"""
SELECT customer_id, count(transaction_id) AS total_transactions, {sql.total()} AS total_amount,
    {sql.mean()} AS avg_amount, max(transaction_amount) AS max_single_txn,
    sum(is_fraud)::BIGINT AS fraud_incidents, round(avg(credit_score)) AS avg_credit_score,
    {sql.mean("account_balance")} AS avg_balance, max(risk_score) AS max_risk_score,
    count(*) FILTER (spike_flag) AS spike_count,
    count(DISTINCT merchant_category) AS unique_merchants, count(DISTINCT state) AS unique_states,
    max(transaction_date) AS last_txn_date, {sql.TIER} AS customer_risk_tier
FROM {sql.SCORED} WHERE {sql.SUCCESS} GROUP BY customer_id
"""


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk tier with only the four metrics that determine it."""
    return summaries.compute_customer_tiers(
        _load_scored_clean_transactions(spark, data_dir)
    )


CUSTOMER_TIERS_SQL = f"""
SELECT customer_id, fraud_incidents, max_risk_score, spike_count, avg_credit_score,
    customer_risk_tier
FROM ({CUSTOMER_PROFILES_SQL})
"""


def customer_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each risk tier."""
    return summaries.compute_tier_distribution(customer_tiers(spark, data_dir))


CUSTOMER_TIER_DISTRIBUTION_SQL = f"""
SELECT customer_risk_tier, count(*) AS n_customers FROM ({CUSTOMER_TIERS_SQL}) GROUP BY 1
"""


def customer_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter customer transitions between risk tiers."""
    return summaries.compute_tier_migration(
        _load_scored_clean_transactions(spark, data_dir)
    )


CUSTOMER_TIER_MIGRATION_SQL = f"""
WITH rated AS (
    SELECT customer_id, date_trunc('quarter', transaction_date)::DATE AS quarter_start,
        {sql.TIER} AS tier
    FROM {sql.SCORED}
    WHERE {sql.SUCCESS} AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT later.quarter_start, coalesce(earlier.tier, 'NONE') AS from_tier, later.tier AS to_tier,
    count(*) AS n_customers
FROM rated AS later LEFT JOIN rated AS earlier ON earlier.customer_id = later.customer_id
    AND earlier.quarter_start + INTERVAL 3 MONTH = later.quarter_start
GROUP BY ALL
"""


def riskiest_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` customers, ranked by fraud incidents and then by maximum risk score."""
    clean_df = enrichment.filter_successful(
        enrichment.with_risk(read_transactions(spark, data_dir))
    )
    return summaries.riskiest_customers(clean_df, n)


RISKIEST_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY fraud_incidents DESC, max_risk_score DESC, customer_id)::INT
    AS place, customer_id, fraud_incidents, max_risk_score, total_amount
FROM ({CUSTOMER_PROFILES_SQL}) QUALIFY place <= 100
"""
