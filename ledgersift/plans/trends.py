"""Reports on fraud and transaction volume by segment and over time."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import enrichment, trends
from ledgersift.plans import sql_parts as sql
from ledgersift.sources.tables import read_transactions


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by state, channel and merchant category, with all subtotals (cube)."""
    return trends.summarize_fraud_by_segment(read_transactions(spark, data_dir))


FRAUD_RATE_BY_SEGMENT_SQL = f"""
SELECT grouping(state) = 1 AS all_states, grouping(channel) = 1 AS all_channels,
    grouping(merchant_category) = 1 AS all_categories, state, channel, merchant_category,
    count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(DISTINCT customer_id) FILTER (is_fraud = 1) AS fraud_customers,
    {sql.sum_amount_where("is_fraud = 1")} AS fraud_amount, fraud_rows / n_rows AS fraud_rate
FROM bank_txns WHERE is_fraud IN (0, 1)
GROUP BY CUBE (state, channel, merchant_category) HAVING n_rows > 0
"""


def fraud_by_weekday_and_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud and spending spikes by day of week and hour band."""
    enriched_df = enrichment.with_calendar(
        enrichment.with_risk_and_spike_columns(read_transactions(spark, data_dir))
    )
    return trends.summarize_fraud_by_time_of_week(enriched_df)


FRAUD_BY_WEEKDAY_AND_HOUR_BAND_SQL = f"""
SELECT dayofweek(transaction_date)::INT + 1 AS txn_day_of_week, {sql.HOUR_BAND} AS hour_band,
    isodow(transaction_date) > 5 AS is_weekend, count(*) AS n_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_rows, count(*) FILTER (spike_flag) AS spike_rows,
    fraud_rows / n_rows AS fraud_rate
FROM {sql.SCORED} GROUP BY 1, 2, 3
"""


def monthly_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month trend in successful transaction volume per channel."""
    return trends.compute_channel_trend(read_transactions(spark, data_dir))


MONTHLY_CHANNEL_TREND_SQL = f"""
WITH months AS (
    SELECT {sql.YEAR_AND_MONTH}, channel, {sql.total()} AS total_amount FROM bank_txns
    WHERE {sql.SUCCESS} AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.total_amount AS previous_total,
    (m.total_amount - p.total_amount) / nullif(p.total_amount, 0) AS growth,
    m.total_amount / nullif(sum(m.total_amount) OVER (PARTITION BY m.txn_year, m.txn_month), 0)
        AS month_share,
    sum(m.total_amount) OVER (PARTITION BY m.channel, m.txn_year ORDER BY m.txn_month)
        ::DECIMAL(28, 2) AS year_to_date
FROM months AS m LEFT JOIN months AS p ON p.channel IS NOT DISTINCT FROM m.channel
    AND p.txn_year * 12 + p.txn_month + 1 = m.txn_year * 12 + m.txn_month
"""


def daily_fraud_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a channel's fraud count is far above its trailing 28-day average."""
    return trends.detect_fraud_surges(read_transactions(spark, data_dir))


DAILY_FRAUD_SURGES_SQL = """
WITH days AS (
    SELECT channel, transaction_date, count(*) AS fraud_rows FROM bank_txns
    WHERE is_fraud = 1 AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(b.fraud_rows), 0) / 28 AS baseline,
    d.fraud_rows >= 3 AND 28 * d.fraud_rows > 3 * coalesce(sum(b.fraud_rows), 0) AS is_surge
FROM days AS d LEFT JOIN days AS b ON b.channel IS NOT DISTINCT FROM d.channel
    AND d.transaction_date - b.transaction_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
"""


def fraud_attribute_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine attribute combinations with high fraud lift as candidates for new rules."""
    return trends.find_fraud_patterns(read_transactions(spark, data_dir))


FRAUD_ATTRIBUTE_PATTERNS_SQL = f"""
WITH labelled AS (
    SELECT is_fraud, count(*) OVER () AS all_rows, sum(is_fraud) OVER () AS all_fraud,
        [{", ".join(f"'{name}=' || upper({name})" for name in trends.PATTERN_ATTRIBUTES)}] AS items
    FROM (SELECT *, {sql.HOUR_BAND} AS hour_band FROM bank_txns) WHERE is_fraud IN (0, 1)
), subsets AS (
    SELECT *, [items[k + 1] FOR k IN range(6) IF (mask >> k) & 1 = 1] AS pattern
    FROM (SELECT *, unnest(range(1, 64)) AS mask FROM labelled)
)
SELECT array_to_string(pattern, ';') AS pattern_text, len(pattern)::INT AS n_items,
    count(*) AS n_rows, sum(is_fraud)::BIGINT AS fraud_rows,
    fraud_rows * all_rows / (n_rows * all_fraud) AS lift
FROM subsets WHERE list_count(pattern) = len(pattern) GROUP BY pattern, all_rows, all_fraud
HAVING fraud_rows >= 5 AND 100 * fraud_rows >= all_fraud
    AND fraud_rows * all_rows >= 2 * n_rows * all_fraud
"""
