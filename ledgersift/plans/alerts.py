"""Jobs that produce fraud alerts and review queues for investigators."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import alerts, enrichment
from ledgersift.plans import sql_parts as sql
from ledgersift.sources.tables import read_transactions


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspicious transactions of any status, using the published alert schema."""
    return alerts.published(enrichment.enrich(read_transactions(spark, data_dir)))


def alerts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all alerts, highest score first."""
    return fraud_alerts(spark, data_dir).orderBy(*alerts.highest_score_first())


FRAUD_ALERTS_SQL = f"""
SELECT {", ".join(alerts.ALERT_COLUMNS)}
FROM (
    SELECT * REPLACE (upper(transaction_direction) AS transaction_direction,
        upper(transaction_status) AS transaction_status, upper(kyc_status) AS kyc_status)
    FROM {sql.ALERTS}
)
"""


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all alerts and those confirmed as fraud."""
    return alerts.counts(alerts.find(read_transactions(spark, data_dir)))


ALERT_COUNTS_SQL = f"""
SELECT count(*) AS n_alerts, count(*) FILTER (is_fraud = 1) AS confirmed_fraud FROM {sql.ALERTS}
"""


def alert_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all alerts and those confirmed as fraud, grouped by risk label."""
    alerts_df = alerts.find(read_transactions(spark, data_dir))
    return alerts.counts(alerts_df, "risk_label").orderBy("risk_label")


ALERT_COUNTS_BY_LABEL_SQL = f"""
SELECT risk_label, count(*) AS n_alerts, count(*) FILTER (is_fraud = 1) AS confirmed_fraud
FROM {sql.ALERTS} GROUP BY risk_label
"""


def top_alerts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` alerts, ranked by risk score."""
    return alerts.top(read_transactions(spark, data_dir), n)


TOP_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY risk_score DESC, transaction_id, received_at)::INT AS place,
    transaction_id, received_at, customer_id, transaction_amount, risk_score
FROM {sql.ALERTS} QUALIFY place <= 100
"""


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's alerts by date, so each incident is investigated as one case."""
    return alerts.cases(alerts.find(read_transactions(spark, data_dir)))


ALERT_CASES_SQL = f"""
WITH spaced AS (
    SELECT *, transaction_date - lag(transaction_date) OVER by_date AS gap
    FROM {sql.ALERTS} WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW by_date AS (PARTITION BY customer_id ORDER BY transaction_date)
), opened AS (
    SELECT *, max(transaction_date) FILTER (gap IS NULL OR gap > 3)
        OVER (PARTITION BY customer_id ORDER BY transaction_date) AS first_date
    FROM spaced
)
SELECT customer_id, first_date, max(transaction_date) AS last_date, count(*) AS n_alerts,
    count(*) FILTER (is_fraud = 1) AS confirmed_fraud, max(risk_score) AS max_risk_score
FROM opened GROUP BY ALL
"""


def alert_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 2% of alerts per risk label for manual audit, deterministically for a given seed."""
    return alerts.audit_sample(
        alerts.find(read_transactions(spark, data_dir)), one_in=50, seed=seed
    )
