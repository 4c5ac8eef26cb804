"""Metrics for tuning the risk rules."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import rule_tuning
from ledgersift.plans import sql_parts as sql
from ledgersift.sources.tables import risk_policies, read_transactions


def alert_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of triggered rules to show which rules drive alert volume."""
    return rule_tuning.compute_rule_overlap(read_transactions(spark, data_dir))


ALERT_RULE_OVERLAP_SQL = f"""
SELECT coalesce(is_fraud = 1, false) AS by_fraud, spike_flag AS by_spike,
    risk_label = 'HIGH' AS by_score, unverified AND high_amount AS by_kyc,
    count(*) AS n_rows, {sql.total()} AS total_amount
FROM {sql.SCORED} GROUP BY ALL
"""


def risk_signal_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud precision and recall for each signal that does not use the fraud label."""
    return rule_tuning.compute_signal_precision(read_transactions(spark, data_dir))


_SIGNALS = "poor_credit low_balance unverified high_amount unverified_high_amount spike".split()

RISK_SIGNAL_PRECISION_SQL = "UNION ALL".join(f"""
    SELECT '{signal}' AS signal_name, count(*) FILTER ({signal}) AS flagged,
        count(*) FILTER ({signal} AND is_fraud = 1) AS flagged_fraud,
        flagged_fraud / nullif(flagged, 0) AS precision_rate,
        flagged_fraud / nullif(sum(is_fraud), 0) AS recall_rate
    FROM (SELECT *, unverified AND high_amount AS unverified_high_amount, spike_flag AS spike
        FROM {sql.SCORED})
    WHERE is_fraud IN (0, 1)
    """ for signal in _SIGNALS)


def risk_score_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall per cutoff, scoring without the fraud label."""
    return rule_tuning.compute_cutoff_curve(read_transactions(spark, data_dir))


RISK_SCORE_CUTOFF_CURVE_SQL = f"""
WITH labelled AS (SELECT prior_score, is_fraud FROM {sql.SCORED} WHERE is_fraud IN (0, 1))
SELECT cutoff, count(*) FILTER (prior_score = cutoff) AS rows_at, count(*) AS rows_from,
    sum(is_fraud)::BIGINT AS fraud_from, fraud_from / rows_from AS precision_rate,
    fraud_from / (SELECT nullif(sum(is_fraud), 0) FROM labelled) AS recall_rate
FROM (SELECT DISTINCT prior_score AS cutoff FROM labelled) JOIN labelled ON prior_score >= cutoff
GROUP BY cutoff
"""


def risk_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each proposed policy on the full history and compare the resulting alerts."""
    return rule_tuning.backtest(
        read_transactions(spark, data_dir), risk_policies(spark, data_dir)
    )


RISK_POLICY_BACKTEST_SQL = f"""
SELECT policy_id, policy_name, count(*) FILTER (spikes) AS spike_rows,
    count(*) FILTER (scores_high) AS high_rows, count(*) FILTER (alerts) AS alert_rows,
    count(DISTINCT customer_id) FILTER (alerts) AS alerted_customers
FROM (
    SELECT policy_id, policy_name, customer_id,
        transaction_amount > spike_factor * previous_amount::DECIMAL(20, 2) AS spikes,
        fraud_weight * is_fraud + if(credit_score < credit_limit, credit_weight, 0)
            + if(account_balance < balance_limit, balance_weight, 0) + if(unverified, kyc_weight, 0)
            + if(transaction_amount > amount_limit, amount_weight, 0) >= high_from AS scores_high,
        is_fraud = 1 OR spikes OR scores_high OR (unverified AND transaction_amount > amount_limit)
            AS alerts
    FROM risk_policies LEFT JOIN {sql.SCORED} ON true
)
GROUP BY ALL
"""
