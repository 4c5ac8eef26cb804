"""The full batch job, one job per output, and jobs that read, reconcile or backfill the outputs."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift import batch
from ledgersift.config import Settings
from ledgersift.functions import money
from ledgersift.functions.clock import received_between
from ledgersift.operators import alerts, audits, enrichment, summaries
from ledgersift.plans import sql_parts as sql
from ledgersift.plans.alerts import FRAUD_ALERTS_SQL
from ledgersift.plans.books import CURRENT_YEAR_START, SETTINGS
from ledgersift.plans.csv_files import CSV_EXTRACT_SQL
from ledgersift.plans.features import enriched_transactions
from ledgersift.plans.quality import QUALITY_REPORT_SQL
from ledgersift.plans.summaries import CUSTOMER_PROFILES_SQL, MONTHLY_SUMMARY_SQL
from ledgersift.schema import AMOUNT
from ledgersift.sources import csv_feed
from ledgersift.sources.folders import resolve_output_folder, create_scratch_folder
from ledgersift.sources.tables import read_csv_lines, read_transactions

REGION = ("East Quillon", "Ossery & Tull", "Ivenmoor/Saltreach")
BACKFILLED_STATES = ("Norvane", "D'Arvenne")


def full_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Run the full batch job on the archived CSV files, and return the run summary."""
    files = csv_feed.unpack_archive(read_csv_lines(spark, data_dir))
    output_dir = output_dir or create_scratch_folder(spark, "output")
    return batch.run(spark, files, output_dir, settings, csv_feed.STANDARD_LAYOUT)


# The run summary, excluding elapsed time.
RUN_COUNTS_SQL = f"""
WITH bank_txns AS MATERIALIZED ({CSV_EXTRACT_SQL})
SELECT (SELECT count(*) FROM bank_txns) AS raw_rows, 20 AS raw_columns,
    n AS issue_count, subject AS verdict,
    (SELECT count(*) FROM bank_txns WHERE {sql.SUCCESS}) AS clean_rows,
    (SELECT count(*) FROM ({FRAUD_ALERTS_SQL})) AS alert_rows,
    (SELECT count(*) FROM bank_txns WHERE is_fraud = 1) AS confirmed_fraud,
    (SELECT count(*) FROM ({MONTHLY_SUMMARY_SQL})) AS monthly_rows,
    (SELECT count(*) FROM ({CUSTOMER_PROFILES_SQL})) AS customer_rows
FROM ({QUALITY_REPORT_SQL}) WHERE check_name = 'verdict'
"""


def clean_transactions_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Write the successful, enriched transactions as Parquet partitioned by state."""
    path = resolve_output_folder(spark, output_dir, batch.CLEAN_TRANSACTIONS)
    return batch.write_clean(enriched_transactions(spark, data_dir, settings), path)


def fraud_alerts_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the alerts as Parquet partitioned by risk label."""
    path = resolve_output_folder(spark, output_dir, batch.FRAUD_ALERTS)
    return batch.write_alerts(enriched_transactions(spark, data_dir), path)


def monthly_summary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the monthly totals as a single sorted CSV file."""
    path = resolve_output_folder(spark, output_dir, batch.MONTHLY_SUMMARY)
    return batch.write_monthly_summary(read_transactions(spark, data_dir), path)


def customer_risk_profile_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_files: int = 1,
) -> DataFrame:
    """Export the customer risk profiles as CSV, sorted by descending risk."""
    path = resolve_output_folder(spark, output_dir, batch.CUSTOMER_RISK_PROFILE)
    scored_df = enrichment.with_risk_and_spike_columns(
        read_transactions(spark, data_dir)
    )
    return batch.write_customer_profiles(scored_df, path, n_files=customer_files)


def regional_clean_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] = REGION,
) -> DataFrame:
    """Write the clean table, then summarize a region, reading only the partitions for ``states``."""
    clean_df = clean_transactions_load(spark, data_dir, output_dir)
    return summaries.summarize_regional_activity(
        clean_df.filter(F.col("state").isin(*states))
    )


REGIONAL_CLEAN_READ_SQL = f"""
SELECT state, {sql.YEAR_AND_MONTH}, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
    count(*) FILTER (is_fraud = 1) AS fraud_rows, {sql.total(sql.AMOUNT_USD)} AS total_usd
FROM bank_txns WHERE {sql.SUCCESS} AND state IN {REGION} GROUP BY ALL
"""


def high_risk_alert_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the alerts, then build a per-customer work list, reading only the HIGH partition."""
    return alerts.work_list(fraud_alerts_load(spark, data_dir, output_dir))


HIGH_RISK_ALERT_READ_SQL = f"""
SELECT customer_id, count(*) AS high_alerts, count(*) FILTER (is_fraud = 1) AS confirmed_fraud,
    {sql.total()} AS total_amount, max(risk_score) AS max_risk_score,
    max(transaction_date) AS last_alert_date
FROM {sql.SCORED} WHERE risk_score >= 60 GROUP BY customer_id
"""


def raw_to_clean_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table and monthly summary, and reconcile them against the raw input."""
    clean_df = clean_transactions_load(spark, data_dir, output_dir)
    summary_df = monthly_summary_export(spark, data_dir, output_dir)
    return audits.reconcile(read_transactions(spark, data_dir), clean_df, summary_df)


RAW_TO_CLEAN_RECONCILIATION_SQL = f"""
SELECT {sql.YEAR_AND_MONTH}, count(*) AS raw_rows, {sql.sum_amount_where("true")} AS raw_amount,
    count(*) FILTER (is_clean) AS clean_rows, {sql.sum_amount_where("is_clean")} AS clean_amount,
    count(*) FILTER (NOT is_clean) AS excluded_rows,
    {sql.sum_amount_where("NOT is_clean")} AS excluded_amount,
    clean_amount AS summary_amount, true AS balanced
FROM (SELECT *, coalesce({sql.SUCCESS}, false) AS is_clean FROM bank_txns) GROUP BY 1, 2
"""


def state_folder_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] = BACKFILLED_STATES,
    cutoff: date = CURRENT_YEAR_START,
) -> DataFrame:
    """Load the clean table up to ``cutoff``, backfill ``states``, and return per-state metrics."""
    raw_df = read_transactions(spark, data_dir)
    path = resolve_output_folder(spark, output_dir, batch.CLEAN_TRANSACTIONS)
    initial_df = raw_df.filter(received_between(None, cutoff))
    batch.write_clean(enrichment.enrich(initial_df, SETTINGS), path)
    backfilled_df = batch.backfill_clean(raw_df, path, states, SETTINGS)
    return backfilled_df.groupBy("state").agg(
        F.count("*").alias("n_rows"),
        money.total().alias("total_amount"),
        F.max("received_at").alias("last_received"),
    )


STATE_FOLDER_BACKFILL_SQL = f"""
SELECT nullif(state, '') AS state, count(*) AS n_rows, {sql.total()} AS total_amount,
    max(received_at) AS last_received
FROM bank_txns
WHERE {sql.SUCCESS}
    AND (received_at < DATE '{CURRENT_YEAR_START}' OR state IN ('Norvane', 'D''Arvenne'))
GROUP BY 1
"""


def batch_rerun_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    failure_date: date = CURRENT_YEAR_START,
) -> DataFrame:
    """Simulate failure recovery: rerun the batch job over a partial run, and return output metrics.

    The partial run processes only rows received before ``failure_date`` and writes no summaries.
    """
    raw_df, output_dir = read_transactions(
        spark, data_dir
    ), output_dir or create_scratch_folder(spark, "output")
    initial_df = raw_df.filter(received_between(None, failure_date))
    batch.write_outputs(
        initial_df,
        output_dir,
        SETTINGS,
        [batch.QUALITY_REPORT, batch.CLEAN_TRANSACTIONS, batch.FRAUD_ALERTS],
    )
    output_metrics = [
        output_df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("n_rows"),
            money.total(
                AMOUNT if AMOUNT in output_df.columns else "total_amount"
            ).alias("total_amount"),
        )
        for name, output_df in batch.write_outputs(raw_df, output_dir, SETTINGS).items()
        if name != batch.QUALITY_REPORT
    ]
    return reduce(DataFrame.union, output_metrics)


BATCH_RERUN_AFTER_STOP_SQL = f"""
SELECT 'clean_transactions' AS output_name, count(*) AS n_rows, {sql.total()} AS total_amount
    FROM bank_txns WHERE {sql.SUCCESS}
UNION ALL SELECT 'fraud_alerts', count(*), {sql.total()} FROM ({FRAUD_ALERTS_SQL})
UNION ALL SELECT 'monthly_summary', count(*), {sql.total("total_amount")}
    FROM ({MONTHLY_SUMMARY_SQL})
UNION ALL SELECT 'customer_risk_profile', count(*), {sql.total("total_amount")}
    FROM ({CUSTOMER_PROFILES_SQL})
"""
