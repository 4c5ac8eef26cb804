"""Batch job that turns CSV files into a quality report, clean rows, alerts and two summaries.

Each output fully overwrites its directory, so rerunning the job recovers from a partial failure.
"""

import time
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.config import (
    DEFAULT_RISK_POLICY,
    ROW_RULES,
    RiskPolicy,
    RowRule,
    Settings,
)
from ledgersift.functions import risk
from ledgersift.functions.status import is_success
from ledgersift.operators import alerts, enrichment, quality, quality_text, summaries
from ledgersift.session import configured, get_shuffle_partitions
from ledgersift.sources import csv_feed, sinks
from ledgersift.sources.folders import stage

# Output directory names.
QUALITY_REPORT = "quality_report"
CLEAN_TRANSACTIONS = "clean_transactions"
FRAUD_ALERTS = "fraud_alerts"
MONTHLY_SUMMARY = "monthly_summary"
CUSTOMER_RISK_PROFILE = "customer_risk_profile"
OUTPUTS = (
    QUALITY_REPORT,
    CLEAN_TRANSACTIONS,
    FRAUD_ALERTS,
    MONTHLY_SUMMARY,
    CUSTOMER_RISK_PROFILE,
)

_IS_ALERT = "_is_alert"


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    layout: csv_feed.CsvLayout = csv_feed.CsvLayout(),
) -> DataFrame:
    """Run the job on a CSV file or directory and return a single-row run summary."""
    start_time = time.monotonic()
    raw_df = csv_feed.extract(spark, input_path, layout).rows
    summary = build_run_summary(
        write_outputs(raw_df, output_dir, settings), len(raw_df.columns)
    )
    elapsed = int(time.monotonic() - start_time)
    return summary.withColumn("runtime_seconds", F.lit(elapsed).cast("bigint"))


def write_outputs(
    raw_df: DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
    outputs: Collection[str] = OUTPUTS,
) -> dict[str, DataFrame]:
    """Write the selected outputs from typed raw rows and return each one read back from storage.

    The quality report entry holds its findings. Nothing is cached: customer histories are
    shuffled and sorted once, and all four tables are built from a staged copy of the result.
    """
    spark = raw_df.sparkSession
    policy = settings.policy
    output_dfs, n_rows = {}, None
    if QUALITY_REPORT in outputs:
        output_dfs[QUALITY_REPORT] = write_report(
            raw_df, f"{output_dir}/{QUALITY_REPORT}", settings.rules
        )
        n_rows = (
            output_dfs[QUALITY_REPORT]
            .filter(F.col("check_name") == quality.TOTAL_ROWS)
            .first()["n"]
        )
    flagged_df = enrichment.enrich(
        raw_df,
        settings,
        n_rows,
        store=partial(_stage_clean_and_alert_rows, policy=policy),
    )
    enriched = flagged_df.drop(_IS_ALERT)
    if CLEAN_TRANSACTIONS in outputs and not settings.exact_quantile:
        # The approximate quantile depends on file splits, so compute it before they change below.
        threshold_expr = enrichment.large_threshold(raw_df, settings)
        [large_threshold] = (
            spark.range(1, numPartitions=1).select(threshold_expr).first()
        )
        enriched = enrichment.with_size_flag(enriched, F.lit(large_threshold))
    write_profiles = partial(
        write_customer_profiles, policy=policy, n_files=settings.customer_files
    )
    writers = {
        MONTHLY_SUMMARY: partial(write_monthly_summary, enriched),
        CLEAN_TRANSACTIONS: partial(write_clean, enriched),
        FRAUD_ALERTS: partial(
            write_alerts, flagged_df.filter(_IS_ALERT), policy=policy
        ),
        CUSTOMER_RISK_PROFILE: partial(write_profiles, enriched),
    }
    # Read the staged data in splits as small as the shuffle partitions to bound each task's sort.
    split_conf = {"spark.sql.files.minPartitionNum": str(get_shuffle_partitions(spark))}
    # Run independent writes concurrently so that straggler tasks do not leave the cluster idle.
    with configured(spark, split_conf), ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(writer), f"{output_dir}/{name}"
            )
            for name, writer in writers.items()
            if name in outputs
        }
    return output_dfs | {name: future.result() for name, future in futures.items()}


def _stage_clean_and_alert_rows(sequenced: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Stage successful rows and alert rows before derived columns widen the schema.

    Alerts are clustered within each file so that reading them can skip the other Parquet pages.
    """
    flagged_df = sequenced.withColumn(_IS_ALERT, risk.is_alert(policy))
    filtered_df = flagged_df.filter(is_success() | F.col(_IS_ALERT))
    return stage(filtered_df.sortWithinPartitions(_IS_ALERT), "judged")


def write_report(
    raw_df: DataFrame, path: str, rules: Sequence[RowRule] = ROW_RULES
) -> DataFrame:
    """Run quality checks on the raw rows, write the text report and return the findings."""
    findings = quality.run_checks(raw_df, rules)
    sinks.write_text(quality_text.report_lines(findings, rules), path)
    return findings


def write_clean(enriched: DataFrame, path: str) -> DataFrame:
    """Write successful transactions as Parquet partitioned by state."""
    return sinks.write_partitioned(
        enrichment.filter_successful(enriched), path, "state"
    )


def backfill_clean(
    raw_df: DataFrame, path: str, states: Sequence[str], settings: Settings = Settings()
) -> DataFrame:
    """Rebuild only the given state partitions of the clean table from the full raw data.

    If a selected state no longer has any rows, its existing partition is cleared.
    """
    is_selected = F.col("state").isin(*states) & is_success()
    [nonempty_states] = raw_df.filter(is_selected).agg(F.collect_set("state")).first()
    backfill_df = enrichment.enrich_where(raw_df, is_selected, settings)
    return sinks.replace_partitions(
        backfill_df, path, "state", emptied=set(states) - set(nonempty_states)
    )


def write_alerts(
    enriched: DataFrame, path: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Write alerts as Parquet partitioned by risk label, each file sorted by descending score."""
    alerts_df = alerts.published(enriched, policy)
    return sinks.write_partitioned(
        alerts_df, path, "risk_label", alerts.highest_score_first()
    )


def write_monthly_summary(rows: DataFrame, path: str) -> DataFrame:
    """Write the monthly totals of successful transactions as a single sorted CSV file."""
    summary = summaries.monthly_summary(enrichment.filter_successful(rows))
    return sinks.write_small_csv(summary, path, summaries.MONTHLY_KEY)


def write_customer_profiles(
    enriched: DataFrame,
    path: str,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
    n_files: int = 1,
) -> DataFrame:
    """Write risk profiles built from successful transactions as CSV, riskiest customer first."""
    profiles = summaries.build_customer_profiles(
        enrichment.filter_successful(enriched), policy
    )
    return sinks.write_sorted_csv(profiles, path, summaries.risk_sort_order(), n_files)


def build_run_summary(output_dfs: dict[str, DataFrame], n_columns: int) -> DataFrame:
    """Build the run's audit row. Output counts come from the written files, not the writer inputs."""
    check = F.col("check_name")
    subject = F.col("subject")

    def get_finding_count(condition: Column) -> Column:
        return F.zeroifnull(F.max(F.when(condition, F.col("n"))))

    def count_rows(name: str) -> Column:
        return output_dfs[name].agg(F.count("*")).scalar()

    return output_dfs[QUALITY_REPORT].agg(
        get_finding_count(check == quality.TOTAL_ROWS).alias("raw_rows"),
        F.lit(n_columns).alias("raw_columns"),
        get_finding_count(check == quality.VERDICT).alias("issue_count"),
        F.max(F.when(check == quality.VERDICT, subject)).alias("verdict"),
        count_rows(CLEAN_TRANSACTIONS).alias("clean_rows"),
        count_rows(FRAUD_ALERTS).alias("alert_rows"),
        get_finding_count((check == quality.FRAUD_VALUE) & (subject == "1")).alias(
            "confirmed_fraud"
        ),
        count_rows(MONTHLY_SUMMARY).alias("monthly_rows"),
        count_rows(CUSTOMER_RISK_PROFILE).alias("customer_rows"),
    )
