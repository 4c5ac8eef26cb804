"""Jobs for stateful tables: ledger deduplication, amendment upserts and incremental loads."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.clock import received_between
from ledgersift.functions.status import is_success
from ledgersift.operators import enrichment, ledger
from ledgersift.operators.incremental import SequencedTable
from ledgersift.plans import sql_parts as sql
from ledgersift.plans.books import CURRENT_YEAR_START, LAST_MONTH_START, REPORTING_DAY
from ledgersift.schema import AMOUNT, RECORD_KEY
from ledgersift.sources import sinks
from ledgersift.sources.folders import resolve_output_folder
from ledgersift.sources.tables import read_amendments, read_transactions

AUDIT_DAYS = (date(2023, 7, 1), CURRENT_YEAR_START, REPORTING_DAY)


def _amended_ledger_sql(received_filter: str = "true") -> str:
    return f"""(
    WITH winners AS (
        SELECT * FROM txn_amendments
        WHERE {received_filter} AND transaction_id IS NOT NULL AND change_type IN ('UPSERT', 'DELETE')
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY amendment_id DESC) = 1
    )
    SELECT * FROM {sql.select_latest_records(f"(SELECT * FROM bank_txns WHERE {received_filter})")}
        ANTI JOIN winners USING (transaction_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type) FROM winners WHERE change_type = 'UPSERT'
)"""


def deduplicated_ledger_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest received record per transaction ID, and quarantine records with a null ID."""
    transactions = read_transactions(spark, data_dir)
    base_path = resolve_output_folder(spark, output_dir, "deduplicated")
    sinks.write_parquet(
        transactions.filter(F.isnull("transaction_id")), f"{base_path}/without_id"
    )
    return sinks.write_parquet(ledger.deduplicate(transactions), f"{base_path}/ledger")


DEDUPLICATED_LEDGER_LOAD_SQL = f"""
SELECT * FROM {sql.LATEST}
JOIN (SELECT transaction_id, count(*) AS n_copies FROM bank_txns GROUP BY 1) USING (transaction_id)
"""


def amendment_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (CURRENT_YEAR_START,),
) -> DataFrame:
    """Load the ledger, then merge the amendments into it in batches split at ``cutoffs``."""
    ledger_table = ledger.Ledger(
        spark, resolve_output_folder(spark, output_dir, "ledger")
    )
    ledger_table.merge(ledger.records_to_entries(read_transactions(spark, data_dir)))
    amendments = read_amendments(spark, data_dir)
    for start, end in pairwise([None, *cutoffs, None]):
        ledger_table.amend(amendments.filter(received_between(start, end)))
    return ledger_table.read()


AMENDMENT_UPSERT_SQL = f"SELECT * FROM {_amended_ledger_sql()}"


def ledger_as_of_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_dates: Sequence[date] = AUDIT_DAYS,
) -> DataFrame:
    """Write a ledger version as of the start of each date, and return the totals per version."""
    ledger_table = ledger.Ledger(
        spark, resolve_output_folder(spark, output_dir, "ledger_versions")
    )
    entries = ledger.union_entries(
        read_transactions(spark, data_dir), read_amendments(spark, data_dir)
    )
    versions = ledger_table.close_days(entries, as_of_dates)
    totals = [
        ledger.compute_totals(ledger_table.read(versions[as_of])).select(
            F.lit(as_of).alias("as_of"), "*"
        )
        for as_of in as_of_dates
    ]
    return reduce(DataFrame.union, totals)


LEDGER_AS_OF_VERSIONS_SQL = "UNION ALL".join(f"""
    SELECT DATE '{as_of}' AS as_of, count(*) AS n_rows,
        count(*) FILTER ({sql.SUCCESS}) AS success_rows,
        count(*) FILTER (upper(transaction_status) = 'PENDING') AS pending_rows,
        count(*) FILTER (is_fraud = 1) AS fraud_rows,
        {sql.sum_amount_where(sql.SUCCESS)} AS success_amount
    FROM {_amended_ledger_sql(f"received_at < DATE '{as_of}'")}
    """ for as_of in AUDIT_DAYS)


def monthly_summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals restated by amendments, with their old and new values."""
    return ledger.find_restated_months(
        read_transactions(spark, data_dir), read_amendments(spark, data_dir)
    )


MONTHLY_SUMMARY_RESTATEMENT_SQL = f"""
SELECT {sql.YEAR_AND_MONTH}, channel, upper(transaction_direction) AS transaction_direction,
    {sql.sum_amount_where("NOT is_new")} AS old_amount, {sql.sum_amount_where("is_new")} AS new_amount,
    (new_amount - old_amount)::DECIMAL(28, 2) AS amount_change,
    count(transaction_amount) FILTER (NOT is_new) AS old_count,
    count(transaction_amount) FILTER (is_new) AS new_count,
    coalesce(sum(is_fraud) FILTER (NOT is_new), 0)::BIGINT AS old_fraud,
    coalesce(sum(is_fraud) FILTER (is_new), 0)::BIGINT AS new_fraud
FROM (
    SELECT *, false AS is_new FROM {sql.LATEST}
    UNION ALL BY NAME SELECT *, true AS is_new FROM {_amended_ledger_sql()}
)
WHERE {sql.SUCCESS} GROUP BY 1, 2, 3, 4
HAVING old_amount <> new_amount OR old_count <> new_count OR old_fraud <> new_fraud
"""


def alert_changes_after_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alerts to raise or withdraw once the amendments are applied."""
    return ledger.find_alert_changes(
        read_transactions(spark, data_dir), read_amendments(spark, data_dir)
    )


ALERT_CHANGES_AFTER_AMENDMENTS_SQL = f"""
WITH old_alerts AS (SELECT transaction_id FROM {sql.with_risk_columns(sql.LATEST)} WHERE is_alert),
    new_alerts AS (SELECT transaction_id FROM {sql.with_risk_columns(_amended_ledger_sql())} WHERE is_alert)
SELECT transaction_id, 'RAISED' AS alert_change FROM (FROM new_alerts EXCEPT FROM old_alerts)
UNION ALL
SELECT transaction_id, 'WITHDRAWN' FROM (FROM old_alerts EXCEPT FROM new_alerts)
"""


def fraud_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fraud labels confirmed or cleared by amendments, with the delay and prior alert status."""
    return ledger.find_label_corrections(
        read_transactions(spark, data_dir), read_amendments(spark, data_dir)
    )


FRAUD_LABEL_CORRECTIONS_SQL = f"""
WITH labels AS (
    SELECT DISTINCT transaction_id, amendment_id, received_at,
        if(change_type = 'UPSERT', is_fraud, NULL) AS label
    FROM txn_amendments WHERE change_type IN ('UPSERT', 'DELETE')
), turns AS (
    FROM labels
    QUALIFY label IS DISTINCT FROM
        lag(label) OVER (PARTITION BY transaction_id ORDER BY amendment_id)
), last_turns AS (
    FROM turns QUALIFY amendment_id = max(amendment_id) OVER (PARTITION BY transaction_id)
), receipts AS (SELECT transaction_id, min(received_at) AS first_received FROM bank_txns GROUP BY 1)
SELECT transaction_id, customer_id, transaction_amount,
    if(label = 1, 'CONFIRMED', 'CLEARED') AS correction,
    (last_turns.received_at::DATE - first_received::DATE)::INT AS days_to_correct,
    is_alert AS was_alert
FROM {sql.with_risk_columns(sql.LATEST)} JOIN last_turns USING (transaction_id)
JOIN receipts USING (transaction_id)
WHERE (label = 1 AND is_fraud IS DISTINCT FROM 1) OR (label = 0 AND is_fraud = 1)
"""


def pending_ageing_report(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_MONTH_START
) -> DataFrame:
    """Aggregate transactions pending at ``as_of`` (today if None) by channel and age band."""
    return ledger.compute_pending_ageing(
        read_transactions(spark, data_dir), read_amendments(spark, data_dir), as_of
    )


PENDING_AGEING_REPORT_SQL = f"""
SELECT DATE '{LAST_MONTH_START}' AS reporting_day, channel,
    CASE WHEN age < 0 THEN 'FUTURE' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
        WHEN age <= 90 THEN '31-90' WHEN age > 90 THEN 'OVER_90' ELSE 'UNDATED' END AS age_band,
    count(*) AS n_items, count(DISTINCT customer_id) AS n_customers,
    {sql.sum_amount_where("true")} AS total_amount, max(age)::INT AS oldest_days
FROM (
    SELECT *, DATE '{LAST_MONTH_START}' - transaction_date AS age
    FROM {_amended_ledger_sql(f"received_at < DATE '{LAST_MONTH_START}'")}
)
WHERE upper(transaction_status) = 'PENDING' GROUP BY channel, age_band
"""


def incremental_clean_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (CURRENT_YEAR_START, LAST_MONTH_START),
) -> DataFrame:
    """Load clean transactions incrementally, recomputing spikes affected by late-arriving rows.

    If ``output_dir`` holds a previous load, only rows received since that load are added.
    """
    path = resolve_output_folder(spark, output_dir, "incremental_clean")
    table = SequencedTable(spark, path, ["transaction_status"], keep=is_success())
    table.catch_up(read_transactions(spark, data_dir), cutoffs)
    spike_columns = ["previous_amount", "amount_delta", "spike_flag"]
    return enrichment.with_spikes(table.read()).select(
        *RECORD_KEY, "customer_id", "transaction_date", AMOUNT, *spike_columns
    )


INCREMENTAL_CLEAN_LOAD_SQL = f"""
SELECT transaction_id, received_at, customer_id, transaction_date, transaction_amount,
    previous_amount, amount_delta, spike_flag
FROM {sql.SCORED} WHERE {sql.SUCCESS}
"""
