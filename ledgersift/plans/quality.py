"""Data quality checks and audits of the raw transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift import batch, config
from ledgersift.operators import audits, quality
from ledgersift.plans import sql_parts as sql
from ledgersift.schema import AMOUNT, CATEGORY_COLUMNS, RECORD_KEY
from ledgersift.sources import sinks
from ledgersift.sources.folders import resolve_output_folder
from ledgersift.sources.tables import read_transactions


def _violations_sql(condition: str, is_issue: str = "n_rows > 0") -> str:
    return f"SELECT count(*) AS n_rows, {is_issue} AS is_issue FROM bank_txns WHERE {condition}"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns."""
    return quality.shape(read_transactions(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE bank_txns)) AS n_columns
FROM bank_txns
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    return quality.profile_nulls(read_transactions(spark, data_dir))


NULL_PROFILE_SQL = """
SELECT column_name, n_rows - n_values AS null_count,
    ((2000 * null_count + n_rows) // (2 * n_rows) * 0.1)::DECIMAL(4, 1) AS null_percent
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM bank_txns)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values
)
WHERE n_values < n_rows
"""


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a negative amount."""
    return quality.count_rule_violations(
        read_transactions(spark, data_dir), config.NEGATIVE_AMOUNT
    )


NEGATIVE_AMOUNTS_SQL = _violations_sql("sign(transaction_amount) = -1")


def invalid_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a direction other than Debit or Credit (exact, case-sensitive match)."""
    return quality.count_rule_violations(
        read_transactions(spark, data_dir), config.INVALID_DIRECTION
    )


INVALID_DIRECTIONS_SQL = _violations_sql(
    "transaction_direction NOT SIMILAR TO 'Debit|Credit'"
)


def invalid_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a fraud label other than 0 or 1. These are reported but not flagged as issues."""
    return quality.count_rule_violations(
        read_transactions(spark, data_dir), config.INVALID_FRAUD_FLAG
    )


INVALID_FRAUD_FLAGS_SQL = _violations_sql(
    "is_fraud < 0 OR is_fraud > 1", is_issue="false"
)


def bad_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an out-of-range credit score."""
    return quality.count_rule_violations(
        read_transactions(spark, data_dir), config.CREDIT_SCORE_RANGE
    )


BAD_CREDIT_SCORES_SQL = _violations_sql("credit_score < 300 OR credit_score > 850")


def surplus_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by transaction ID, excluding the first occurrence of each ID."""
    return quality.count_duplicate_ids(read_transactions(spark, data_dir))


SURPLUS_IDS_SQL = """
SELECT count(*) - count(DISTINCT [transaction_id]) AS n_rows, n_rows > 0 AS is_issue FROM bank_txns
"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw status value, without normalization."""
    return quality.value_counts(
        read_transactions(spark, data_dir), "transaction_status"
    )


STATUS_DISTRIBUTION_SQL = (
    "SELECT transaction_status, count(*) AS n_rows FROM bank_txns GROUP BY 1"
)


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by fraud label."""
    return quality.value_counts(read_transactions(spark, data_dir), "is_fraud")


FRAUD_DISTRIBUTION_SQL = "SELECT is_fraud, count(*) AS n_rows FROM bank_txns GROUP BY 1"


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all checks, write the text report with its PASS/FAIL verdict, and return the results."""
    path = resolve_output_folder(spark, output_dir, batch.QUALITY_REPORT)
    return batch.write_report(read_transactions(spark, data_dir), path)


QUALITY_REPORT_SQL = f"""
WITH checks AS (
    SELECT 'null_count' AS check_name, column_name AS subject, null_count AS n,
        null_percent AS "percent", true AS is_issue
    FROM ({NULL_PROFILE_SQL})
    UNION ALL SELECT 'total_rows', NULL, count(*), NULL, false FROM bank_txns
    UNION ALL SELECT 'negative_amount', NULL, n_rows, NULL, is_issue FROM ({NEGATIVE_AMOUNTS_SQL})
    UNION ALL SELECT 'invalid_direction', NULL, n_rows, NULL, is_issue
        FROM ({INVALID_DIRECTIONS_SQL})
    UNION ALL SELECT 'invalid_fraud_flag', NULL, n_rows, NULL, is_issue
        FROM ({INVALID_FRAUD_FLAGS_SQL})
    UNION ALL SELECT 'credit_score_range', NULL, n_rows, NULL, is_issue
        FROM ({BAD_CREDIT_SCORES_SQL})
    UNION ALL SELECT 'duplicate_ids', NULL, n_rows, NULL, is_issue FROM ({SURPLUS_IDS_SQL})
    UNION ALL SELECT 'status_value', transaction_status, n_rows, NULL, false
        FROM ({STATUS_DISTRIBUTION_SQL})
    UNION ALL SELECT 'fraud_value', is_fraud::TEXT, n_rows, NULL, false
        FROM ({FRAUD_DISTRIBUTION_SQL})
)
SELECT * FROM checks
UNION ALL
SELECT 'verdict', if(bool_or(is_issue), 'FAIL', 'PASS'), count(*) FILTER (is_issue), NULL, false
FROM checks
"""


def quality_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail validation, and return them with their violation reasons.

    A single write partitions the full rows into ``screened/outcome=accepted`` and
    ``screened/outcome=quarantine``, so every row lands in exactly one partition.
    """
    outcome = F.when(F.col("n_reasons") > 0, "quarantine").otherwise("accepted")
    validated_df = quality.with_violation_reasons(
        read_transactions(spark, data_dir)
    ).withColumn("outcome", outcome)
    written_df = sinks.write_parquet(
        validated_df, resolve_output_folder(spark, output_dir, "screened"), ["outcome"]
    )
    quarantined_df = written_df.filter(F.col("outcome") == "quarantine")
    return quarantined_df.select(
        *RECORD_KEY, "customer_id", AMOUNT, "reasons", "n_reasons"
    )


QUALITY_QUARANTINE_SQL = """
SELECT transaction_id, received_at, customer_id, transaction_amount, reasons,
    len(string_split(reasons, ','))::INT AS n_reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR transaction_date IS NULL
            OR transaction_amount IS NULL THEN 'missing_value' END,
        CASE WHEN transaction_amount < 0 THEN 'negative_amount' END,
        CASE WHEN transaction_direction NOT IN ('Debit', 'Credit') THEN 'invalid_direction' END,
        CASE WHEN is_fraud NOT IN (0, 1) THEN 'invalid_fraud_flag' END,
        CASE WHEN credit_score < 300 OR credit_score > 850 THEN 'credit_score_range' END,
        CASE WHEN count(transaction_id) OVER (PARTITION BY transaction_id) > 1
            THEN 'duplicate_id' END
    ) AS reasons
    FROM bank_txns
)
WHERE reasons <> ''
"""


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate transaction ID as a replay, a resend or a conflict."""
    return audits.duplicate_ids(read_transactions(spark, data_dir))


DUPLICATE_ID_AUDIT_SQL = """
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT received_at) AS n_deliveries, n_versions,
    count(DISTINCT customer_id) AS n_customers,
    min(received_at) AS first_received, max(received_at) AS last_received,
    CASE WHEN n_versions > 1 THEN 'CONFLICT' WHEN n_deliveries > 1 THEN 'RESENT' ELSE 'REPLAY' END
        AS kind
FROM bank_txns JOIN (
    SELECT transaction_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM bank_txns) GROUP BY 1
) USING (transaction_id)
GROUP BY transaction_id, n_versions
HAVING n_rows > 1
"""


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of category values that break grouping or rule matching."""
    return audits.find_spelling_variants(read_transactions(spark, data_dir))


CATEGORY_SPELLING_AUDIT_SQL = f"""
SELECT *, first(raw_value) OVER alike AS usual_value, raw_value <> usual_value AS is_variant
FROM (
    SELECT column_name, raw_value, count(*) AS n_rows, upper(trim(raw_value, ' ')) AS folded_value
    FROM (UNPIVOT bank_txns ON {", ".join(CATEGORY_COLUMNS)} INTO NAME column_name VALUE raw_value)
    GROUP BY column_name, raw_value
)
WINDOW alike AS (PARTITION BY column_name, folded_value ORDER BY n_rows DESC, raw_value)
"""


def column_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a source stopped populating a column, which overall null counts can hide."""
    return audits.detect_column_outages(read_transactions(spark, data_dir))


COLUMN_OUTAGES_SQL = """
SELECT *, n_rows * (sum(n_values) OVER all_days / sum(n_rows) OVER all_days) AS expected_values,
    (expected_values - n_values) / sqrt(expected_values * (1 - expected_values / n_rows))
        AS evidence
FROM (
    UNPIVOT (
        SELECT received_at::DATE AS received_date, count(*) AS n_rows, count(COLUMNS(*))
        FROM bank_txns GROUP BY 1
    ) ON COLUMNS(* EXCLUDE (received_date, n_rows)) INTO NAME column_name VALUE n_values
)
WINDOW all_days AS (PARTITION BY column_name)
QUALIFY 2 * n_values < expected_values
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order arrivals per channel to size the lookback window for reloads."""
    return audits.summarise_late_arrivals(read_transactions(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH arrivals AS (
    SELECT *, date_diff('second', event_time, date_trunc('second', received_at)) AS delay
    FROM {sql.with_valid_event_time("bank_txns")}
)
SELECT channel, count(*) AS n_rows, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 3600) AS over_1h, count(*) FILTER (delay > 86400) AS over_24h,
    max(delay) AS max_delay_seconds,
    count(*) FILTER (customer_id IS NOT NULL AND newest_before > event_time) AS out_of_order_rows
FROM (
    SELECT *, max(event_time) OVER (
        PARTITION BY customer_id ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM arrivals
)
GROUP BY channel
"""


def monthly_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of amounts to detect stale thresholds."""
    return audits.compute_amount_drift(read_transactions(spark, data_dir))


MONTHLY_AMOUNT_DRIFT_SQL = f"""
WITH binned AS (
    SELECT {sql.YEAR_AND_MONTH},
        10 * (rank() OVER (ORDER BY transaction_amount) - 1) // count(*) OVER () AS bin
    FROM bank_txns WHERE transaction_amount IS NOT NULL AND transaction_date IS NOT NULL
), cells AS (
    SELECT txn_year, txn_month, k, count(*) AS n_rows, count(*) FILTER (bin = k) AS n
    FROM (SELECT *, unnest(range(10)) AS k FROM binned) GROUP BY ALL
), shares AS (
    SELECT *, (n + 0.5) / (n_rows + 5) AS own,
        (sum(n) OVER (PARTITION BY k) + 0.5) / (sum(n_rows) OVER (PARTITION BY k) + 5) AS overall
    FROM cells
)
SELECT txn_year, txn_month, n_rows, sum((own - overall) * ln(own / overall)) AS stability_index
FROM shares GROUP BY ALL
"""
