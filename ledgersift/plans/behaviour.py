"""Jobs that detect suspicious behaviour in customers' transaction histories."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import behaviour
from ledgersift.plans import sql_parts as sql
from ledgersift.sources.tables import read_transactions


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's trailing 1-hour and 24-hour activity for each transaction."""
    return behaviour.compute_velocity(read_transactions(spark, data_dir))


TRANSACTION_VELOCITY_SQL = f"""
SELECT transaction_id, received_at, customer_id, event_time,
    count(*) OVER (by_time RANGE INTERVAL 3599 SECOND PRECEDING) AS count_1h,
    count(*) OVER (by_time RANGE INTERVAL 86399 SECOND PRECEDING) AS count_24h,
    coalesce(sum(transaction_amount) OVER (by_time RANGE INTERVAL 86399 SECOND PRECEDING), 0)
        ::DECIMAL(28, 2) AS amount_24h
FROM {sql.with_valid_event_time("bank_txns")} WHERE customer_id IS NOT NULL
WINDOW by_time AS (PARTITION BY customer_id ORDER BY event_time)
"""


def trailing_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far above the customer's trailing 30-day mean.

    The mean is a more stable baseline than the previous amount.
    """
    return behaviour.detect_baseline_spikes(read_transactions(spark, data_dir))


TRAILING_BASELINE_SPIKES_SQL = f"""
SELECT transaction_id, received_at, customer_id, transaction_date, transaction_amount,
    baseline_rows, baseline_total / baseline_rows AS baseline_mean,
    transaction_amount / baseline_mean AS ratio
FROM (
    SELECT *, count(*) FILTER ({sql.SUCCESS}) OVER recent AS baseline_rows,
        sum(transaction_amount) FILTER ({sql.SUCCESS}) OVER recent AS baseline_total
    FROM bank_txns
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount > 0
    WINDOW recent AS (PARTITION BY customer_id ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
WHERE baseline_rows >= 3 AND {sql.WIDE_AMOUNT} * baseline_rows > 3 * baseline_total
"""


def rapid_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a customer's consecutive transactions made in different states within an hour."""
    return behaviour.detect_rapid_state_changes(read_transactions(spark, data_dir))


RAPID_STATE_CHANGES_SQL = f"""
SELECT transaction_id, customer_id, event_time, state,
    lag(transaction_id) OVER by_time AS previous_transaction_id,
    lag(state) OVER by_time AS previous_state,
    date_diff('second', lag(event_time) OVER by_time, event_time) AS gap_seconds
FROM {sql.EVENTS} WHERE state IS NOT NULL
WINDOW by_time AS (PARTITION BY customer_id ORDER BY event_time, transaction_id)
QUALIFY upper(state) <> upper(previous_state) AND gap_seconds <= 3600
"""


def failures_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions directly after a burst of failures, a sign of card testing."""
    return behaviour.detect_success_after_failures(read_transactions(spark, data_dir))


FAILURES_THEN_SUCCESS_SQL = f"""
WITH runs AS (
    SELECT *, upper(transaction_status) AS status,
        count(*) FILTER (upper(transaction_status) IS DISTINCT FROM 'FAILED')
            OVER (PARTITION BY customer_id ORDER BY event_time DESC, transaction_id DESC) AS run
    FROM {sql.EVENTS}
)
SELECT s.transaction_id, s.customer_id, s.event_time, s.transaction_amount, s.is_fraud,
    count(*) AS failed_attempts, min(f.event_time) AS first_failure_time
FROM runs AS s JOIN runs AS f USING (customer_id, run)
WHERE s.status = 'SUCCESS' AND f.status = 'FAILED'
    AND f.event_time >= s.event_time - INTERVAL 1800 SECOND
GROUP BY ALL HAVING failed_attempts >= 3
"""


def split_payments_below_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: large sums split into same-day payments just under the risk threshold."""
    return behaviour.detect_split_payments(read_transactions(spark, data_dir))


SPLIT_PAYMENTS_BELOW_LIMIT_SQL = f"""
SELECT customer_id, transaction_date, upper(transaction_direction) AS transaction_direction,
    count(*) AS n_payments, {sql.total()} AS total_amount, count(DISTINCT channel) AS n_channels,
    count(*) FILTER (is_fraud = 1) AS fraud_rows
FROM {sql.LATEST}
WHERE {sql.SUCCESS} AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
    AND upper(transaction_direction) IN ('DEBIT', 'CREDIT')
    AND transaction_amount BETWEEN 40000 AND 50000
GROUP BY 1, 2, 3 HAVING n_payments >= 2
"""


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after 90+ inactive days and compare that day with their history."""
    return behaviour.detect_reactivations(read_transactions(spark, data_dir))


DORMANT_REACTIVATIONS_SQL = f"""
WITH days AS (
    SELECT customer_id, transaction_date, count(*) AS n_rows, {sql.total()} AS day_amount,
        max(transaction_amount) AS peak
    FROM bank_txns WHERE {sql.SUCCESS} GROUP BY ALL
)
SELECT d.customer_id, d.transaction_date, max(e.transaction_date) AS previous_date,
    (d.transaction_date - previous_date)::INT AS idle_days, d.n_rows, d.day_amount,
    max(e.peak) AS earlier_max_amount
FROM days AS d
JOIN days AS e ON e.customer_id = d.customer_id AND e.transaction_date < d.transaction_date
GROUP BY 1, 2, 5, 6 HAVING idle_days >= 90
"""


def new_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize established customers' first day on a new device, a sign of account takeover."""
    return behaviour.detect_new_devices(read_transactions(spark, data_dir))


NEW_DEVICE_ACTIVITY_SQL = f"""
SELECT customer_id, device_id, first_date, count(*) AS n_rows,
    {sql.sum_amount_where("true")} AS total_amount, count(*) FILTER (is_fraud = 1) AS fraud_rows,
    known_since
FROM (
    SELECT *, min(transaction_date) OVER (PARTITION BY customer_id, device_id) AS first_date,
        min(transaction_date) OVER (PARTITION BY customer_id) AS known_since
    FROM bank_txns WHERE customer_id IS NOT NULL AND device_id IS NOT NULL
)
WHERE transaction_date = first_date AND first_date - known_since >= 30 GROUP BY ALL
"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits charged twice under different IDs, which the duplicate ID check misses."""
    return behaviour.detect_double_charges(read_transactions(spark, data_dir))


DOUBLE_CHARGES_SQL = f"""
SELECT transaction_id, customer_id, transaction_amount,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    date_diff('second', lag(event_time) OVER alike, event_time) AS gap_seconds
FROM {sql.EVENTS} WHERE {sql.SUCCESSFUL_DEBIT} AND transaction_amount > 0
WINDOW alike AS (PARTITION BY customer_id, transaction_amount, channel, merchant_category
    ORDER BY event_time, transaction_id)
QUALIFY gap_seconds <= 120
"""


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its most likely original debit, keeping unmatched reversals."""
    return behaviour.match_reversals(read_transactions(spark, data_dir))


REVERSAL_MATCHING_SQL = f"""
SELECT r.transaction_id, r.customer_id, r.transaction_amount,
    d.transaction_id AS original_transaction_id,
    date_diff('second', d.event_time, r.event_time) AS gap_seconds
FROM (FROM {sql.EVENTS} WHERE upper(transaction_status) = 'REVERSED') AS r
LEFT JOIN (FROM {sql.EVENTS} WHERE {sql.SUCCESSFUL_DEBIT}) AS d
    ON d.customer_id = r.customer_id AND d.transaction_amount = r.transaction_amount
    AND d.event_time BETWEEN r.event_time - INTERVAL 7 DAY AND r.event_time
QUALIFY row_number() OVER (
    PARTITION BY r.transaction_id ORDER BY d.event_time DESC, d.transaction_id DESC) = 1
"""
