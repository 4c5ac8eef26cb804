"""Jobs that track customers' account balances and KYC status over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import balances, kyc
from ledgersift.plans import sql_parts as sql
from ledgersift.plans.books import FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY, REPORTING_DAY
from ledgersift.sources.tables import read_transactions

_KYC_ROWS_SQL = f"""(
    SELECT * REPLACE (upper(kyc_status) AS kyc_status),
        row_number() OVER (PARTITION BY customer_id ORDER BY {sql.HISTORY_ORDER}) AS place
    FROM bank_txns
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND kyc_status IS NOT NULL
)"""


def balance_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions whose balance does not reconcile with the previous balance."""
    return balances.find_continuity_breaks(read_transactions(spark, data_dir))


BALANCE_CONTINUITY_CHECK_SQL = f"""
SELECT transaction_id, customer_id, lag(account_balance) OVER by_time AS previous_balance,
    (previous_balance + {sql.WIDE_AMOUNT}
        * CASE upper(transaction_direction) WHEN 'CREDIT' THEN 1 WHEN 'DEBIT' THEN -1 END
    )::DECIMAL(19, 2) AS expected_balance,
    account_balance, (account_balance - expected_balance)::DECIMAL(20, 2) AS difference
FROM {sql.EVENTS}
WINDOW by_time AS (PARTITION BY customer_id ORDER BY event_time, transaction_id)
QUALIFY {sql.SUCCESS} AND difference <> 0
"""


def average_daily_balance(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_BUSINESS_DAY,
    last_day: date = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Compute each customer's mean balance per month, averaged over days, not transactions."""
    return balances.compute_average_daily_balance(
        read_transactions(spark, data_dir), first_day, last_day
    )


AVERAGE_DAILY_BALANCE_SQL = f"""
WITH closings AS (
    SELECT customer_id, transaction_date,
        last(account_balance ORDER BY {sql.HISTORY_ORDER}) AS balance
    FROM bank_txns
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND account_balance IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT customer_id, unnest(generate_series(
        DATE '{FIRST_BUSINESS_DAY}', DATE '{LAST_BUSINESS_DAY}', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT customer_id FROM closings)
)
SELECT days.customer_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS n_days,
    {sql.mean("balance")} AS avg_daily_balance, count(*) FILTER (balance < 500)::INT AS low_days
FROM days ASOF JOIN closings ON days.customer_id = closings.customer_id AND day >= transaction_date
GROUP BY 1, 2
"""


def kyc_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each customer's KYC status history with validity dates (SCD Type 2)."""
    return kyc.build_status_periods(read_transactions(spark, data_dir))


KYC_STATUS_HISTORY_SQL = f"""
WITH runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id, kyc_status ORDER BY place) AS run
    FROM {_KYC_ROWS_SQL}
)
SELECT customer_id, row_number() OVER periods::INT AS period_no, kyc_status,
    min(transaction_date) AS valid_from, lead(min(transaction_date)) OVER periods AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS n_rows
FROM runs GROUP BY customer_id, kyc_status, run
WINDOW periods AS (PARTITION BY customer_id ORDER BY min(place))
"""


def unverified_kyc_exposure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """List currently unverified customers and their transaction volume while unverified."""
    return kyc.compute_unverified_exposure(read_transactions(spark, data_dir), as_of)


UNVERIFIED_KYC_EXPOSURE_SQL = f"""
SELECT customer_id, arg_max(kyc_status, place) AS kyc_status,
    min(transaction_date) AS unverified_since,
    (DATE '{REPORTING_DAY}' - unverified_since)::INT AS days_unverified,
    count(*) FILTER ({sql.SUCCESS}) AS success_rows,
    {sql.sum_amount_where(sql.SUCCESS)} AS success_amount,
    count(*) FILTER ({sql.SUCCESS} AND transaction_amount > 50000) AS high_amount_rows
FROM (
    FROM {_KYC_ROWS_SQL}
    QUALIFY place > max(if(kyc_status = 'VERIFIED', place, 0)) OVER (PARTITION BY customer_id)
)
GROUP BY customer_id
"""
