"""Jobs that build the full enriched table or a single feature group with the record key."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.config import Settings
from ledgersift.functions import risk
from ledgersift.operators import currency, enrichment
from ledgersift.plans import sql_parts as sql
from ledgersift.plans.books import REPORTING_DAY, SETTINGS
from ledgersift.schema import AMOUNT, RECORD_KEY
from ledgersift.sources.tables import read_transactions, usd_rates

_DATE = "transaction_date"


def enriched_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Add all calendar, currency, risk, size and spike columns to every transaction."""
    return enrichment.enrich(read_transactions(spark, data_dir), settings)


# Uses the exact quantile. The approximate one shifts the is_large_transaction threshold slightly.
EXACTLY_ENRICHED_SQL = f"""
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_hour,
    upper(account_type) AS account_type, transaction_amount,
    upper(transaction_direction) AS transaction_direction, account_balance, merchant_category,
    state, credit_score, upper(transaction_status) AS transaction_status, channel,
    upper(kyc_status) AS kyc_status, is_fraud, counterparty_id, device_id, narration, received_at,
    {sql.YEAR_AND_MONTH}, quarter(transaction_date)::INT AS txn_quarter,
    dayofweek(transaction_date)::INT + 1 AS txn_day_of_week,
    isodow(transaction_date) > 5 AS is_weekend, {sql.HOUR_BAND} AS hour_band,
    {sql.AMOUNT_USD} AS amount_usd, risk_score, risk_label,
    transaction_amount >= quantile_disc(transaction_amount, 0.95) OVER () AS is_large_transaction,
    (DATE '{REPORTING_DAY}' - transaction_date)::INT AS days_since_txn,
    previous_amount, amount_delta, spike_flag
FROM {sql.SCORED}
"""


def _select_with_key(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(*RECORD_KEY, *columns)


def _select_with_key_sql(*columns: str) -> str:
    return f"SELECT {', '.join([*RECORD_KEY, *columns])} FROM ({EXACTLY_ENRICHED_SQL})"


def enriched_preview(
    spark: SparkSession, data_dir: str, n: int = 5, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the ``n`` most recently received rows, fully enriched, to preview a run."""
    return enrichment.enrich_latest(read_transactions(spark, data_dir), n, settings)


def clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Filter the enriched table to successful transactions."""
    return enrichment.filter_successful(
        enriched_transactions(spark, data_dir, settings)
    )


EXACTLY_ENRICHED_CLEAN_SQL = (
    f"SELECT * FROM ({EXACTLY_ENRICHED_SQL}) WHERE {sql.SUCCESS}"
)


def normalized_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case the direction, status, account type and KYC status."""
    df = enrichment.normalize_categories(read_transactions(spark, data_dir))
    return _select_with_key(df, *enrichment.UPPER_CASE_COLUMNS)


NORMALIZED_CATEGORIES_SQL = _select_with_key_sql(*enrichment.UPPER_CASE_COLUMNS)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, quarter and day of week (Sunday = 1) from each date."""
    df = enrichment.with_calendar(read_transactions(spark, data_dir))
    return _select_with_key(df, _DATE, *enrichment.CALENDAR_PARTS)


CALENDAR_PARTS_SQL = _select_with_key_sql(_DATE, *enrichment.CALENDAR_PARTS)


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made on a Saturday or Sunday."""
    return _select_with_key(
        enrichment.with_calendar(read_transactions(spark, data_dir)),
        _DATE,
        "is_weekend",
    )


WEEKEND_FLAG_SQL = _select_with_key_sql(_DATE, "is_weekend")


def hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each transaction's hour into night, morning, afternoon or evening."""
    df = enrichment.with_calendar(read_transactions(spark, data_dir))
    return _select_with_key(df, "transaction_hour", "hour_band")


HOUR_BAND_SQL = _select_with_key_sql("transaction_hour", "hour_band")


def transaction_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute each transaction's age in days as of the reporting date."""
    df = enrichment.with_age(read_transactions(spark, data_dir), as_of)
    return _select_with_key(df, _DATE, "days_since_txn")


TRANSACTION_AGE_SQL = _select_with_key_sql(_DATE, "days_since_txn")


def usd_at_fixed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount to USD at the fixed exchange rate."""
    return _select_with_key(
        enrichment.with_usd_amount(read_transactions(spark, data_dir)),
        AMOUNT,
        "amount_usd",
    )


USD_AT_FIXED_RATE_SQL = _select_with_key_sql(AMOUNT, "amount_usd")


def usd_at_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount to USD at both the rate effective on its date and the fixed rate."""
    df = currency.with_daily_rate(
        read_transactions(spark, data_dir), usd_rates(spark, data_dir)
    )
    columns = [_DATE, AMOUNT, "rate_date", "usd_rate", "amount_usd_daily", "amount_usd"]
    return _select_with_key(enrichment.with_usd_amount(df), *columns)


USD_AT_DAILY_RATE_SQL = f"""
SELECT transaction_id, received_at, transaction_date, transaction_amount, rate_date, usd_rate,
    round({sql.WIDE_AMOUNT} * usd_rate, 2)::DECIMAL(22, 2) AS amount_usd_daily,
    {sql.AMOUNT_USD} AS amount_usd
FROM bank_txns ASOF LEFT JOIN (
    SELECT rate_date, arg_max(usd_rate, published_at) AS usd_rate
    FROM usd_rates WHERE usd_rate IS NOT NULL GROUP BY rate_date
) ON transaction_date >= rate_date
"""


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score and label for each transaction."""
    return _select_with_key(
        enrichment.with_risk(read_transactions(spark, data_dir)),
        "risk_score",
        "risk_label",
    )


RISK_LABELS_SQL = _select_with_key_sql("risk_score", "risk_label")


def risk_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each risk score into the points contributed by its five factors."""
    points = {
        "fraud_points": risk.fraud_points().try_cast("int"),
        **risk.factor_points(),
    }
    df = enrichment.with_risk(read_transactions(spark, data_dir)).withColumns(points)
    return _select_with_key(df, "customer_id", *points, "risk_score", "risk_label")


RISK_SCORE_BREAKDOWN_SQL = f"""
SELECT transaction_id, received_at, customer_id, 40 * is_fraud AS fraud_points,
    if(poor_credit, 20, 0) AS credit_points, if(low_balance, 20, 0) AS balance_points,
    if(unverified, 10, 0) AS kyc_points, if(high_amount, 10, 0) AS amount_points,
    risk_score, risk_label
FROM {sql.SCORED}
"""


def large_transaction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts at or above the approximate 95th percentile."""
    df = read_transactions(spark, data_dir)
    flagged_df = enrichment.with_size_flag(df, enrichment.large_threshold(df))
    return _select_with_key(flagged_df, AMOUNT, "is_large_transaction")


def large_transactions_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List amounts at or above the exact 95th percentile, for audits that must be reproducible."""
    df = read_transactions(spark, data_dir)
    threshold = enrichment.large_threshold(df, Settings(exact_quantile=True))
    large_df = df.filter(F.col(AMOUNT) >= threshold)
    return _select_with_key(
        large_df, "customer_id", _DATE, AMOUNT, threshold.alias("threshold")
    )


LARGE_TRANSACTIONS_EXACT_SQL = """
SELECT transaction_id, received_at, customer_id, transaction_date, transaction_amount,
    quantile_disc(transaction_amount, 0.95) OVER () AS threshold
FROM bank_txns QUALIFY transaction_amount >= threshold
"""


def amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount with the customer's previous amount, the delta and the spike flag."""
    df = enrichment.with_risk_and_spike_columns(read_transactions(spark, data_dir))
    return _select_with_key(
        df, "customer_id", AMOUNT, "previous_amount", "amount_delta", "spike_flag"
    )


AMOUNT_CHANGES_SQL = _select_with_key_sql(
    "customer_id", AMOUNT, "previous_amount", "amount_delta", "spike_flag"
)


def spending_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spending spikes, each with the customer's preceding transaction."""
    history = enrichment.customer_history(read_transactions(spark, data_dir), AMOUNT)
    lagged_history = history.previous(
        previous_transaction_id="transaction_id", previous_amount=AMOUNT
    )
    spikes_df = enrichment.with_spikes(lagged_history.rows).filter("spike_flag")
    comparison_columns = ["previous_transaction_id", "previous_amount", "amount_delta"]
    return _select_with_key(
        spikes_df, "customer_id", _DATE, AMOUNT, *comparison_columns
    )


SPENDING_SPIKES_SQL = f"""
SELECT transaction_id, received_at, customer_id, transaction_date, transaction_amount,
    previous_transaction_id, previous_amount, amount_delta
FROM {sql.SCORED} WHERE spike_flag
"""
