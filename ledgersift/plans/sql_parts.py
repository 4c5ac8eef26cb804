"""DuckDB SQL expressions and subqueries shared across jobs."""

SUCCESS = "upper(transaction_status) = 'SUCCESS'"
SUCCESSFUL_DEBIT = f"{SUCCESS} AND upper(transaction_direction) = 'DEBIT'"

HISTORY_ORDER = """transaction_date NULLS FIRST, transaction_time NULLS FIRST,
    transaction_id NULLS FIRST, received_at"""

YEAR_AND_MONTH = """year(transaction_date)::INT AS txn_year,
    month(transaction_date)::INT AS txn_month"""

HOUR_BAND = """CASE WHEN transaction_hour BETWEEN 0 AND 5 THEN 'NIGHT'
    WHEN transaction_hour BETWEEN 6 AND 11 THEN 'MORNING'
    WHEN transaction_hour BETWEEN 12 AND 17 THEN 'AFTERNOON' ELSE 'EVENING' END"""

# DuckDB stores 18-digit decimals in 64 bits, so widen them before arithmetic to avoid overflow.
WIDE_AMOUNT = "transaction_amount::DECIMAL(24, 2)"

AMOUNT_USD = f"round({WIDE_AMOUNT} * 0.27, 2)::DECIMAL(18, 2)"


def total(amount_expr: str = "transaction_amount") -> str:
    """Build an expression that sums amounts, yielding null if there are no non-null values."""
    return f"sum({amount_expr})::DECIMAL(28, 2)"


def sum_amount_where(condition: str) -> str:
    """Build an expression that sums the amounts of rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum(transaction_amount) FILTER ({condition}), 0)::DECIMAL(28, 2)"


def mean(amount_expr: str = "transaction_amount") -> str:
    """Build an expression for the mean amount, rounded half away from zero to the nearest cent.

    Uses integer arithmetic because DuckDB's ``avg`` returns a double.
    """
    total_cents = f"(sum({amount_expr}) * 100)::HUGEINT"
    value_count = f"nullif(count({amount_expr}), 0)"
    mean_cents = f"sign({total_cents}) * ((2 * abs({total_cents}) + {value_count}) // (2 * {value_count}))"
    return f"(({mean_cents})::DECIMAL(24, 0) * 0.01)::DECIMAL(18, 2)"


def with_risk_columns(source: str) -> str:
    """Build a subquery that adds the risk, spike and alert columns to ``source``."""
    return f"""(
    SELECT *,
        lag(transaction_id) OVER history AS previous_transaction_id,
        lag(transaction_amount) OVER history AS previous_amount,
        ({WIDE_AMOUNT} - previous_amount)::DECIMAL(19, 2) AS amount_delta,
        coalesce(transaction_amount > 3 * previous_amount::DECIMAL(24, 2), false) AS spike_flag,
        coalesce(credit_score < 580, false) AS poor_credit,
        coalesce(account_balance < 500, false) AS low_balance,
        coalesce(upper(kyc_status) <> 'VERIFIED', false) AS unverified,
        coalesce(transaction_amount > 50000, false) AS high_amount,
        20 * (poor_credit::INT + low_balance::INT) + 10 * (unverified::INT + high_amount::INT)
            AS prior_score,
        40 * is_fraud + prior_score AS risk_score,
        CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END
            AS risk_label,
        coalesce(is_fraud = 1 OR risk_score >= 60, false) OR spike_flag
            OR (unverified AND high_amount) AS is_alert
    FROM {source}
    WINDOW history AS (PARTITION BY customer_id ORDER BY {HISTORY_ORDER})
)"""


def select_latest_records(source: str) -> str:
    """Build a subquery that selects the latest received record per non-null transaction ID."""
    return f"""(
    SELECT * FROM {source} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
)"""


def with_valid_event_time(source: str) -> str:
    """Build a subquery that adds ``event_time`` and drops rows without a valid date and time."""
    return f"""(
    SELECT *, transaction_date + try_cast(transaction_time AS TIME) AS event_time FROM {source}
    WHERE transaction_date IS NOT NULL
        AND regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)"""


SCORED = with_risk_columns("bank_txns")
ALERTS = f"(SELECT * FROM {SCORED} WHERE is_alert)"
LATEST = select_latest_records("bank_txns")
EVENTS = (
    f"(SELECT * FROM {with_valid_event_time(LATEST)} WHERE customer_id IS NOT NULL)"
)

TIER = """CASE WHEN sum(is_fraud) > 0 OR max(risk_score) >= 60 THEN 'HIGH'
    WHEN count(*) FILTER (spike_flag) > 2 OR round(avg(credit_score)) < 580 THEN 'MEDIUM'
    ELSE 'LOW' END"""

# Split each archived CSV line into a list of fields, with enclosing quotes removed.
CSV_FIELDS = r"""(
    SELECT *, [
        CASE WHEN field LIKE '"%'
            THEN replace(regexp_replace(field, '^"((?:\\"|[^"])*)"?', '\1'), '\"', '"')
            ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:\\"|[^"])*"?)?[^,]*)', 1)
    ] AS fields
    FROM txn_csv_lines
)"""
CSV_RECORDS = (
    f"(SELECT * FROM {CSV_FIELDS} WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"
)

_CSV_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?\d+(\.\d*)?",
    "decimal(18,2)": r"[+-]?\d+(\.\d*)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}",
    "string": ".+",
}


def parse_csv_field(field_expr: str, data_type: str) -> str:
    """Build an expression that parses a CSV field as a Spark ``data_type``, or null if malformed."""
    target_type = data_type.removesuffix("_ntz")
    matches_pattern = (
        f"regexp_full_match({field_expr}, '{_CSV_TYPE_PATTERNS[target_type]}')"
    )
    return (
        f"CASE WHEN {matches_pattern} THEN try_cast({field_expr} AS {target_type}) END"
    )
