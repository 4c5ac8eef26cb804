"""Column names and types of the transaction tables."""

from collections.abc import Iterable

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

AMOUNT = "transaction_amount"

# Columns used by the batch job. Every feed must include all of them.
REQUIRED_TYPES = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "transaction_date": "date",
    "transaction_time": "string",
    "transaction_hour": "int",
    "account_type": "string",
    "transaction_amount": MONEY_TYPE,
    "transaction_direction": "string",
    "account_balance": MONEY_TYPE,
    "merchant_category": "string",
    "state": "string",
    "credit_score": "int",
    "transaction_status": "string",
    "channel": "string",
    "kyc_status": "string",
    "is_fraud": "int",
}

# Standard schema: the required columns, followed by four that the batch job passes through.
TRANSACTION_TYPES = {
    **REQUIRED_TYPES,
    "counterparty_id": "bigint",
    "device_id": "bigint",
    "narration": "string",
    "received_at": "timestamp_ntz",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)

CATEGORY_COLUMNS = (
    "account_type",
    "transaction_direction",
    "merchant_category",
    "state",
    "transaction_status",
    "channel",
    "kyc_status",
)

# Each record is timestamped once at ingestion, so rows that share this key are duplicates.
RECORD_KEY = ("transaction_id", "received_at")

# Sort order of a customer's transaction history, ascending with nulls first.
HISTORY_ORDER = ("transaction_date", "transaction_time", *RECORD_KEY)


def build_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given standard columns."""
    return ", ".join(f"{name} {TRANSACTION_TYPES[name]}" for name in columns)
