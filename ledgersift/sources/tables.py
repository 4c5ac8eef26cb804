"""The bank's input tables, each stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.schema import MONEY_TYPE, TRANSACTION_COLUMNS, build_ddl

# Explicit schemas avoid an extra Spark job for schema inference on every read.
SCHEMAS = {
    "bank_txns": build_ddl(TRANSACTION_COLUMNS),
    "txn_amendments": f"amendment_id bigint, change_type string, {build_ddl(TRANSACTION_COLUMNS)}",
    "txn_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "clearing_legs": (
        "leg_id bigint, customer_id bigint, counterparty_id bigint, transaction_date date, "
        f"transaction_direction string, transaction_amount {MONEY_TYPE}"
    ),
    "usd_rates": "rate_date date, usd_rate decimal(10,6), published_at timestamp_ntz",
    "risk_policies": (
        "policy_id bigint, policy_name string, fraud_weight int, credit_weight int, "
        "balance_weight int, kyc_weight int, amount_weight int, credit_limit int, "
        f"balance_limit {MONEY_TYPE}, amount_limit {MONEY_TYPE}, spike_factor {MONEY_TYPE}, high_from int"
    ),
}


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transaction records, which are typed but not validated or deduplicated."""
    return _read_table(spark, data_dir, "bank_txns")


def read_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transaction amendments: subsequent updates, inserts and deletes."""
    return _read_table(spark, data_dir, "txn_amendments")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of source CSV files, one row per line. Line 1 is each file's header."""
    return _read_table(spark, data_dir, "txn_csv_lines")


def clearing_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transfer legs booked by the clearing system, including duplicates."""
    return _read_table(spark, data_dir, "clearing_legs")


def usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read published USD exchange rates, which contain gaps and corrections."""
    return _read_table(spark, data_dir, "usd_rates")


def risk_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current and proposed risk policies."""
    return _read_table(spark, data_dir, "risk_policies")


def stream(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Read a table as a stream from the Parquet files that land in a folder."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(folder)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
