"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgersift.session import MAX_BROADCAST_BYTES, MIN_HOT_KEY_ROWS
from ledgersift.sources.tables import SCHEMAS

NOON = datetime(2024, 1, 10, 12)

# Low thresholds make small tables exercise the code paths for hot keys and large lookups.
LARGE_DATA_CONF = {MIN_HOT_KEY_ROWS.name: "40", MAX_BROADCAST_BYTES.name: "0"}

# Deliberately corrupt content for files that a job must not open.
INVALID_PARQUET_BYTES = b"not Parquet"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(10,6)": pa.decimal128(10, 6),
}


def make_txn(
    transaction_id: int | None, amount: object = 100, at: datetime = NOON, **overrides
) -> dict:
    """Build a test transaction: by default low risk, for customer 1 and with no arrival delay."""
    return {
        "transaction_id": transaction_id,
        "customer_id": 1,
        "transaction_date": at.date(),
        "transaction_time": f"{at:%H:%M:%S}",
        "transaction_hour": at.hour,
        "account_type": "Savings",
        "transaction_amount": None if amount is None else Decimal(amount),
        "transaction_direction": "Debit",
        "account_balance": Decimal(900),
        "merchant_category": "Food",
        "state": "North",
        "credit_score": 700,
        "transaction_status": "Success",
        "channel": "Web",
        "kyc_status": "Verified",
        "is_fraud": 0,
        "counterparty_id": 0,
        "device_id": 0,
        "narration": "SHOP",
        "received_at": at,
    } | overrides


def make_amendment(amendment_id: int, change_type: str | None, row: dict) -> dict:
    """Build an amendment record from a transaction row."""
    return {"amendment_id": amendment_id, "change_type": change_type} | row


def after(**delta: float) -> datetime:
    """Return ``NOON`` offset by the given ``timedelta`` arguments."""
    return NOON + timedelta(**delta)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table using the schema of the named input table."""
    fields = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def csv_field(value: object) -> str:
    """Format a value as a field in the CSV feed."""
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    text = "" if value is None else str(value).replace("\n", " ")
    return '"{}"'.format(text.replace('"', '\\"')) if {",", '"'} & set(text) else text


def write_csv(path: Path, rows: list[dict], line_end: str = "\n") -> str:
    """Write rows to a CSV feed file with a header and return its path."""
    lines = [rows[0].keys(), *(map(csv_field, row.values()) for row in rows)]
    path.write_text("".join(",".join(fields) + line_end for fields in lines), "utf-8")
    return str(path)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def values(data: DataFrame | pa.Table, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, nulls first.

    Return scalars instead of tuples when exactly one column is requested.
    """
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    sorted_rows = sorted(zip(*column_values), key=_sort_key)
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(values(actual), values(expected)):
        assert row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by the Spark jobs in a ``with`` block.

    The yielded counter is populated only when the block exits.
    """
    spark_context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    metrics = Counter()
    spark_context.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark_context.removeJobTag(tag)
    spark_context.listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        stage = spark_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 9) if type(v) is float else v) for v in row]
