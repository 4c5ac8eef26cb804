"""Check that incremental tables stay correct after repeated, late or interrupted loads."""

from datetime import date
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgersift.functions.status import is_success
from ledgersift.operators import enrichment, ledger
from ledgersift.operators.incremental import SequencedTable
from ledgersift.plans import ledger as ledger_jobs
from ledgersift.session import MAX_BROADCAST_BYTES, configured
from ledgersift.sources import tables
from ledgersift.sources.receipts import StoredDataMismatch
from tests.support import (
    INVALID_PARQUET_BYTES,
    after,
    make_amendment,
    counted_work,
    make_txn,
    values,
)


@pytest.fixture
def books(spark, table_of, tmp_path):
    ledger_table = ledger.Ledger(spark, str(tmp_path))
    ledger_table.merge(
        ledger.records_to_entries(
            table_of([make_txn(1, 10), make_txn(2, 20), make_txn(None)])
        )
    )
    return ledger_table


@pytest.fixture
def delivery(spark, folder_of):
    return lambda *amendments: tables.read_amendments(
        spark, folder_of([], txn_amendments=amendments)
    )


def get_amounts_by_id(df):
    return dict(values(df, "transaction_id", "transaction_amount"))


def test_older_amendment_does_not_overwrite_newer_one(books, delivery):
    books.amend(
        delivery(
            make_amendment(9, "DELETE", make_txn(1)),
            make_amendment(8, "UPSERT", make_txn(2, 22)),
        )
    )
    books.amend(
        delivery(
            make_amendment(3, "UPSERT", make_txn(1, 11)),
            make_amendment(4, "DELETE", make_txn(2)),
        )
    )
    assert get_amounts_by_id(books.read()) == {2: 22}
    assert get_amounts_by_id(books.read(version=0)) == {1: 10, 2: 20}


def test_merging_amendments_is_idempotent(books, delivery):
    amendments_df = delivery(
        make_amendment(1, "UPSERT", make_txn(3, 30)),
        make_amendment(2, "DELETE", make_txn(99)),
    )
    books.amend(amendments_df)
    first_result = values(books.read())
    books.amend(amendments_df)
    assert values(books.read()) == first_result and len(first_result) == 3


def test_resent_record_overwrites_original_but_not_amendment(books, delivery, table_of):
    books.amend(delivery(make_amendment(1, "UPSERT", make_txn(1, 11))))
    books.merge(
        ledger.records_to_entries(
            table_of([make_txn(k, 99, after(days=1)) for k in (1, 2)])
        )
    )
    assert values(books.read(), "transaction_id", "transaction_amount") == [
        (1, 11),
        (2, 99),
    ]


def test_failed_merge_leaves_ledger_readable(books, delivery):
    amendments_df = delivery(make_amendment(1, "UPSERT", make_txn(1, 11)))
    with pytest.raises(PySparkException, match="power cut"):
        books.amend(
            amendments_df.withColumn("state", F.raise_error("power cut").cast("string"))
        )
    assert get_amounts_by_id(books.read()) == {1: 10, 2: 20}
    books.amend(amendments_df)
    assert get_amounts_by_id(books.read()) == {1: 11, 2: 20}


def test_late_row_updates_only_first_duplicate_of_its_successor(
    spark, table_of, tmp_path
):
    table = SequencedTable(
        spark, str(tmp_path), ["transaction_status"], keep=is_success()
    )
    successor = make_txn(3, 30, after(hours=2))
    table.load(0, table_of([make_txn(1, 10), successor, successor]))
    late_df = table_of([make_txn(2, 5, after(hours=1), transaction_status="Failed")])
    for _ in range(2):
        table.load(1, late_df)
        stored_rows = values(table.read(), "transaction_id", "previous_amount")
        assert stored_rows == [(1, None), (3, 5), (3, 30)]


@pytest.mark.parametrize("span", [9, 30_000])
def test_incremental_loads_match_full_load(spark, table_of, tmp_path, span):
    rng = Random(1)
    records = [
        make_txn(
            k,
            rng.randrange(99),
            after(hours=rng.randrange(span)),
            customer_id=k % 3 or None,
        )
        for k in range(40)
    ]
    rows = rng.choices(records, k=90)
    table = SequencedTable(spark, str(tmp_path), [], keep=F.col("previous_amount") > 50)
    for batch_id in range(3):
        table.load(batch_id, table_of(rows[batch_id::3]))
    expected_df = enrichment.with_previous_amount(table_of(rows)).filter(
        "previous_amount > 50"
    )
    columns = ["transaction_id", "previous_amount"]
    assert values(table.read(), *columns) == values(expected_df, *columns)


def test_load_reads_only_month_partitions_around_late_rows(spark, table_of, tmp_path):
    table = SequencedTable(spark, str(tmp_path), [], keep=F.lit(True))
    table.load(0, table_of([make_txn(k, k, after(days=70 * k)) for k in range(1, 6)]))
    monthly_files = sorted(tmp_path.glob("history/changes-*/part=*/*.parquet"))
    for file in monthly_files[:1] + monthly_files[3:]:
        file.write_bytes(INVALID_PARQUET_BYTES)
    table.load(1, table_of([make_txn(25, 25, after(days=175))]))
    for file in monthly_files:
        file.write_bytes(INVALID_PARQUET_BYTES)
    table.load(2, table_of([make_txn(6, 6, after(days=351))]))
    previous_amounts = dict(values(table.read(), "transaction_id", "previous_amount"))
    assert previous_amounts == {1: None, 2: 1, 25: 2, 3: 25, 4: 3, 5: 4, 6: 5}


def test_late_batch_scans_source_and_history_once(
    spark, table_of, as_if_huge, tmp_path
):
    n_rows = 3000
    initial_rows = [
        make_txn(k, k, after(minutes=k), customer_id=k % 50) for k in range(n_rows)
    ]
    source_df = table_of(
        [
            *initial_rows,
            make_txn(n_rows, 7, after(seconds=90), received_at=after(days=9)),
        ]
    )
    table = SequencedTable(spark, str(tmp_path), [], keep=F.lit(True))
    table.load(0, source_df.filter(F.col("transaction_id") < n_rows))
    with configured(spark, {MAX_BROADCAST_BYTES.name: "1000"}), counted_work(
        spark
    ) as metrics:
        table.load(1, source_df.filter(F.col("transaction_id") == n_rows))
    assert n_rows <= metrics["read"] < 2.5 * n_rows
    previous_amounts = dict(values(table.read(), "transaction_id", "previous_amount"))
    assert (previous_amounts[n_rows], previous_amounts[51]) == (1, 7)


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_loading_edge_case_and_empty_batches_is_idempotent(
    spark, table_of, tmp_path, id_type
):
    table = SequencedTable(spark, str(tmp_path), [], keep=F.lit(True))
    duplicate_row = make_txn(2, 20, customer_id=None, transaction_time="")
    null_date_row = make_txn(
        None, 5, customer_id=None, transaction_date=None, received_at=after(days=1)
    )
    for batch_id, rows in enumerate(
        [[duplicate_row, duplicate_row, make_txn(3, None)], [], [null_date_row]]
    ):
        batch_df = table_of(rows).withColumn(
            "transaction_id", F.col("transaction_id").cast(id_type)
        )
        for _ in range(2):
            table.load(batch_id, batch_df)
    stored_rows = values(table.read(), "transaction_id", "previous_amount")
    assert stored_rows == [(None, None), (2, 5), (2, 20), (3, None)]


def test_rejects_reused_batch_id_with_different_rows(spark, table_of, tmp_path):
    table = SequencedTable(spark, str(tmp_path), [], keep=F.lit(True))
    table.load(0, table_of([make_txn(1, 10)]))
    with pytest.raises(StoredDataMismatch):
        table.load(0, table_of([make_txn(1, 11)]))


def test_incremental_clean_load_accepts_new_rows_and_rejects_changed_history(
    spark, folder_of, tmp_path
):
    def load(*rows):
        stored_df = ledger_jobs.incremental_clean_load(
            spark, folder_of(rows), str(tmp_path)
        )
        return values(stored_df, "transaction_id", "previous_amount")

    first_row = make_txn(1, 10)
    late_row = make_txn(2, 20, after(days=-40), received_at=after(days=1))
    assert load(first_row) == [(1, None)]
    assert (
        load(first_row, late_row) == load(first_row, late_row) == [(1, 20), (2, None)]
    )
    with pytest.raises(StoredDataMismatch):
        load(first_row, late_row, make_txn(3))


def test_stored_ledger_versions_are_resolved_by_as_of_date(spark, folder_of, tmp_path):
    rows = [
        make_txn(1, at=after(days=-300)),
        make_txn(2, at=after(days=-100)),
        make_txn(3),
    ]

    def get_row_counts(rows, *as_of_dates):
        totals_df = ledger_jobs.ledger_as_of_versions(
            spark, folder_of(rows), str(tmp_path), as_of_dates
        )
        return values(totals_df, "n_rows")

    july, _, april = ledger_jobs.AUDIT_DAYS
    assert get_row_counts(rows, april, july) == [1, 3] and get_row_counts(
        rows, april
    ) == [3]
    assert get_row_counts(
        [*rows, make_txn(4, at=after(days=100))], april, date(2024, 5, 1)
    ) == [3, 4]
    with pytest.raises(StoredDataMismatch, match="not the same"):
        get_row_counts(rows, april)
    with pytest.raises(StoredDataMismatch, match="without a version"):
        get_row_counts([*rows, make_txn(4, at=after(days=100))], date(2024, 1, 1))
