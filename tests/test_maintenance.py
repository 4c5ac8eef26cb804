"""Tests for erasure and compaction, including recovery from mid-write failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgersift import batch, erasure
from ledgersift.session import configured
from ledgersift.sources import compaction, sinks
from tests.support import LARGE_DATA_CONF, counted_work, make_txn, values


def get_part_file_sizes(directory):
    return {file: file.stat().st_size for file in directory.rglob("part-*")}


def inject_failure_after_delete(monkeypatch, directory):
    """Make the next write fail after deleting the old rows but before writing the new ones."""

    def failing_write(df, *_, **__):
        df.limit(0).write.mode("overwrite").parquet(str(directory))
        monkeypatch.undo()
        raise RuntimeError("power cut")

    monkeypatch.setattr(sinks, "write_parquet", failing_write)
    return pytest.raises(RuntimeError, match="power cut")


@pytest.fixture
def published(table_of, tmp_path):
    rows = [
        make_txn(1, 1, customer_id=7, state="Lonely", is_fraud=1, counterparty_id=7)
    ]
    rows += [
        make_txn(2, 2, customer_id=10, counterparty_id=7),
        make_txn(3, 4, customer_id=None, state="007"),
    ]
    batch.write_outputs(table_of([*rows, make_txn(4, 8, customer_id=9)]), str(tmp_path))
    return tmp_path


def test_erasure_removes_all_references_and_is_idempotent(spark, published):
    erasure_ids_df = spark.range(7, 9).toDF("customer_id")
    assert values(erasure.erase(str(published), erasure_ids_df)) == [
        (batch.CLEAN_TRANSACTIONS, 4, 3, 1, 14),
        (batch.CUSTOMER_RISK_PROFILE, 4, 3, 0, 14),
        (batch.FRAUD_ALERTS, 1, 0, 0, None),
        (batch.MONTHLY_SUMMARY, 1, 1, 0, 15),
    ]
    for file in published.rglob("*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert 7 not in (row["customer_id"], row["counterparty_id"])
    [profiles_file] = (published / batch.CUSTOMER_RISK_PROFILE).glob("*.csv")
    assert [line.split(",")[0] for line in profiles_file.read_text().split()[1:]] == [
        "9",
        "10",
        "",
    ]
    assert (published / batch.CLEAN_TRANSACTIONS / "state=007").is_dir()
    sizes_before = get_part_file_sizes(published / batch.CLEAN_TRANSACTIONS)
    erasure.erase(str(published), erasure_ids_df)
    assert get_part_file_sizes(published / batch.CLEAN_TRANSACTIONS) == sizes_before


def test_erasure_counts_rows_during_rewrite(spark, table_of, tmp_path):
    n_rows = 4000
    rows = [make_txn(k, 1, customer_id=k % 5, state=f"S{k % 8}") for k in range(n_rows)]
    batch.write_outputs(
        table_of(rows),
        str(tmp_path),
        outputs=set(batch.OUTPUTS) - {batch.QUALITY_REPORT},
    )
    partition_per_file_conf = {"spark.sql.files.minPartitionNum": "8"}
    with configured(spark, partition_per_file_conf), counted_work(spark) as metrics:
        audit_df = erasure.erase(str(tmp_path), spark.range(1).toDF("customer_id"))
    assert (batch.CLEAN_TRANSACTIONS, n_rows, 3200, 3200, 3200) in values(audit_df)
    # All rows are read once for staging; retained rows are reread to publish and to compute totals.
    assert n_rows <= metrics["read"] < 3 * n_rows


def test_erasure_without_broadcast_handles_nulls_duplicates_and_emptied_tables(
    spark, table_of, tmp_path
):
    rows = [make_txn(1, 1, customer_id=7, counterparty_id=7, is_fraud=1)] * 90
    rows += [make_txn(None, 2, customer_id=None, counterparty_id=7, state="")] * 2
    rows += [make_txn(3, None, customer_id=9, counterparty_id=None, state=None)]
    batch.write_outputs(
        table_of(rows),
        str(tmp_path),
        outputs=set(batch.OUTPUTS) - {batch.QUALITY_REPORT},
    )
    erasure_ids_df = table_of(
        [make_txn(1, customer_id=customer_id) for customer_id in (7, 7, None)]
    )
    with configured(
        spark, LARGE_DATA_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert values(erasure.erase(str(tmp_path), erasure_ids_df)) == [
            (batch.CLEAN_TRANSACTIONS, 93, 3, 2, 4),
            (batch.CUSTOMER_RISK_PROFILE, 3, 2, 0, 4),
            (batch.FRAUD_ALERTS, 90, 0, 0, None),
            (batch.MONTHLY_SUMMARY, 1, 1, 0, 94),
        ]
    noop_audit = values(erasure.erase(str(tmp_path), erasure_ids_df.limit(0)))
    assert noop_audit[:2] == [
        (batch.CLEAN_TRANSACTIONS, 3, 3, 0, 4),
        (batch.CUSTOMER_RISK_PROFILE, 2, 2, 0, 4),
    ]


def test_interrupted_erasure_recovers_without_data_loss(spark, published, monkeypatch):
    erasure_ids_df = spark.range(7, 8).toDF("customer_id")
    with inject_failure_after_delete(monkeypatch, published / batch.CLEAN_TRANSACTIONS):
        erasure.erase(str(published), erasure_ids_df)
    erasure.erase(str(published), erasure_ids_df)
    assert values(
        spark.read.parquet(str(published / batch.CLEAN_TRANSACTIONS)), "transaction_id"
    ) == [2, 3, 4]


def test_compaction_recovers_from_failure_and_resizes_files_only_where_needed(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "table"
    target_bytes = 20_000
    partition_specs = [
        ("many", 3000, 60),
        (None, 9, 3),
        ("big", 5000, 1),
        ("fine", 9, 1),
    ]
    for state, n_rows, n_files in partition_specs:
        df = spark.range(n_rows, numPartitions=n_files).selectExpr(
            "md5(string(id % 2999)) AS text"
        )
        df = df.withColumn("state", F.lit(state).cast("string"))
        df.write.mode("append").parquet(str(table_dir), partitionBy="state")
    rows_before = values(spark.read.parquet(str(table_dir)))
    sizes_before = get_part_file_sizes(table_dir / "state=fine")
    with inject_failure_after_delete(monkeypatch, table_dir / "state=many"):
        compaction.compact(spark, str(table_dir), "state", target_bytes)
    compaction.compact(spark, str(table_dir), "state", target_bytes)
    assert values(spark.read.parquet(str(table_dir))) == rows_before
    assert get_part_file_sizes(table_dir / "state=fine") == sizes_before
    for partition in table_dir.glob("state=*"):
        sizes = get_part_file_sizes(partition).values()
        assert (
            len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
            and max(sizes) <= 2 * target_bytes
        )
