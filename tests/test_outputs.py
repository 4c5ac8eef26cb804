"""Tests for the batch job and its output files."""

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgersift import batch
from ledgersift.operators import enrichment, summaries
from ledgersift.plans import alerts, features, ledger, outputs, quality
from ledgersift.plans import summaries as summary_jobs
from ledgersift.plans.books import SETTINGS
from ledgersift.plans.csv_files import CSV_EXTRACT_SQL
from ledgersift.schema import AMOUNT, MONEY_TYPE, TRANSACTION_COLUMNS
from ledgersift.session import configured
from ledgersift.sources import folders, sinks
from ledgersift.sources.tables import read_transactions
from tests.support import (
    assert_results_equal,
    counted_work,
    run_duckdb_query,
    make_txn,
    values,
)

EXACT_QUANTILE_SETTINGS = replace(SETTINGS, exact_quantile=True)


def read_csv_rows(directory: Path) -> list[list[dict]]:
    """Return the rows of each CSV file in a directory, ordered by file name."""
    texts = [file.read_text("utf-8") for file in sorted(directory.glob("*.csv"))]
    return [list(csv.DictReader(text.splitlines(keepends=True))) for text in texts]


def read_report_text(output_dir: Path) -> str:
    [file] = (output_dir / batch.QUALITY_REPORT).glob("*.txt")
    return file.read_text("utf-8")


def descending_sort_key(*numbers):
    return [
        float("inf") if number in (None, "") else -int(number) for number in numbers
    ]


@pytest.fixture(scope="module")
def finished_run(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    return (
        output_dir,
        outputs.full_batch_run(
            spark, sample_dir, str(output_dir), EXACT_QUANTILE_SETTINGS
        ).toArrow(),
    )


def test_run_summary_matches_sql(finished_run, sample_dir):
    _, summary = finished_run
    expected = run_duckdb_query(sample_dir, outputs.RUN_COUNTS_SQL)
    assert_results_equal(summary.drop_columns("runtime_seconds"), expected)


def test_clean_table_contains_enriched_rows_partitioned_by_state(
    spark, finished_run, sample_dir
):
    table_dir = finished_run[0] / batch.CLEAN_TRANSACTIONS
    source_cte = f"WITH bank_txns AS ({CSV_EXTRACT_SQL})"
    expected = run_duckdb_query(
        sample_dir, f"{source_cte} {features.EXACTLY_ENRICHED_CLEAN_SQL}"
    )
    assert_results_equal(
        spark.read.parquet(str(table_dir)).select(expected.column_names), expected
    )
    assert (table_dir / "state=Norvane").is_dir()


def test_alert_files_are_partitioned_by_label_and_sorted_by_score(finished_run):
    files = list((finished_run[0] / batch.FRAUD_ALERTS).glob("*/*.parquet"))
    partitions = {file.parent.name for file in files}
    assert partitions == {"risk_label=HIGH", "risk_label=MEDIUM", "risk_label=LOW"}
    for file in files:
        sort_keys = descending_sort_key(
            *pq.ParquetFile(file).read()["risk_score"].to_pylist()
        )
        assert sort_keys == sorted(sort_keys)


def test_summaries_are_single_sorted_files(finished_run):
    [months] = read_csv_rows(finished_run[0] / batch.MONTHLY_SUMMARY)
    month_keys = [
        (int(m["txn_year"] or 0), int(m["txn_month"] or 0), m["channel"])
        for m in months
    ]
    assert month_keys == sorted(month_keys)
    [customers] = read_csv_rows(finished_run[0] / batch.CUSTOMER_RISK_PROFILE)
    risk_keys = [
        descending_sort_key(c["fraud_incidents"], c["max_risk_score"])
        for c in customers
    ]
    assert risk_keys == sorted(risk_keys)


def test_report_has_seven_sections_and_lists_every_issue(finished_run):
    output_dir, summary = finished_run
    [(raw_rows, issue_count)] = values(summary, "raw_rows", "issue_count")
    header, *sections, footer = read_report_text(output_dir).split("\n\n")
    assert header.startswith("Transaction quality report\nChecked at: 2")
    assert header.endswith(f"Rows: {raw_rows:,}")
    assert [section[0] for section in sections] == list("1234567")
    verdict, *issues = footer.splitlines()
    assert verdict == f"Verdict: FAIL, with {issue_count} issue(s)"
    assert len(issues) == issue_count


def test_header_only_csv_passes_with_empty_outputs(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(",".join(TRANSACTION_COLUMNS))
    summary_df = batch.run(spark, str(tmp_path / "feed.csv"), str(tmp_path / "out"))
    assert values(summary_df.drop("runtime_seconds")) == [
        (0, 20, 0, "PASS", 0, 0, 0, 0, 0)
    ]
    assert "Verdict: PASS" in read_report_text(tmp_path / "out")
    assert read_csv_rows(tmp_path / "out" / batch.CUSTOMER_RISK_PROFILE) == [[]]


def test_edge_case_states_round_trip_as_partition_values(spark, odd_dir, as_if_huge):
    stored_df = outputs.clean_transactions_load(
        spark, odd_dir, settings=EXACT_QUANTILE_SETTINGS
    )
    empty_to_null_sql = "SELECT * REPLACE (nullif(state, '') AS state)"
    assert_results_equal(
        stored_df,
        run_duckdb_query(
            odd_dir, f"{empty_to_null_sql} FROM ({features.EXACTLY_ENRICHED_CLEAN_SQL})"
        ),
    )


def test_batch_run_shuffles_history_once_and_avoids_full_scan_for_alerts(
    spark, table_of, tmp_path
):
    n_rows = 3000
    df = table_of(
        [
            make_txn(k % 9, customer_id=k % 7, is_fraud=int(k % 50 == 0))
            for k in range(n_rows)
        ]
    )
    small_pages_conf = {"parquet.page.row.count.limit": "100"}
    with configured(spark, small_pages_conf), counted_work(spark) as metrics:
        output_dfs = batch.write_outputs(df, str(tmp_path))
    assert output_dfs[batch.FRAUD_ALERTS].count() == 60
    assert n_rows <= metrics["shuffled"] < 1.5 * n_rows
    # Two scans for the report, and one each for histories, quantile, clean table and summaries.
    assert metrics["read"] < 7.5 * n_rows


def test_batch_outputs_match_standalone_jobs_on_edge_cases(
    spark, odd_dir, as_if_huge, tmp_path
):
    output_dfs = batch.write_outputs(
        read_transactions(spark, odd_dir), str(tmp_path), SETTINGS
    )
    standalone_jobs = {
        batch.CLEAN_TRANSACTIONS: outputs.clean_transactions_load,
        batch.FRAUD_ALERTS: outputs.fraud_alerts_load,
        batch.MONTHLY_SUMMARY: outputs.monthly_summary_export,
        batch.CUSTOMER_RISK_PROFILE: outputs.customer_risk_profile_export,
    }
    for name, job in standalone_jobs.items():
        assert_results_equal(output_dfs[name], job(spark, odd_dir))


def test_large_transaction_flags_match_enrichment_with_many_input_files(
    spark, table_of, tmp_path
):
    amount = (F.abs(F.hash("id")) % 1_000_000).cast(MONEY_TYPE).alias(AMOUNT)
    amounts_df = spark.range(60_000, numPartitions=100).select(amount)
    amounts_df.crossJoin(
        F.broadcast(table_of([make_txn(1)]).drop(AMOUNT))
    ).write.parquet(f"{tmp_path}/in")
    input_df = spark.read.parquet(f"{tmp_path}/in")
    with configured(spark, {"spark.sql.shuffle.partitions": "100"}):
        output_dfs = batch.write_outputs(
            input_df, str(tmp_path), outputs=[batch.CLEAN_TRANSACTIONS]
        )
    result_dfs = output_dfs[batch.CLEAN_TRANSACTIONS], enrichment.enrich(input_df)
    assert_results_equal(
        *(df.filter("is_large_transaction").select(AMOUNT) for df in result_dfs)
    )


def test_full_load_overwrites_all_partitions(spark, folder_of, tmp_path):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for state in ("Old", "New"):
            data_dir = folder_of([make_txn(1, state=state)])
            stored_df = outputs.clean_transactions_load(spark, data_dir, str(tmp_path))
    assert values(stored_df, "state") == ["New"]


def test_backfill_does_not_modify_other_partitions(table_of, tmp_path):
    df = table_of(
        [make_txn(k, k, state=state) for k, state in enumerate(["A", "a", "B"] * 2)]
    )
    batch.write_clean(enrichment.enrich(df.filter("transaction_id < 3")), str(tmp_path))

    def get_other_partition_mtimes():
        return {file: file.stat().st_mtime_ns for file in tmp_path.glob("state=[aB]/*")}

    mtimes_before = get_other_partition_mtimes()
    for _ in range(2):
        stored_df = batch.backfill_clean(df, str(tmp_path), ["A"], SETTINGS)
        assert values(stored_df, "transaction_id") == [0, 1, 2, 3]
    assert get_other_partition_mtimes() == mtimes_before
    assert_results_equal(
        stored_df.filter("state = 'A'"),
        enrichment.enrich(df, SETTINGS).filter("state = 'A'"),
    )


def test_backfill_clears_selected_partition_with_no_source_rows(table_of, tmp_path):
    batch.write_clean(
        enrichment.enrich(table_of([make_txn(1, state="A/'x"), make_txn(2)])),
        str(tmp_path),
    )
    corrected_df = table_of([make_txn(1, state="C"), make_txn(2)])
    for _ in range(2):
        stored_df = batch.backfill_clean(
            corrected_df, str(tmp_path), ["A/'x", "C", "Nowhere"]
        )
        assert values(stored_df, "transaction_id", "state") == [(1, "C"), (2, "North")]


@pytest.mark.parametrize("n_files", [1, 4])
def test_export_writes_requested_file_count_in_sort_order(
    spark, sample_dir, tmp_path, n_files
):
    profiles_df = summary_jobs.customer_profiles(spark, sample_dir)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sinks.write_sorted_csv(
            profiles_df, str(tmp_path), summaries.risk_sort_order(), n_files
        )
    files = read_csv_rows(tmp_path)
    sort_keys = [
        descending_sort_key(c["fraud_incidents"], c["max_risk_score"])
        for f in files
        for c in f
    ]
    assert len(files) == n_files
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == profiles_df.count()


def test_outputs_derived_from_clean_table_match_sql(
    spark, odd_dir, tmp_path, as_if_huge
):
    output_dfs = batch.write_outputs(read_transactions(spark, odd_dir), str(tmp_path))
    assert_results_equal(
        output_dfs[batch.FRAUD_ALERTS],
        run_duckdb_query(odd_dir, alerts.FRAUD_ALERTS_SQL),
    )
    assert_results_equal(
        output_dfs[batch.CUSTOMER_RISK_PROFILE],
        run_duckdb_query(odd_dir, summary_jobs.CUSTOMER_PROFILES_SQL),
    )


@pytest.mark.parametrize("n", [5, 1500])
def test_preview_matches_top_n_enriched_rows(spark, odd_dir, n):
    order_by = "received_at DESC, transaction_id NULLS FIRST"
    expected = run_duckdb_query(
        odd_dir, f"{features.EXACTLY_ENRICHED_SQL} ORDER BY {order_by} LIMIT {n}"
    )
    assert_results_equal(
        features.enriched_preview(spark, odd_dir, n, EXACT_QUANTILE_SETTINGS).drop(
            "place"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (summary_jobs.customers_by_risk, ["fraud_incidents", "max_risk_score"]),
        (alerts.alerts_by_score, ["risk_score"]),
    ],
)
def test_ranked_outputs_are_sorted_by_descending_risk(spark, odd_dir, job, columns):
    sort_keys = [
        descending_sort_key(*row)
        for row in job(spark, odd_dir).select(columns).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_quarantined_and_accepted_rows_reconcile_with_input(spark, odd_dir, tmp_path):
    n_quarantined = quality.quality_quarantine(spark, odd_dir, str(tmp_path)).count()
    stored_df = spark.read.parquet(str(tmp_path / "screened"))
    assert_results_equal(
        stored_df.select(*TRANSACTION_COLUMNS), read_transactions(spark, odd_dir)
    )
    assert (
        stored_df.filter("outcome = 'accepted'").count()
        == stored_df.count() - n_quarantined
        > 0
    )


def test_records_with_null_id_are_quarantined(spark, folder_of, tmp_path):
    ledger.deduplicated_ledger_load(
        spark, folder_of([make_txn(1), make_txn(None, 7)]), str(tmp_path)
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "deduplicated" / "without_id"))
    assert values(quarantined_df, "transaction_amount") == [7]


def test_staged_data_is_written_under_checkpoint_dir(spark):
    [file] = folders.stage(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_directories_created_within_it(spark):
    def create_scratch_dir():
        return Path(folders.create_scratch_folder(spark, "trial"))

    existing_dir = create_scratch_dir()
    with folders.short_lived_scratch(spark):
        with folders.short_lived_scratch(spark, keep_last=True):
            intermediate_dir = create_scratch_dir()
            result_dir = create_scratch_dir()
        assert result_dir.exists() and not intermediate_dir.exists()
    assert existing_dir.exists() and not result_dir.exists()
