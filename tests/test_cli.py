"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgersift import batch, catalog
from ledgersift.cli import main
from tests.support import NOON, make_arrow_table, make_txn, values, write_csv

pytestmark = pytest.mark.usefixtures("spark")


def test_run_writes_all_outputs(tmp_path, capsys):
    csv_path = write_csv(
        tmp_path / "feed.csv", [make_txn("T1", 10), make_txn("T2", 99)]
    )
    options = ["--usd-rate", "0.5", "--as-of", "2024-01-12"]
    main(["run", csv_path, str(tmp_path / "out"), *options])
    assert {output_dir.name for output_dir in (tmp_path / "out").iterdir()} == set(
        batch.OUTPUTS
    )
    clean_table = pq.read_table(tmp_path / "out" / batch.CLEAN_TRANSACTIONS)
    columns = ["transaction_id", "amount_usd", "days_since_txn", "spike_flag"]
    assert values(clean_table, *columns) == [("T1", 5, 2, False), ("T2", 49.5, 2, True)]
    assert "PASS" in capsys.readouterr().out


def test_run_reports_missing_columns(tmp_path, capsys):
    csv_path = write_csv(tmp_path / "feed.csv", [{"transaction_id": 1}])
    with pytest.raises(SystemExit) as exc_info:
        main(["run", csv_path, str(tmp_path / "out")])
    assert exc_info.value.code == 1 and "customer_id" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_list_shows_description_for_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.discover_jobs().keys()


def test_job_saves_its_result(folder_of, tmp_path):
    main(
        [
            "job",
            "table_shape",
            folder_of([make_txn(1)]),
            "--save",
            str(tmp_path / "shape"),
        ]
    )
    assert values(pq.read_table(tmp_path / "shape")) == [(1, 20)]


def test_run_generates_alerts_from_float_formatted_numbers(tmp_path):
    row = make_txn(1) | {
        "credit_score": "500.0",
        "is_fraud": "1.0",
        "transaction_amount": "1.5E7",
    }
    main(["run", write_csv(tmp_path / "feed.csv", [row]), str(tmp_path / "out")])
    assert values(
        pq.read_table(tmp_path / "out" / batch.FRAUD_ALERTS), "risk_score"
    ) == [70]


@pytest.mark.parametrize("name", ["transaction_age", "enriched_transactions"])
def test_job_computes_age_as_of_given_date_or_today(folder_of, tmp_path, name):
    data_dir = folder_of([make_txn(1)])
    main(
        [
            "job",
            name,
            data_dir,
            "--save",
            str(tmp_path / "then"),
            "--as-of",
            "2024-01-15",
        ]
    )
    main(["job", name, data_dir, "--save", str(tmp_path / "now")])
    as_of_age, current_age = values(pq.read_table(tmp_path), "days_since_txn")
    assert as_of_age == 5 and abs(current_age - (date.today() - NOON.date()).days) <= 1


def test_job_accepts_region_option_only_when_supported(folder_of, capsys):
    data_dir = folder_of([make_txn(1, state="Far West"), make_txn(2)])
    main(["job", "regional_clean_read", data_dir, "--region", "Far West", "South"])
    stdout = capsys.readouterr().out
    assert "Far West" in stdout and "North" not in stdout
    with pytest.raises(SystemExit, match="--region"):
        main(["job", "table_shape", data_dir, "--region", "South"])


def test_stream_processes_existing_files_in_landing_directory(tmp_path, capsys):
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table("bank_txns", [make_txn(1, "123.45")]),
        tmp_path / "in" / "0.parquet",
    )
    main(["stream", "monthly_summary", str(tmp_path / "out"), str(tmp_path / "in")])
    assert "123.45" in capsys.readouterr().out


def test_ingest_loads_files_from_landing_directory(tmp_path):
    (tmp_path / "in").mkdir()
    write_csv(tmp_path / "in" / "feed.csv", [make_txn(7)])
    main(["ingest", str(tmp_path / "out"), str(tmp_path / "in")])
    assert values(pq.read_table(tmp_path / "out" / "table"), "transaction_id") == [7]
