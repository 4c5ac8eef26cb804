"""Check that streaming jobs update earlier results and resume correctly after a restart."""

import pyarrow.parquet as pq
import pytest

from ledgersift import catalog
from ledgersift.session import configured
from ledgersift.sources import tables
from ledgersift.streaming.aggregates import FraudAlarms
from ledgersift.streaming.alerts import LiveAlerts
from ledgersift.streaming.bursts import ActivityBursts
from ledgersift.streaming.replay import replay
from ledgersift.streaming.settlement import PendingSettlement
from tests.support import (
    INVALID_PARQUET_BYTES,
    after,
    make_amendment,
    make_arrow_table,
    assert_results_equal,
    run_duckdb_query,
    make_txn,
    values,
)


class StreamJobHarness:
    """Test harness that manages a streaming job and its landing directories."""

    def __init__(self, spark, kind, base_dir):
        self.job = kind(spark, str(base_dir / "job"))
        self._landings = {name: base_dir / name for name in kind.feeds}
        for landing_dir in self._landings.values():
            landing_dir.mkdir()

    def deliver(self, *batches):
        """Write one file per source, process all available data, and return the job's result."""
        for (name, landing_dir), rows in zip(self._landings.items(), batches):
            file_index = len(list(landing_dir.iterdir()))
            pq.write_table(
                make_arrow_table(name, rows), landing_dir / f"{file_index}.parquet"
            )
        spark = self.job.spark
        self.job.catch_up(
            *(
                tables.stream(spark, source, str(path))
                for source, path in self._landings.items()
            )
        )
        return self.job.read()


@pytest.fixture
def feeder_of(spark, tmp_path):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda kind: StreamJobHarness(spark, kind, tmp_path)


def test_late_rows_retract_and_reraise_alert(feeder_of):
    harness = feeder_of(LiveAlerts)

    def ingest_and_get_alert_ids(*rows):
        return values(harness.deliver(rows), "transaction_id")

    assert ingest_and_get_alert_ids(
        make_txn(1, 100), make_txn(4, 400, after(hours=3))
    ) == [4]
    assert ingest_and_get_alert_ids(make_txn(2, 200, after(hours=1))) == []
    assert ingest_and_get_alert_ids(make_txn(3, 1, after(hours=2))) == [4]


def test_late_row_merges_two_sessions_into_burst(feeder_of):
    harness = feeder_of(ActivityBursts)
    assert harness.deliver(
        [make_txn(m, at=after(minutes=m)) for m in (0, 30, 90, 120)]
    ).isEmpty()
    bursts_df = harness.deliver(
        [make_txn(60, at=after(minutes=60), received_at=after(days=400))]
    )
    assert values(bursts_df) == [(1, after(minutes=0), after(minutes=120), 5, 0, 500)]


def test_alarm_is_retracted_when_fraud_rate_drops_below_threshold(feeder_of):
    harness = feeder_of(FraudAlarms)
    assert (
        harness.deliver([make_txn(k, is_fraud=int(k < 3)) for k in range(60)]).count()
        == 4
    )
    alarms_df = harness.deliver([make_txn(60, at=after(hours=6))])
    assert values(alarms_df, "period_start", "n_rows") == [(after(hours=-18), 60)]


def test_alarm_is_stored_once_when_window_closes(feeder_of):
    harness = feeder_of(FraudAlarms)
    for hours, n_raised in [(0, 0), (1, 0), (12, 2), (13, 2)]:
        harness.deliver(
            [make_txn(k, at=after(hours=hours), is_fraud=1) for k in range(3)]
        )
        assert harness.job.raised().count() == n_raised
    assert values(harness.job.raised(), "period_end") == [
        after(hours=6),
        after(hours=12),
    ]


def test_alarms_include_arbitrarily_late_rows(feeder_of):
    harness = feeder_of(FraudAlarms)
    harness.deliver(
        [
            make_txn(1, is_fraud=1),
            make_txn(2, is_fraud=1),
            make_txn(3, at=after(days=90)),
        ]
    )
    harness.deliver([make_txn(4, at=after(days=91))])
    assert values(harness.deliver([make_txn(5, is_fraud=1)]), "fraud_rows") == [3] * 4
    assert_results_equal(harness.job.raised(), harness.job.read())


def test_burst_spans_weeks_while_batch_reads_only_its_own_partition(
    feeder_of, tmp_path
):
    harness = feeder_of(ActivityBursts)
    week_boundary_hours = 4 * 24 + 12
    harness.deliver(
        [make_txn(k, at=after(hours=week_boundary_hours, minutes=-k)) for k in (15, 45)]
    )
    [previous_week_file] = tmp_path.glob("job/table/*/part=*/*.parquet")
    original_bytes = previous_week_file.read_bytes()
    previous_week_file.write_bytes(INVALID_PARQUET_BYTES)
    harness.deliver(
        [make_txn(k, at=after(hours=week_boundary_hours, minutes=k)) for k in (15, 45)]
    )
    previous_week_file.write_bytes(original_bytes)
    assert values(harness.job.read(), "n_rows", "total_amount") == [(4, 400)]


def test_pending_record_is_emitted_immediately_and_settled_later(feeder_of):
    harness = feeder_of(PendingSettlement)
    pending_rows = [make_txn(k, transaction_status="Pending") for k in (1, 2)]
    assert values(harness.deliver(pending_rows), "outcome") == ["UNSETTLED"] * 2
    on_time_amendment = make_amendment(7, "UPSERT", make_txn(1, at=after(hours=72)))
    late_amendment = make_amendment(
        8, "UPSERT", make_txn(2, at=after(hours=72, microseconds=1))
    )
    outcomes = values(
        harness.deliver([], [on_time_amendment, late_amendment]),
        "transaction_id",
        "outcome",
    )
    assert outcomes == [(1, "SUCCESS"), (2, "UNSETTLED")]


def test_replay_rejects_job_that_has_already_run(feeder_of, table_of):
    harness = feeder_of(FraudAlarms)
    harness.deliver([make_txn(1)])
    with pytest.raises(ValueError, match="in use"):
        replay(harness.job, table_of([make_txn(1)]))
