"""Tests against hand-calculated results, with rows on both sides of each job's thresholds."""

from datetime import date
from decimal import Decimal

import pytest

from ledgersift.plans import accounts, behaviour, ledger, quality, trends, tuning
from tests.support import NOON, after, make_amendment, make_txn, values

TODAY = NOON.date()


@pytest.fixture
def run(spark, folder_of):
    """Run a job on transactions and return sorted values of the given columns (default: all)."""
    return lambda job, rows, *columns, **tables: values(
        job(spark, folder_of(rows, **tables)), *columns
    )


def test_detects_double_charges_within_120_seconds(run):
    rows = [
        make_txn(i, at=after(seconds=offset))
        for i, offset in enumerate([0, 0, 120, 241])
    ]
    rows.append(make_txn(9, at=after(seconds=242), channel="ATM"))
    assert run(behaviour.double_charges, rows) == [
        (1, 1, 100, 0, 0),
        (2, 1, 100, 1, 120),
    ]


def test_detects_rapid_state_changes_within_one_hour(run):
    locations = [(0, "North"), (1, "NORTH"), (5, None), (3601, "South"), (7202, "West")]
    rows = [
        make_txn(i, at=after(seconds=offset), state=state)
        for i, (offset, state) in enumerate(locations)
    ]
    expected = (3, 1, after(seconds=3601), "South", 1, "NORTH", 3600)
    assert run(behaviour.rapid_state_changes, rows) == [expected]


@pytest.mark.parametrize("success_at, expected", [(1800, [4]), (1801, [3]), (1802, [])])
def test_counts_failed_attempts_within_30_minutes_before_success(
    run, success_at, expected
):
    rows = [
        make_txn(i, at=after(seconds=i), transaction_status="Failed") for i in range(4)
    ]
    rows.append(make_txn(9, at=after(seconds=success_at)))
    assert run(behaviour.failures_then_success, rows, "failed_attempts") == expected


def test_reversal_matching_uses_seven_day_lookback(run):
    rows = [make_txn(1), make_txn(2), make_txn(3, 99, after(days=1))]
    rows += [
        make_txn(8 + i, at=after(days=7, seconds=i), transaction_status="Reversed")
        for i in (0, 1)
    ]
    assert run(behaviour.reversal_matching, rows) == [
        (8, 1, 100, 2, 604_800),
        (9, 1, 100, None, None),
    ]


def test_detects_reactivation_after_90_inactive_days(run):
    history = [(0, 70), (89, 20), (179, 5), (179, 6)]
    rows = [
        make_txn(i, amount, after(days=day)) for i, (day, amount) in enumerate(history)
    ]
    expected = (1, after(days=179).date(), after(days=89).date(), 90, 2, 11, 70)
    assert run(behaviour.dormant_reactivations, rows) == [expected]


def test_detects_split_payments_within_amount_range(run):
    rows = [
        make_txn(i, amount)
        for i, amount in enumerate(["39999.99", 40_000, 50_000, "50000.01"])
    ]
    rows.append(make_txn(9, 45_000, after(days=1)))
    assert run(behaviour.split_payments_below_limit, rows) == [
        (1, TODAY, "DEBIT", 2, 90_000, 1, 0)
    ]


def test_spike_baseline_uses_previous_30_days(run):
    history = [(31, 9000), (30, 10), (2, 20), (1, 30), (0, 60), (0, 80)]
    rows = [
        make_txn(i, amount, after(days=-days_ago))
        for i, (days_ago, amount) in enumerate(history)
    ]
    assert run(behaviour.trailing_baseline_spikes, rows) == [
        (5, NOON, 1, TODAY, 80, 3, 20.0, 4.0)
    ]


def test_new_device_activity_requires_30_days_of_customer_history(run):
    history = [(0, 1), (29, 2), (30, 3), (30, 3), (31, 3), (40, 2)]
    rows = [
        make_txn(i, at=after(days=day), device_id=device)
        for i, (day, device) in enumerate(history)
    ]
    assert run(behaviour.new_device_activity, rows, "device_id", "total_amount") == [
        (3, 200)
    ]


def test_detects_balance_discontinuities(run):
    balances = [900, 800, 650, None, 1]
    rows = [
        make_txn(i, account_balance=balance and Decimal(balance))
        for i, balance in enumerate(balances)
    ]
    rows.append(
        make_txn(9, account_balance=Decimal(101), transaction_direction="credit")
    )
    assert run(accounts.balance_continuity_check, rows) == [(2, 1, 800, 700, 650, -50)]


def test_average_daily_balance_forward_fills_closing_balances(run):
    balances = [(49, 9000), (49, 500), (60, 190)]
    rows = [
        make_txn(i, at=after(days=day), account_balance=Decimal(balance))
        for i, (day, balance) in enumerate(balances)
    ]
    # March has nine days at 500 and 22 at 190.
    expected = [(1, date(2024, 2, 1), 2, 500, 0), (1, date(2024, 3, 1), 31, 280, 22)]
    assert run(accounts.average_daily_balance, rows) == expected


def test_kyc_status_history_and_unverified_exposure(run):
    statuses = ["Verified", None, "VERIFIED", "Expired", "Pending"]
    rows = [
        make_txn(i, 49_997 + i, after(days=i), kyc_status=status)
        for i, status in enumerate(statuses)
    ]
    expired_date = date(2024, 1, 13)
    pending_date = date(2024, 1, 14)
    assert run(accounts.kyc_status_history, rows) == [
        (1, 1, "VERIFIED", TODAY, expired_date, False, 2),
        (1, 2, "EXPIRED", expired_date, pending_date, False, 1),
        (1, 3, "PENDING", pending_date, None, True, 1),
    ]
    assert run(accounts.unverified_kyc_exposure, rows) == [
        (1, "PENDING", expired_date, 88, 2, 100_001, 1)
    ]


def test_flags_fraud_surges_above_three_times_28_day_mean(run):
    fraud_counts = [(0, 28), (28, 3), (29, 3)]
    rows = [
        make_txn(i, at=after(days=day), is_fraud=1)
        for day, count in fraud_counts
        for i in range(count)
    ]
    actual = run(
        trends.daily_fraud_surges, rows, "transaction_date", "baseline", "is_surge"
    )
    assert [row[1:] for row in actual] == [(0, True), (1, False), (3 / 28, True)]


def test_monthly_trend_compares_only_consecutive_months_and_resets_ytd(run):
    rows = [
        make_txn(i, amount, after(days=day))
        for i, (day, amount) in enumerate([(-20, 80), (0, 100), (60, 50)])
    ]
    assert run(
        trends.monthly_channel_trend, [*rows, make_txn(9, 300, channel=None)]
    ) == [
        (2023, 12, "Web", 80, None, None, 1, 80),
        (2024, 1, None, 300, None, None, 0.75, 300),
        (2024, 1, "Web", 100, 80, 0.25, 0.25, 100),
        (2024, 3, "Web", 50, None, None, 1, 150),
    ]


def test_distinguishes_null_segments_from_subtotals(run):
    rows = [make_txn(1, state=None, is_fraud=1), make_txn(2), make_txn(3, is_fraud=2)]
    actual = run(
        trends.fraud_rate_by_segment, rows, "all_states", "state", "fraud_rate"
    )
    assert (
        actual
        == [(False, None, 1)] * 4 + [(False, "North", 0)] * 4 + [(True, None, 0.5)] * 4
    )


def test_aggregates_fraud_and_spikes_by_weekday_and_hour_band(run):
    rows = [
        make_txn(1),
        make_txn(2, 301, is_fraud=1),
        make_txn(3, at=after(days=3, hours=17)),
    ]
    expected = [(1, "NIGHT", True, 1, 0, 0, 0), (4, "AFTERNOON", False, 2, 1, 1, 0.5)]
    assert run(trends.fraud_by_weekday_and_hour_band, rows) == expected


def test_fraud_pattern_requires_five_frauds_and_lift_of_two(run):
    null_fields = dict.fromkeys(
        ["account_type", "kyc_status", "merchant_category", "state"]
    )
    rows = [
        make_txn(i, is_fraud=i % 2, channel=["Web", "atm"][i % 2], **null_fields)
        for i in range(10)
    ]
    expected = [
        ("channel=ATM", 1, 5, 5, 2),
        ("channel=ATM;hour_band=AFTERNOON", 2, 5, 5, 2),
    ]
    assert run(trends.fraud_attribute_patterns, rows) == expected
    assert run(trends.fraud_attribute_patterns, rows[1:]) == []


class TestRuleTuning:
    ROWS = (
        make_txn(1, credit_score=580),
        make_txn(2, 300, credit_score=579, is_fraud=1),
        make_txn(3, "50000.01", kyc_status="Pending"),
        make_txn(4, 50_000, kyc_status="Pending", is_fraud=1),
    )

    def test_overlap(self, run):
        assert run(tuning.alert_rule_overlap, self.ROWS) == [
            (False, False, False, False, 1, 100),
            (False, True, False, True, 1, Decimal("50000.01")),
            (True, False, False, False, 1, 50_000),
            (True, False, True, False, 1, 300),
        ]

    def test_precision(self, run):
        assert run(tuning.risk_signal_precision, self.ROWS) == [
            ("high_amount", 1, 0, 0, 0),
            ("low_balance", 0, 0, None, 0),
            ("poor_credit", 1, 1, 1, 0.5),
            ("spike", 1, 0, 0, 0),
            ("unverified", 2, 1, 0.5, 0.5),
            ("unverified_high_amount", 1, 0, 0, 0),
        ]

    def test_cutoffs(self, run):
        expected = [
            (0, 1, 4, 2, 0.5, 1),
            (10, 1, 3, 2, 2 / 3, 1),
            (20, 2, 2, 1, 0.5, 0.5),
        ]
        assert run(tuning.risk_score_cutoff_curve, self.ROWS) == expected

    def test_backtest(self, run):
        weights = {
            f"{name}_weight": 10
            for name in ("fraud", "credit", "balance", "kyc", "amount")
        }
        limits = {
            "credit_limit": 581,
            "balance_limit": Decimal(0),
            "amount_limit": Decimal(10**6),
        }
        policy = {
            "policy_id": 2,
            "policy_name": "trial",
            "spike_factor": Decimal(2),
            "high_from": 20,
        }
        actual = run(
            tuning.risk_policy_backtest,
            self.ROWS,
            risk_policies=[policy | weights | limits],
        )
        assert actual == [(2, "trial", 2, 2, 3, 1)]


def test_fraud_label_correction_uses_last_amendment_that_changed_label(run):
    rows = [
        make_txn(1),
        make_txn(1, received_at=after(days=1)),
        make_txn(2, is_fraud=None),
        make_txn(3, is_fraud=1),
        make_txn(4),
    ]
    label_updates = [
        (1, 2, 1),
        (1, 40, 1),
        (2, 5, 1),
        (3, 1, 0),
        (3, 2, 1),
        (3, 9, 0),
        (4, 1, 1),
        (4, 2, 0),
    ]
    amendments = [
        make_amendment(
            i, "UPSERT", make_txn(txn_id, is_fraud=label, received_at=after(days=day))
        )
        for i, (txn_id, day, label) in enumerate(label_updates)
    ]
    assert run(ledger.fraud_label_corrections, rows, txn_amendments=amendments) == [
        (1, 1, 100, "CONFIRMED", 2, False),
        (2, 1, 100, "CONFIRMED", 5, False),
        (3, 1, 100, "CLEARED", 9, True),
    ]


def test_groups_pending_transactions_by_age_band(run):
    ages = [-1, 0, 7, 8, 30, 31, 90, 91]
    pending_fields = {"transaction_status": "Pending", "received_at": NOON}
    rows = [
        make_txn(i, at=after(days=51 - age), **pending_fields)
        for i, age in enumerate(ages)
    ]
    settlements = [
        make_amendment(i, "UPSERT", make_txn(i, at=after(days=49 + i))) for i in (1, 2)
    ]
    columns = ["oldest_days", "age_band", "n_items"]
    assert run(
        ledger.pending_ageing_report, rows, *columns, txn_amendments=settlements
    ) == [
        (-1, "FUTURE", 1),
        (7, "0-7", 1),
        (30, "8-30", 2),
        (90, "31-90", 2),
        (91, "OVER_90", 1),
    ]


def test_reports_column_outage_and_evidence_for_single_row_day(run):
    rows = [make_txn(i) for i in range(4)] + [
        make_txn(9, at=after(days=1), credit_score=None)
    ]
    [(column, evidence)] = run(quality.column_outages, rows, "column_name", "evidence")
    assert (column, evidence) == ("credit_score", pytest.approx(2))
