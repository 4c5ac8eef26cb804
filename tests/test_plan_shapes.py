"""Regression tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from ledgersift import catalog
from tests.support import get_physical_plan

JOBS = catalog.discover_jobs()


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash shuffle in the plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def get_scanned_columns(plan: str) -> set[str]:
    scans = "".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    return set(re.findall(r"([a-z_]+)#", scans))


@pytest.mark.parametrize(
    "name, keys",
    [
        ("risk_score_breakdown", []),
        ("large_transactions_exact", []),
        ("enriched_transactions", ["lane", "customer_id"]),
        ("spending_spikes", ["customer_id"]),
        ("balance_continuity_check", ["customer_id", "transaction_id"]),
    ],
)
def test_splitting_hot_keys_adds_no_shuffle(spark, sample_dir, as_if_huge, name, keys):
    assert get_shuffle_keys(get_physical_plan(JOBS[name](spark, sample_dir))) == keys


def test_preview_prunes_columns_for_previous_row_lookup(spark, small_dir):
    plan = get_physical_plan(JOBS["enriched_preview"](spark, small_dir))
    table_scans = "".join(line for line in plan.splitlines() if "bank_txns" in line)
    assert len(
        get_scanned_columns(table_scans)
    ) == 6 and "customer_id" not in get_shuffle_keys(plan)


def test_daily_rates_use_broadcast_join(spark, small_dir):
    plan = get_physical_plan(JOBS["usd_at_daily_rate"](spark, small_dir))
    assert "BroadcastHashJoin" in plan and not get_shuffle_keys(plan)


def test_spikes_scan_six_columns_once(spark, sample_dir, as_if_huge):
    plan = get_physical_plan(JOBS["spending_spikes"](spark, sample_dir))
    assert "_slice" in plan
    assert plan.count("FileScan") == 1 and len(get_scanned_columns(plan)) == 6


def test_alerts_skip_quantile_and_prune_narration_column(spark, small_dir):
    plan = get_physical_plan(JOBS["fraud_alerts"](spark, small_dir))
    assert "percentile" not in plan and "narration" not in get_scanned_columns(plan)


@pytest.mark.parametrize(
    "name, column",
    [("regional_clean_read", "state"), ("high_risk_alert_read", "risk_label")],
)
def test_readers_use_partition_pruning(spark, small_dir, name, column):
    assert re.search(
        rf"PartitionFilters: \[[^\]]*{column}#",
        get_physical_plan(JOBS[name](spark, small_dir)),
    )


@pytest.mark.parametrize("name", ["top_alerts", "riskiest_customers"])
def test_top_n_jobs_avoid_global_sort(spark, small_dir, name):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
