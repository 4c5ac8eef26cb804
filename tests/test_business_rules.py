"""Boundary tests for the business rules, checked against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgersift import RiskPolicy, RowRule, Settings, config
from ledgersift.operators import audits, enrichment, quality, summaries
from ledgersift.plans import features
from ledgersift.plans.books import SETTINGS
from ledgersift.schema import TRANSACTION_COLUMNS
from tests.support import (
    after,
    assert_results_equal,
    run_duckdb_query,
    make_txn,
    values,
)

EXACT_QUANTILE_SETTINGS = replace(SETTINGS, exact_quantile=True)


def collect_sorted_by_id(df, *columns):
    """Collect the values of the given columns, ordered by transaction ID."""
    rows = values(df, "transaction_id", *columns)
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def make_txn_per_customer(*customer_overrides):
    return [
        make_txn(k, customer_id=k, **overrides)
        for k, overrides in enumerate(customer_overrides)
    ]


def test_spike_flag_uses_previous_amount_regardless_of_status(table_of):
    amounts = ["0.70", "2.10", "6.31", None, "500", "-5", "0", "0.01"]
    rows = [
        make_txn(k, amount, transaction_status="Failed")
        for k, amount in enumerate(amounts)
    ]
    spike_flags = collect_sorted_by_id(
        enrichment.with_risk_and_spike_columns(table_of(rows[::-1])), "spike_flag"
    )
    assert spike_flags == [False, False, True, False, False, False, True, True]


def test_hour_bands_and_weekends(table_of):
    hours = [0, 5, 6, 11, 12, 17, 18, -1, None]
    rows = [
        make_txn(k, at=after(days=k), transaction_hour=hour)
        for k, hour in enumerate(hours)
    ]
    calendar_df = enrichment.with_calendar(table_of(rows))
    expected_bands = (
        ["NIGHT"] * 2 + ["MORNING"] * 2 + ["AFTERNOON"] * 2 + ["EVENING"] * 3
    )
    assert collect_sorted_by_id(calendar_df, "hour_band") == expected_bands
    assert collect_sorted_by_id(calendar_df, "txn_day_of_week") == [
        4,
        5,
        6,
        7,
        1,
        2,
        3,
        4,
        5,
    ]
    assert values(calendar_df.filter("is_weekend"), "transaction_id") == [3, 4]


def test_usd_amount_rounds_half_away_from_zero(table_of):
    converted_df = enrichment.with_usd_amount(
        table_of([make_txn(1, "19.50"), make_txn(2, "-19.50")])
    )
    assert collect_sorted_by_id(converted_df, "amount_usd") == [
        Decimal("5.27"),
        Decimal("-5.27"),
    ]


def test_customer_risk_tiers(table_of):
    rows = [
        *(make_txn(k, 4**k, customer_id=1) for k in range(4)),
        *(make_txn(k, 4**k, customer_id=2) for k in range(4, 7)),
        make_txn(7, "10.00", customer_id=3, credit_score=579),
        make_txn(8, "10.01", customer_id=3, credit_score=580),
        make_txn(9, customer_id=4, credit_score=579, is_fraud=None),
        make_txn(10, customer_id=5, is_fraud=1),
        make_txn(11, customer_id=6, is_fraud=1, transaction_status="Failed"),
    ]
    clean_df = enrichment.filter_successful(
        enrichment.with_risk_and_spike_columns(table_of(rows))
    )
    profiles_df = summaries.build_customer_profiles(clean_df)
    tiers = dict(values(profiles_df, "customer_id", "customer_risk_tier"))
    assert tiers == {1: "MEDIUM", 2: "LOW", 3: "LOW", 4: "MEDIUM", 5: "HIGH"}
    rounded_averages = values(
        profiles_df.filter("customer_id = 3"), "avg_credit_score", "avg_amount"
    )
    assert rounded_averages == [(580.0, Decimal("10.01"))]


def test_enrichment_applies_custom_settings(table_of):
    policy = RiskPolicy(
        amount_limit=Decimal(150), amount_weight=7, high_from=7, spike_factor=1
    )
    settings = Settings(
        policy, usd_rate=Decimal(2), large_quantile=0.5, as_of=date(2024, 1, 1)
    )
    enriched_df = enrichment.enrich(
        table_of([make_txn(1, 100), make_txn(2, 200)]), settings
    )
    columns = [
        "risk_label",
        "spike_flag",
        "amount_usd",
        "is_large_transaction",
        "days_since_txn",
    ]
    assert collect_sorted_by_id(enriched_df, *columns) == [
        ("LOW", False, 200, True, -9),
        ("HIGH", True, 400, True, -9),
    ]


def test_unknown_columns_pass_through(table_of, as_if_huge):
    df = table_of([make_txn(k) for k in range(200)]).withColumn(
        "branch.code", F.lit("B7")
    )
    enriched_df = enrichment.enrich(df)
    assert enriched_df.columns == [
        *TRANSACTION_COLUMNS,
        "branch.code",
        *enrichment.DERIVED_COLUMNS,
    ]
    assert values(enriched_df, "branch.code") == ["B7"] * 200


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_enrichment_with_exact_quantile_matches_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    enriched_df = features.enriched_transactions(
        spark, data_dir, EXACT_QUANTILE_SETTINGS
    )
    assert_results_equal(
        enriched_df, run_duckdb_query(data_dir, features.EXACTLY_ENRICHED_SQL)
    )
    clean_df = features.clean_transactions(spark, data_dir, EXACT_QUANTILE_SETTINGS)
    assert_results_equal(
        clean_df, run_duckdb_query(data_dir, features.EXACTLY_ENRICHED_CLEAN_SQL)
    )


@pytest.mark.parametrize(
    "job", [features.enriched_transactions, features.large_transaction_flag]
)
def test_approximate_large_transaction_flag_uses_single_threshold_near_p95(
    spark, sample_dir, job
):
    rows = values(job(spark, sample_dir), "transaction_amount", "is_large_transaction")
    assert all(flag is None for amount, flag in rows if amount is None)
    flags = [flag for amount, flag in rows if amount is not None]
    assert flags == sorted(flags)
    assert 0.04 <= sum(flags) / len(flags) <= 0.06


def test_preview_shows_most_recently_received_rows(spark, folder_of):
    data_dir = folder_of([make_txn(k, 4**k, after(hours=k)) for k in range(7)])
    preview_df = features.enriched_preview(spark, data_dir, n=2)
    assert values(preview_df, "place", "transaction_id", "spike_flag") == [
        (1, 6, True),
        (2, 5, True),
    ]


def get_quality_verdict(df, rules=config.ROW_RULES):
    return values(
        quality.run_checks(df, rules).filter("check_name = 'verdict'"), "subject", "n"
    )[0]


def test_only_rules_marked_as_issues_fail_the_report(table_of):
    df = table_of(
        [make_txn(1, 0, credit_score=300), make_txn(2, is_fraud=2, credit_score=850)]
    )
    assert get_quality_verdict(df) == ("PASS", 0)
    strict_rule = replace(config.INVALID_FRAUD_FLAG, is_issue=True)
    assert get_quality_verdict(
        df, [strict_rule, RowRule("free", "transaction_amount = 0")]
    ) == ("FAIL", 2)


def test_outages_require_normally_populated_column_but_not_high_daily_volume(table_of):
    def make_daily_txns(day_offset, n_rows, **overrides):
        return [
            make_txn(k, at=after(days=day_offset), narration=None, **overrides)
            for k in range(n_rows)
        ]

    rows = (
        make_daily_txns(0, 200)
        + make_daily_txns(1, 30, credit_score=None)
        + make_daily_txns(2, 5, credit_score=None)
    )
    outages = values(
        audits.detect_column_outages(table_of(rows)), "received_date", "column_name"
    )
    assert outages == [(after(days=n).date(), "credit_score") for n in (1, 2)]


def test_null_ids_count_as_one_id(table_of):
    df = table_of([make_txn(None), make_txn(None), make_txn(None), make_txn(1)])
    assert values(quality.count_duplicate_ids(df)) == [(2, True)]
