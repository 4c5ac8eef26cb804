"""Tests for approximation error bounds, exact quantiles and unbiased sampling."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.operators import quantiles, ranking, sketches
from ledgersift.plans import alerts, estimates, sql_parts
from ledgersift.schema import AMOUNT
from tests.support import run_duckdb_query, make_txn, values

CENTS = (
    st.integers(1 - 10**18, 10**18 - 1)
    | st.integers(10**17, 10**17 + 3)
    | st.integers(-2, 2)
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_near_quantile(estimate, sorted_values, quantile, slack=0):
    n_at_or_below = bisect_right(sorted_values, estimate)
    n_below = bisect_left(sorted_values, estimate)
    min_rank, max_rank = (
        (quantile + error) * len(sorted_values) for error in (-0.01, 0.01)
    )
    return (
        n_below < n_at_or_below
        and n_at_or_below >= min_rank - slack
        and n_below <= max_rank + slack
    )


def is_near_count(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.lists(CENTS, min_size=1, max_size=60))
def test_exact_quantiles_match_sort_based_reference(table_of, cents):
    amounts = sorted(Decimal(value).scaleb(-2) for value in cents)
    df = table_of([make_txn(k, amount) for k, amount in enumerate([*amounts, None])])
    percentiles = [0, 10, 50, 95, 100]
    expected = [
        amounts[max(math.ceil(p * len(amounts) / 100), 1) - 1] for p in percentiles
    ]
    assert quantiles.exact_quantiles(df, [p / 100 for p in percentiles]) == expected


def test_large_amount_threshold(spark, data_dir):
    amounts = values(
        run_duckdb_query(data_dir, f"FROM bank_txns WHERE {AMOUNT} IS NOT NULL"), AMOUNT
    )
    [(n_amounts, threshold, n_large)] = values(
        estimates.large_amount_threshold(spark, data_dir)
    )
    assert n_amounts == len(amounts)
    assert is_near_quantile(threshold, amounts, 0.95)
    assert n_large == sum(amount >= threshold for amount in amounts)


def test_segment_quantiles(spark, data_dir):
    amounts_by_segment = defaultdict(list)
    table = run_duckdb_query(data_dir, f"FROM bank_txns WHERE {AMOUNT} IS NOT NULL")
    for state, channel, amount in values(table, "state", "channel", AMOUNT):
        amounts_by_segment[state, channel].append(amount)
    result = values(estimates.segment_amount_quantiles(spark, data_dir))
    assert len(result) == len(amounts_by_segment)
    for state, channel, n_amounts, max_amount, *percentiles in result:
        amounts = amounts_by_segment[state, channel]
        assert (n_amounts, max_amount) == (len(amounts), amounts[-1])
        assert percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.99)):
            assert is_near_quantile(estimate, amounts, quantile, slack=1)


def test_active_customers(spark, data_dir):
    query = f"""
        WITH active AS (
            FROM bank_txns
            WHERE {sql_parts.SUCCESS} AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
        )
        SELECT day, count(*) FILTER (day = transaction_date),
            count(DISTINCT customer_id) FILTER (day = transaction_date), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT transaction_date AS day FROM active)
        JOIN active ON day - transaction_date BETWEEN 0 AND 29 GROUP BY day
    """
    result = values(estimates.active_customers_estimate(spark, data_dir))
    for row, expected in zip(
        result, values(run_duckdb_query(data_dir, query)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert is_near_count(row[2], expected[2]) and is_near_count(row[3], expected[3])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {1: 100_000, 2: 300, 3: 149}
    customer_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 AND id < 900 THEN 2"
    customer_expr += " WHEN id % 3 = 2 AND id < 447 THEN 3 ELSE -id END AS customer_id"
    heavy_hitters = values(
        sketches.find_heavy_hitters(spark.range(300_000).selectExpr(customer_expr))
    )
    assert [(row[0], row[2]) for row in heavy_hitters] == [(1, 300_000), (2, 300_000)]
    assert all(
        abs(estimate - exact_counts[customer_id]) <= 150
        for customer_id, estimate, _ in heavy_hitters
    )


def test_heavy_hitter_customers_meet_frequency_bounds(spark, data_dir):
    table = run_duckdb_query(data_dir, "FROM bank_txns WHERE customer_id IS NOT NULL")
    exact_counts = Counter(values(table, "customer_id"))
    heavy_hitters = set(
        values(estimates.heavy_customers(spark, data_dir), "customer_id")
    )
    assert {
        customer_id
        for customer_id, n in exact_counts.items()
        if n >= 0.001 * exact_counts.total()
    } <= heavy_hitters
    assert all(
        exact_counts[customer_id] >= 0.0005 * exact_counts.total()
        for customer_id in heavy_hitters
    )


def test_column_profile(spark, data_dir):
    table = run_duckdb_query(data_dir, "FROM bank_txns")
    profile = values(estimates.column_profile(spark, data_dir))
    assert [row[0] for row in profile] == sorted(table.column_names)
    for name, n_rows, null_count, null_percent, distinct_count in profile:
        assert (n_rows, null_count) == (table.num_rows, table[name].null_count)
        assert abs(float(null_percent) - 100 * null_count / n_rows) <= 0.05
        assert is_near_count(distinct_count, len(table[name].drop_null().unique()))


def test_review_sample_takes_exactly_two_percent_of_each_label(spark, data_dir):
    columns = ["transaction_id", "received_at", "risk_label"]
    population = set(
        values(run_duckdb_query(data_dir, f"FROM {sql_parts.ALERTS}"), *columns)
    )
    stratum_sizes = Counter(label for *_, label in population)
    sample = values(alerts.alert_review_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert {row[:3] for row in sample} <= population
    sample_sizes = Counter(row[2:] for row in sample)
    assert sample_sizes == {
        (label, n): math.ceil(n / 50) for label, n in stratum_sizes.items()
    }


def test_sample_is_deterministic_per_seed_and_uniform(spark):
    population_df = spark.range(20_000).selectExpr("id", "'all' AS stratum")

    def sample_ids(df, seed):
        return values(ranking.stratified_sample(df, "stratum", 10, seed), "id")

    baseline_ids = sample_ids(population_df, seed=1)
    assert baseline_ids == sample_ids(
        population_df.repartition(3).sortWithinPartitions("id", ascending=False), seed=1
    )
    assert 120 < len(set(baseline_ids) & set(sample_ids(population_df, seed=2))) < 280
    assert all(
        420 < n < 580
        for n in Counter(row_id // 5000 for row_id in baseline_ids).values()
    )
