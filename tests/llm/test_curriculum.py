"""Tests for curriculum-based source mixing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import curriculum, jobs
from ledgersift.session import configured
from tests.llm.support import frame, collect_records, with_conflicting_columns
from tests.support import values


def make_docs_df(spark, rows):
    return frame(spark, rows, "doc_id bigint, source string, n_tokens bigint")


def targets_of(docs_df, schedules, budget):
    schedules_df = frame(
        docs_df.sparkSession, schedules.items(), "source string, schedule array<double>"
    )
    return curriculum.compute_source_targets(
        curriculum.compute_source_sizes(docs_df, docs_df.n_tokens), schedules_df, budget
    )


def run_mix(docs_df, schedules, budget, **options):
    targets_df = targets_of(docs_df, schedules, budget)
    return collect_records(
        curriculum.mix(docs_df, targets_df, F.col("n_tokens"), **options)
    )


@pytest.mark.parametrize(
    "budget, expected",
    [(30, [10, 10, 10]), (150, [20, 60, 70]), (9000, [20, 60, 2000])],
)
def test_redistributes_budget_from_exhausted_sources(spark, budget, expected):
    docs_df = make_docs_df(
        spark, [(1, None, 10), (2, "b", 30), (3, "c", 1000), (4, "unplanned", 5)]
    )
    targets_df = targets_of(
        docs_df, {None: [1], "b": [0, 2], "c": [None, 2, -1], "absent": [9]}, budget
    )
    assert [target for _, target in values(targets_df, "source", "target")] == [
        *expected,
        0,
    ]


def test_positions_follow_inverse_cdf_of_schedules(spark, as_if_huge):
    schedules = {"fading": [4, 1, 0], "late": [0, 0, 1, 5], "steady": [2]}
    docs_df = make_docs_df(
        spark, [(n, list(schedules)[min(n % 5, 2)], 1 + n % 7) for n in range(1500)]
    )
    targets = dict(values(targets_of(docs_df, schedules, 7000), "source", "target"))
    mixed_rows = run_mix(docs_df, schedules, 7000)
    assert [row["position"] for row in mixed_rows] == sorted(
        row["position"] for row in mixed_rows
    )
    grid = np.linspace(0, 1, 600_001)
    for source, weights in schedules.items():
        cumulative_weights = np.interp(
            grid, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        source_rows = [row for row in mixed_rows if row["source"] == source]
        sizes, positions = (
            np.array([row[name] for row in source_rows])
            for name in ("n_tokens", "position")
        )
        expected_tokens = np.interp(
            positions,
            grid,
            cumulative_weights / cumulative_weights[-1] * targets[source],
        )
        assert sizes.cumsum() - sizes / 2 == pytest.approx(expected_tokens, abs=0.1)
        assert abs(sizes.sum() - targets[source]) <= 3.5
        assert [row["epoch"] for row in source_rows] == sorted(
            row["epoch"] for row in source_rows
        )
    assert (
        max(Counter((row["doc_id"], row["epoch"]) for row in mixed_rows).values()) == 1
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_docs_df(spark, [(n, "a", 1 + n % 3) for n in range(100)])
    baseline = run_mix(docs_df, {"a": [1, 2]}, 300)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert run_mix(docs_df.repartition(5), {"a": [1, 2]}, 300) == baseline
    assert run_mix(docs_df, {"a": [1, 2]}, 300, seed=1) != baseline


def test_handles_edge_case_rows_zero_budget_and_empty_table(spark):
    rows = [
        (None, None, 5),
        (1, None, 5),
        (1, None, 5),
        (2, None, None),
        (3, "void", 0),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, (4, "long", 10**12)]), "epoch", "position", "target"
    )
    mixed_rows = run_mix(docs_df, {None: [1], "void": [1], "long": [1]}, 10**13)
    assert Counter(row["doc_id"] for row in mixed_rows) == {None: 2, 1: 4, 4: 2}
    assert (
        run_mix(docs_df, {None: [1]}, 0)
        == run_mix(make_docs_df(spark, []), {"a": [1]}, 100)
        == []
    )


def test_job_meets_targets_for_cyclic_source_weights(spark, sample_dir):
    result_pdf = jobs.source_mix(spark, sample_dir).toArrow().to_pandas()
    by_source = result_pdf.groupby("source")
    sizes = by_source["size"].sum()
    weights = np.resize([3, 1, 2], by_source.ngroups)
    low, high = 0, sizes.sum()
    for _ in range(60):
        rate = (low + high) / 2
        targets = np.minimum(rate * weights, 2 * sizes)
        low, high = (rate, high) if targets.sum() < 1.5 * sizes.sum() else (low, rate)
    assert list(by_source["target"].first()) == pytest.approx(list(targets))
    assert (by_source["source_size"].first() == sizes).all() and result_pdf[
        "doc_id"
    ].is_unique
    assert (
        (by_source["taken"].sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert (result_pdf["taken"] <= 2 * result_pdf["size"]).all()
