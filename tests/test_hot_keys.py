"""Tests that splitting hot keys reduces partition skew without changing results."""

import re
from collections import Counter
from contextlib import closing
from random import Random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersift.operators import behaviour, skew
from ledgersift.operators.components import connected_components
from ledgersift.operators.timeline import Timeline, running_max, running_sum
from ledgersift.session import MAX_BROADCAST_BYTES, configured
from ledgersift.sources.folders import stage
from tests.support import after, get_physical_plan, make_txn, values

pytestmark = pytest.mark.usefixtures("as_if_huge")

SHUFFLE_ONLY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Limit the number of Hypothesis examples because each one runs Spark jobs.
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@st.composite
def skewed_rows(draw):
    """Generate (key, place, value) rows with hot keys, nulls, ties and sometimes many duplicates."""
    rng = Random(draw(st.integers()))
    positions = [None, *range(rng.choice([3, 500]))]
    rows = [
        (
            rng.choice([1, 1, None, k]),
            rng.choice(positions),
            rng.choice([None, *range(9)]),
        )
        for k in range(400)
    ]
    return rows + rng.sample(rows, 2) * draw(st.sampled_from([0, 150]))


def make_keyed_df(spark, rows):
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, ["key", "place", "value"]))


def nulls_first_key(*items):
    return [-1 if item is None else item for item in items]


def largest_partition_share(df):
    partition_sizes = Counter(
        values(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@few_examples
@given(skewed_rows())
def test_previous_matches_scan_of_sorted_rows(spark, rows):
    last_value_by_key, expected = {}, []
    for key, position, value in sorted(rows, key=lambda row: nulls_first_key(*row)):
        expected.append((key, position, value, last_value_by_key.get(key)))
        last_value_by_key[key] = value
    timeline = Timeline.of(make_keyed_df(spark, rows), ["key"], ["place", "value"])
    assert timeline.cuts is not None
    assert Counter(values(timeline.previous(last="value").rows)) == Counter(expected)


@few_examples
@given(skewed_rows())
def test_running_aggregates_match_brute_force(spark, rows):
    def compute_expected(aggregate, direction):
        for key, position, value in rows:
            frame_end = nulls_first_key(position)[0] * direction
            frame_values = [
                v
                for k, p, v in rows
                if k == key and nulls_first_key(p)[0] * direction <= frame_end
            ]
            non_null_values = [v for v in frame_values if v is not None]
            yield key, position, value, (
                aggregate(non_null_values) if non_null_values else None
            )

    timeline = Timeline.of(make_keyed_df(spark, rows), ["key"], ["place"])
    running_sum_df = timeline.so_far(total=running_sum("value")).rows
    assert Counter(values(running_sum_df)) == Counter(compute_expected(sum, 1))
    running_max_df = timeline.from_here(peak=running_max("value")).rows
    assert Counter(values(running_max_df)) == Counter(compute_expected(max, -1))


@pytest.mark.parametrize(
    "hot_place", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_split_across_partitions(spark, hot_place):
    df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"if(id % 2 = 0, {hot_place}, id) AS place"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        timeline = Timeline.of(df, ["key"], ["place"])
        assert largest_partition_share(timeline.previous(last="place").rows) < 0.3
        assert (
            largest_partition_share(timeline.so_far(total=running_sum("place")).rows)
            < 0.3
        )


def test_plan_stays_small_with_thousands_of_slices(spark):
    df = spark.range(200_000).selectExpr("1 AS key", "id AS place")
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        timeline = Timeline.of(df, ["key"], ["place"])
    assert timeline.cuts.most_per_key > 3000
    result_df = timeline.previous(last="place").so_far(n=running_sum(F.lit(1))).rows
    assert len(get_physical_plan(result_df)) < 50_000
    assert (
        result_df.filter("NOT last <=> nullif(place - 1, -1) OR n <> place + 1").count()
        == 0
    )


def test_previous_requires_source_column_in_sort_order(spark):
    with pytest.raises(ValueError, match="value"):
        Timeline.of(make_keyed_df(spark, [(1, 2, 3)]), ["key"], ["place"]).previous(
            last="value"
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_null_safe_join(spark, how):
    df = make_keyed_df(spark, [([None, 1, 2, k][k % 4], k, 0) for k in range(600)])
    lookup_df = make_keyed_df(spark, [(key, 0, 7) for key in (None, 1, 3, 4)]).select(
        "key"
    )
    lookup_df = lookup_df.withColumn("found", F.lit(True))
    assert values(skew.find_hot_keys(df, ["key"]), "key") == [None, 1, 2]
    expected_df = skew.join_null_safe(df, lookup_df, ["key"], how)
    assert values(skew.join_lookup(df, lookup_df, ["key"], how)) == values(expected_df)


def test_iterative_join_splits_hot_key_and_shuffles_input_once(spark):
    df = stage(spark.range(60_000).selectExpr("if(id % 2 = 0, 0, id) AS key"), "rows")
    with configured(spark, SHUFFLE_ONLY_CONF), closing(
        skew.IterativeLookupJoin(df, ["key"])
    ) as lookup_join:
        for size in (60_000, 30_000):
            joined_df = lookup_join.join(spark.range(size).toDF("key"), size=size)
            assert (
                joined_df.count() == 30_000 + size // 2
                and largest_partition_share(joined_df) < 0.3
            )
            [input_plan] = re.findall(
                r"SortMergeJoin(.*?)InMemoryTableScan",
                get_physical_plan(joined_df),
                re.S,
            )
            assert "Exchange" not in input_plan


def test_giant_component_is_split_across_partitions(spark):
    edges_df = spark.range(2, 40_000).selectExpr("id % 2 AS a", "id AS b")
    with configured(spark, SHUFFLE_ONLY_CONF):
        components_df = connected_components(edges_df.union(spark.sql("SELECT 2, 3")))
        assert components_df.select("component").distinct().count() == 1
        assert largest_partition_share(components_df) < 0.3


def test_broadcast_requires_known_size_within_limit(spark):
    df = spark.range(1)
    with configured(spark, {MAX_BROADCAST_BYTES.name: "1000"}):
        assert skew.can_broadcast(df, n_rows=10)
        assert not skew.can_broadcast(df, n_rows=100)
        assert not skew.can_broadcast(df.selectExpr("struct(string(id))"), n_rows=1)


def test_hot_customer_velocity_is_correct_across_week_boundaries(table_of):
    df = table_of([make_txn(k, 1, after(hours=k)) for k in range(400)])
    metrics = values(
        behaviour.compute_velocity(df), "transaction_id", "count_1h", "amount_24h"
    )
    assert metrics == [(k, 1, min(k + 1, 24)) for k in range(400)]
