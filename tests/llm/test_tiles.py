"""Tests that tiling distributes work across tasks regardless of bucket size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgersift.llm import tiles
from ledgersift.session import configured
from tests.support import LARGE_DATA_CONF, values

SHUFFLE_ONLY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "limits", [{}, LARGE_DATA_CONF], ids=["lanes broadcast", "lanes shuffled"]
)
def test_join_contents_spreads_hot_node_across_partitions(spark, limits):
    assignments_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS node", "xxhash64(id) AS tile"
    )
    contents_df = spark.range(30_000).selectExpr("id AS node", "string(id) AS content")
    with configured(spark, {**SHUFFLE_ONLY_CONF, **limits}):
        joined_df = tiles.join_contents(assignments_df, contents_df)
        partition_sizes = Counter(
            values(joined_df.withColumn("task", F.spark_partition_id()), "task")
        )
        assert values(joined_df) == values(assignments_df.join(contents_df, "node"))
    assert max(partition_sizes.values()) / partition_sizes.total() < 0.15
