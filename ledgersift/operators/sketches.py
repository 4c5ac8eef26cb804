"""Approximate aggregations that use bounded-size sketches to avoid a full-table shuffle.

Each input partition builds its own sketches, and a large table has too many for one task to merge.
They are first merged per salt bucket, unless grouping by date already distributes the work.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.config import LARGE_QUANTILE
from ledgersift.functions import money
from ledgersift.functions.columns import named, all_not_null
from ledgersift.functions.status import is_success
from ledgersift.operators import quality, quantiles
from ledgersift.operators.quantiles import select_with_salt
from ledgersift.schema import AMOUNT

# 2**14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_HLL_LG_CONFIG_K = 14

# A KLL quantile sketch of this size has a rank error of about 0.15% in 48 KB.
_KLL_K = 2000

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def large_amount_threshold(
    df: DataFrame, quantile: float = LARGE_QUANTILE
) -> DataFrame:
    """Return an approximate amount quantile and the exact count of amounts at or above it.

    The sketch uses doubles, so the reported threshold is the smallest actual amount at or above
    the estimate.
    """
    is_large = F.col(AMOUNT) >= quantiles.approx_quantile(df, quantile)
    amounts_df = df.select(AMOUNT, F.when(is_large, F.col(AMOUNT)).alias("large"))
    return amounts_df.agg(
        F.count(AMOUNT).alias("n_amounts"),
        F.min("large").alias("threshold"),
        F.count("large").alias("large_rows"),
    )


def estimate_segment_quantiles(
    df: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per state and channel.

    The sketch stores integer cents, so every estimate is an actual input amount, however large.
    """
    partial_df = (
        select_with_salt(
            df.filter(all_not_null(AMOUNT)),
            "state",
            "channel",
            money.amount_in_cents().alias("cents"),
        )
        .groupBy("state", "channel", "lane")
        .agg(
            F.count("*").alias("n"),
            F.max("cents").alias("most"),
            F.kll_sketch_agg_bigint("cents", _KLL_K).alias("sketch"),
        )
    )
    sketch = F.kll_merge_agg_bigint("sketch", _KLL_K)

    def estimate_percentile(percentile: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint(sketch, F.lit(percentile / 100))
        return money.from_cents(cents).alias(f"p{percentile}")

    return partial_df.groupBy("state", "channel").agg(
        F.sum("n").alias("n_amounts"),
        money.from_cents(F.max("most")).alias("max_amount"),
        *map(estimate_percentile, percentiles),
    )


def estimate_active_customers(df: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct customers with a successful transaction, per day and trailing window.

    Each daily sketch is built once and merged into every window that contains that day.
    """
    daily_df = (
        df.filter(is_success() & all_not_null("customer_id", "transaction_date"))
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_current_day = F.col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("transaction_date", F.col("age")).alias("transaction_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("n"))).alias("n_rows"),
            estimate_distinct(F.when(is_current_day, F.col("sketch"))).alias(
                "customers_1d"
            ),
            estimate_distinct(F.col("sketch")).alias(f"customers_{trailing_days}d"),
        )
        .filter(all_not_null("n_rows"))
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all customers with at least ``min_share`` of the rows, and none below half of that.

    A single pass builds a frequent-items sketch with an error under a quarter of ``min_share``,
    so a cutoff at three quarters of ``min_share`` satisfies both guarantees.
    """
    n_counters = math.ceil(4 * _FREQUENT_ITEMS_ERROR_FACTOR / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(customer_id, {n_counters})")
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k})"
    )
    return (
        select_with_salt(df.filter(all_not_null("customer_id")), "customer_id")
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant so that empty input, which has no sketch to query, yields no rows.
        .groupBy(F.lit("all"))
        .agg(top_items.alias("frequent"), F.sum("n").alias("total_rows"))
        .select(
            F.inline("frequent").alias("customer_id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in one scan."""
    hashes, profiles = [], []
    for index, name in enumerate(df.columns):
        value, hash_column = named(name), f"hash_{index}"
        hashes.append(F.when(F.isnotnull(value), F.xxhash64(value)).alias(hash_column))
        sketch = F.hll_sketch_agg(hash_column, _HLL_LG_CONFIG_K)
        profiles.append(
            F.struct(F.lit(name), F.count("*"), F.count(hash_column), sketch)
        )
    salted_df = select_with_salt(df, *hashes)
    profile_array = F.array(*profiles).alias("profiles")
    # A zero-count default profile ensures every column is reported even for an empty table.
    defaults_df = salted_df.limit(0).agg(profile_array)
    partial_df = (
        salted_df.groupBy("lane").agg(profile_array).drop("lane").union(defaults_df)
    )
    stats_df = partial_df.select(F.inline("profiles")).toDF(
        "column_name", "n", "n_values", "sketch"
    )
    n_rows = F.sum("n")
    null_count = F.sum("n") - F.sum("n_values")
    return stats_df.groupBy("column_name").agg(
        n_rows.alias("n_rows"),
        null_count.alias("null_count"),
        quality.percent(null_count, F.greatest(n_rows, F.lit(1))).alias("null_percent"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
