"""Unsupervised anomaly scoring of transactions against each customer's profile.

The score is the sum of three surprisal terms, each roughly a negative log probability:

* ``amount_surprise``: an amount far above or below the customer's typical amounts.
* ``habit_surprise``: a channel, state, category, time of day or device that they rarely use.
* ``pace_surprise``: an unusually short gap since their previous transaction.

Each row is scored against a leave-one-out profile. Profiles are smoothed with a global prior,
which dominates for customers with short histories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import clock
from ledgersift.functions.columns import all_not_null
from ledgersift.operators.enrichment import customer_history
from ledgersift.operators.skew import LookupJoin
from ledgersift.schema import AMOUNT, RECORD_KEY
from ledgersift.sources.folders import stage, stage_with_metrics

CATEGORICAL_FEATURES = (
    "channel",
    "state",
    "merchant_category",
    "hour_band",
    "device_id",
)

# Number of hash buckets per categorical feature, which bounds the size of a profile.
BUCKETS_PER_FEATURE = 256

# Weight of the global prior in a profile, as an equivalent number of the customer's own rows.
PRIOR_ROWS = 5.0

# Variance floor for log features, so near-constant histories are not oversensitive to small changes.
_MIN_VARIANCE = 0.05

_NUMERIC_FEATURES = ("log_amount", "log_pause")


def compute_anomaly_scores(records_df: DataFrame) -> DataFrame:
    """Return the three surprisal terms and their sum, ``anomaly_score``, per distinct record."""
    moments = {f"{name}_mean": F.zeroifnull(F.avg(name)) for name in _NUMERIC_FEATURES}
    moments |= {
        f"{name}_variance": F.zeroifnull(F.var_pop(name)) for name in _NUMERIC_FEATURES
    }
    features_df, global_stats = stage_with_metrics(
        _extract_features(records_df), "traits", n_rows=F.count("*"), **moments
    )

    z_scores = {
        f"{name}_deviation": _deviation(
            name, global_stats[f"{name}_mean"], global_stats[f"{name}_variance"]
        )
        for name in _NUMERIC_FEATURES
    }
    gap_z_score = F.col("log_pause_deviation")
    surprisals = {
        "amount_surprise": _student_t_surprisal(F.col("log_amount_deviation")),
        "habit_surprise": _categorical_surprisal(
            _global_bucket_frequencies(features_df, global_stats["n_rows"])
        ),
        "pace_surprise": _student_t_surprisal(F.when(gap_z_score < 0, gap_z_score)),
    }
    profiles_df = stage(_build_customer_profiles(features_df), "profiles")
    scored_df = LookupJoin(features_df, ["customer_id"]).join(profiles_df, "left")
    scored_df = scored_df.withColumns(z_scores).withColumns(surprisals)
    anomaly_score = sum(map(F.col, surprisals)).alias("anomaly_score")
    return scored_df.select(
        *RECORD_KEY, "customer_id", AMOUNT, *surprisals, anomaly_score
    )


def _slot(habit: str) -> Column:
    value = F.upper(F.trim(F.col(habit).cast("string")))
    return CATEGORICAL_FEATURES.index(habit) * BUCKETS_PER_FEATURE + F.pmod(
        F.hash(value), BUCKETS_PER_FEATURE
    )


def _global_bucket_frequencies(features_df: DataFrame, n_rows: int) -> Column:
    """Return an array column with the fraction of all rows in each hash bucket."""
    counts_df = (
        features_df.select(F.explode("slots").alias("slot")).groupBy("slot").count()
    )
    all_buckets = F.sequence(
        F.lit(0), F.lit(len(CATEGORICAL_FEATURES) * BUCKETS_PER_FEATURE - 1)
    )
    frequencies = F.transform(
        all_buckets, lambda bucket: F.col("uses")[bucket] / max(n_rows, 1)
    )
    return counts_df.agg(_bucket_count_map()).select(frequencies).scalar()


def _bucket_count_map() -> Column:
    """Aggregate bucket counts into a map, whose size is bounded by the number of buckets."""
    return F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("uses")


def _extract_features(records_df: DataFrame) -> DataFrame:
    events_df = records_df.withColumn("event_second", clock.event_seconds())
    events_df = events_df.withColumn("hour_band", clock.hour_band())
    events_df = events_df.withColumn(
        "slots", F.array(*map(_slot, CATEGORICAL_FEATURES))
    )
    history = customer_history(events_df, "event_second").previous(
        previous_id="transaction_id",
        previous_received="received_at",
        previous_second="event_second",
    )
    same_id = F.col("transaction_id").eqNullSafe(F.col("previous_id"))
    is_duplicate = same_id & F.col("received_at").eqNullSafe(F.col("previous_received"))
    gap = F.when(
        all_not_null("customer_id"), F.col("event_second") - F.col("previous_second")
    )
    return history.rows.filter(~is_duplicate).select(
        *RECORD_KEY,
        "customer_id",
        AMOUNT,
        "slots",
        F.log1p(F.abs(AMOUNT)).alias("log_amount"),
        F.log1p(gap).alias("log_pause"),
    )


def _build_customer_profiles(features_df: DataFrame) -> DataFrame:
    valid_df = features_df.filter(all_not_null("customer_id"))
    agg_exprs = [
        aggregate.alias(f"{name}_{suffix}")
        for name in _NUMERIC_FEATURES
        for suffix, aggregate in (
            ("n", F.count(name)),
            ("sum", F.sum(name)),
            ("squares", F.sum(F.col(name) ** 2)),
        )
    ]
    buckets_df = valid_df.select("customer_id", F.explode("slots").alias("slot"))
    counts_df = (
        buckets_df.groupBy("customer_id", "slot")
        .count()
        .groupBy("customer_id")
        .agg(_bucket_count_map())
    )
    moments_df = valid_df.groupBy("customer_id").agg(
        F.count("*").alias("n_rows"), *agg_exprs
    )
    return moments_df.join(counts_df, "customer_id")


def _deviation(name: str, global_mean: float, global_variance: float) -> Column:
    """Return a value's z-score against the customer's smoothed leave-one-out mean and variance."""
    value = F.col(name)

    def leave_one_out(suffix: str, row_value: Column | int, prior: float) -> Column:
        return (
            F.coalesce(F.col(f"{name}_{suffix}") - row_value, F.lit(0.0))
            + PRIOR_ROWS * prior
        )

    weight = leave_one_out("n", 1, 1.0)
    mean = leave_one_out("sum", value, global_mean) / weight
    mean_square = (
        leave_one_out("squares", value**2, global_variance + global_mean**2) / weight
    )
    return (value - mean) / F.sqrt(
        F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE))
    )


def _student_t_surprisal(z_score: Column, dof: int = 8) -> Column:
    """Return surprisal under Student's t, whose heavy tails keep one outlier from dominating."""
    return F.coalesce(F.log1p(z_score**2 / dof) * ((dof + 1) / 2), F.lit(0.0))


def _categorical_surprisal(global_frequencies: Column) -> Column:
    """Return the mean surprisal of the row's categorical feature values."""
    n_other_rows = F.coalesce(F.col("n_rows") - 1, F.lit(0))
    surprisals = []
    for feature_index in range(len(CATEGORICAL_FEATURES)):
        bucket = F.col("slots")[feature_index]
        n_other_matches = F.coalesce(F.col("uses")[bucket] - 1, F.lit(0))
        probability = (n_other_matches + PRIOR_ROWS * global_frequencies[bucket]) / (
            n_other_rows + PRIOR_ROWS
        )
        surprisals.append(-F.log(probability))
    return sum(surprisals) / len(CATEGORICAL_FEATURES)
