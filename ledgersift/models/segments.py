"""Behavioural customer segmentation using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import money
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_success
from ledgersift.schema import AMOUNT
from ledgersift.sources.folders import stage_with_metrics


def segment_customers(df: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's metrics over successful transactions and their assigned ``segment``.

    Transaction counts and amounts span orders of magnitude, so they are log-transformed. All four
    features are standardised to mean 0 and variance 1 to give them equal weight.
    """
    valid_df = df.filter(
        is_success() & all_not_null("customer_id", "credit_score") & (F.col(AMOUNT) > 0)
    )
    metrics_df = valid_df.groupBy("customer_id").agg(
        F.count("*").alias("n_rows"),
        money.ratio(F.sum(AMOUNT), F.count("*")).alias("avg_amount"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.count_distinct("merchant_category").alias("unique_merchants"),
    )
    features = {
        "activity": F.log("n_rows"),
        "size": F.log("avg_amount"),
        "credit": F.col("avg_credit_score"),
        "variety": F.col("unique_merchants"),
    }
    customers_df, stats = stage_with_metrics(
        metrics_df,
        "customers",
        **{f"{name}_mean": F.avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    non_constant = [name for name in features if (stats[f"{name}_spread"] or 0) > 1e-9]
    if not non_constant:
        return customers_df.withColumn("segment", F.lit(0))
    scaled = [
        (features[name] - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name in non_constant
    ]
    vectors_df = customers_df.withColumn("point", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=n_segments,
        seed=seed,
        maxIter=100,
        tol=0.02,
    )
    return k_means.fit(vectors_df).transform(vectors_df).drop("point")
