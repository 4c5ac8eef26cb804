"""Machine learning jobs on the transactions. Predictions are made only on held-out rows."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.clock import received_between
from ledgersift.models import (
    anomalies,
    categories,
    factor_weights,
    forecast,
    fraud,
    segments,
)
from ledgersift.plans.books import (
    CURRENT_YEAR_START,
    FIRST_BUSINESS_DAY,
    LAST_MONTH_START,
)
from ledgersift.sources.folders import resolve_output_folder, stage
from ledgersift.sources.tables import read_transactions


def fraud_probability_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CURRENT_YEAR_START,
) -> DataFrame:
    """Train and save a fraud model on the rows received before ``cutoff``, and score the rest."""
    features = stage(
        fraud.features(read_transactions(spark, data_dir)), "fraud_features"
    )
    model_path = resolve_output_folder(spark, output_dir, "fraud_model")
    fraud.train(
        features.filter(received_between(None, cutoff))
    ).write().overwrite().save(model_path)
    return fraud.score(
        PipelineModel.load(model_path), features.filter(received_between(cutoff, None))
    )


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraud odds ratio of each risk factor to validate the configured weights."""
    return factor_weights.fit_odds_ratios(read_transactions(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by account usage."""
    return segments.segment_customers(read_transactions(spark, data_dir))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record against its customer's baseline to find anomalies rules and labels miss."""
    return anomalies.compute_anomaly_scores(read_transactions(spark, data_dir))


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = LAST_MONTH_START,
    horizon_days: int = 31,
) -> DataFrame:
    """Forecast daily volume per channel from ``start``, and return it alongside the actuals."""
    transactions = read_transactions(spark, data_dir)
    return forecast.forecast_daily_volume(
        transactions, FIRST_BUSINESS_DAY, start - timedelta(1), horizon_days
    )


def merchant_category_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CURRENT_YEAR_START
) -> DataFrame:
    """Learn category rules from narrations received before ``cutoff``, and classify the rest."""
    examples = categories.build_examples(read_transactions(spark, data_dir))
    rules = categories.learn_rules(examples.filter(received_between(None, cutoff)))
    return categories.predict(rules, examples.filter(received_between(cutoff, None)))
