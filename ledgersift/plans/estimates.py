"""Jobs that compute fast approximate statistics with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import sketches
from ledgersift.sources.tables import read_transactions


def large_amount_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of all amounts, used as the large-transaction threshold."""
    return sketches.large_amount_threshold(read_transactions(spark, data_dir))


def segment_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by state and channel, as per-segment large-amount thresholds."""
    return sketches.estimate_segment_quantiles(read_transactions(spark, data_dir))


def active_customers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active customer counts."""
    return sketches.estimate_active_customers(read_transactions(spark, data_dir))


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with at least 0.1% of all rows, such as aggregators."""
    return sketches.find_heavy_hitters(read_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of every raw column."""
    return sketches.column_profile(read_transactions(spark, data_dir))
