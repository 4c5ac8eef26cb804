"""Replay historical data through a streaming job to backfill its table or test the job."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions import clock
from ledgersift.session import configured, get_shuffle_partitions
from ledgersift.sources.folders import list_folder, create_scratch_folder
from ledgersift.streaming.job import StreamJob

ROWS_PER_STATE_PARTITION = 1_000_000


def replay(job: StreamJob, *feeds: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay the feeds as batches of files in ``received_at`` order and return the job's result.

    The job restarts from its checkpoint for each batch, as it would on a scheduled run. Its
    directory must be empty, because every replay creates new landing directories.
    """
    spark = job.spark
    required_cols = {*job.columns, "received_at"}
    if list_folder(spark, job.path):
        raise ValueError(
            f"{job.path} is in use: a replay would count its history twice."
        )
    feeds = [
        feed.select(*(name for name in feed.columns if name in required_cols))
        for feed in feeds
    ]
    landing_dirs = [create_scratch_folder(spark, "landing") for _ in feeds]
    streams = [
        spark.readStream.schema(df.schema).parquet(path)
        for df, path in zip(feeds, landing_dirs)
    ]

    epoch_seconds = clock.to_epoch_seconds(F.col("received_at"))
    quantiles = (
        F.percentile_approx(epoch_seconds, k / n_batches, 100)
        for k in range(1, n_batches)
    )
    n_rows, *cutoffs = feeds[0].agg(F.count("*"), *quantiles).first()
    batch_starts = [
        clock.from_epoch_seconds(F.lit(cutoff + 1))
        for cutoff in sorted(set(cutoffs) - {None})
    ]
    # Compare the raw column with literals so that predicate pushdown skips the other batches.
    start_filters = [F.col("received_at") >= start for start in batch_starts]
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": str(_choose_state_partitions(spark, n_rows))},
    ):
        for has_started, has_ended in pairwise(
            [F.lit(True), *start_filters, F.lit(False)]
        ):
            for feed, landing_dir in zip(feeds, landing_dirs):
                feed.filter(has_started & ~has_ended).write.mode("append").parquet(
                    landing_dir
                )
            job.catch_up(*streams)
    return job.read()


def _choose_state_partitions(spark: SparkSession, n_rows: int) -> int:
    """Scale the state partition count to the input, since AQE cannot coalesce state partitions."""
    target_partitions = max(
        n_rows // ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, get_shuffle_partitions(spark))
