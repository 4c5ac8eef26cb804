"""Base class and helpers for streaming jobs: output folder, checkpoint and idempotent writes."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersift.session import configured
from ledgersift.sources.folders import short_lived_scratch
from ledgersift.sources.versioned import VersionedTable

# Per-customer or per-transaction state outgrows the heap, so use the RocksDB state store.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# State keyed by period and channel stays small, and every partition writes files in every batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update a table under ``path``.

    Spark may replay the last batch after a restart. The batch ID is used as the table version, so
    a replay neither loses nor duplicates rows. The checkpoint is stored alongside the table
    because neither is valid without the other.
    """

    # The job's source tables, input columns and query-specific session settings.
    feeds: tuple[str, ...] = ("bank_txns",)
    columns: tuple[str, ...]
    settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, *streams: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._store_and_tidy)
        )
        with configured(self.spark, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.store(batch_df, batch_id)


def commit_stateful_batch(
    table: VersionedTable, batch_id: int, batch_df: DataFrame, action: Column | str
) -> None:
    """Commit a micro-batch of a stateful stream.

    An already committed batch is written to the noop sink, since Spark only saves its state if
    the batch is evaluated.
    """
    if not table.commit(batch_id, batch_df, action):
        batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(
    stream: DataFrame, key: list[Column | str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in the batch where it first appears, aggregated over that batch.

    Unlike ``dropDuplicates``, an aggregate can choose among a batch's rows, and partial aggregation
    reduces hot keys before the shuffle. ``current_timestamp`` is constant within a batch, so a key
    is new if its first-seen and last-seen timestamps are equal.
    """
    by_key = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*key)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        by_key.agg(is_new.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )
