"""Sessionization of each customer's transactions to detect bursts of activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions import clock, money
from ledgersift.functions.status import is_confirmed_fraud
from ledgersift.operators.episodes import group_episodes
from ledgersift.operators.records import filter_valid_events
from ledgersift.schema import AMOUNT, MONEY_TOTAL_TYPE
from ledgersift.sources.folders import stage_with_metrics
from ledgersift.sources.versioned import DELETE, INSERT, VersionedTable
from ledgersift.streaming.job import StreamJob


class ActivityBursts(StreamJob):
    """Detects sessions of at least ``min_rows`` rows with no gap over ``max_gap`` seconds.

    Spark's session windows drop rows behind the watermark and do not emit open sessions. This job
    stores one row per session, however short, so arbitrarily late data can extend or merge them.
    Sessions are partitioned by week and split at week boundaries, so a batch reads only the weeks
    it touches. Sessions that cross a week boundary are merged on read.
    """

    columns = (
        "customer_id",
        "transaction_date",
        "transaction_time",
        AMOUNT,
        "is_fraud",
    )

    def __init__(
        self, spark: SparkSession, path: str, max_gap: int = 1800, min_rows: int = 4
    ):
        super().__init__(spark, path)
        schema = (
            "customer_id bigint, first_second bigint, last_second bigint, "
            f"n_rows bigint, fraud_rows bigint, total_amount {MONEY_TOTAL_TYPE}"
        )
        key = ["customer_id", "first_second"]
        self._runs = VersionedTable(
            spark, f"{path}/table", schema, key, part=_week_index("first_second")
        )
        self._max_gap = max_gap
        self._min_rows = min_rows

    def transform(self, records: DataFrame) -> DataFrame:
        return filter_valid_events(records).select(
            "customer_id", "event_second", AMOUNT, "is_fraud"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        start = F.col("first_second")
        end = F.col("last_second")
        week = _week_index("first_second")
        new_df, metrics = stage_with_metrics(
            self._slots(batch_df), "slots", weeks=F.collect_set(week)
        )
        existing_df = self._near(
            self._runs.read(batch_id - 1, parts=metrics["weeks"]), new_df
        )
        intervals_df = new_df.unionByName(
            existing_df.withColumn("stored_as", start), allowMissingColumns=True
        )
        intervals_df = intervals_df.withColumn("owner", F.struct("customer_id", week))
        sessions_df = group_episodes(
            intervals_df, "owner", start, end, self._max_gap
        ).agg(
            F.min("customer_id").alias("customer_id"),
            F.min(start).alias("start"),
            F.max(end).alias("last_second"),
            *_total_aggregations(),
            F.bool_or(F.isnull("stored_as")).alias("has_changed"),
            # Stored sessions are more than max_gap apart within one week, so this list is bounded.
            F.collect_list("stored_as").alias("absorbed"),
        )
        # Insert each changed session keyed by its start, and delete the sessions merged into it.
        starts = F.posexplode(F.array_prepend("absorbed", F.col("start")))
        changes_df = sessions_df.filter("has_changed").select(
            "*", starts.alias("place", "first_second")
        )
        self._runs.commit(
            batch_id, changes_df, F.when(F.col("place") == 0, INSERT).otherwise(DELETE)
        )

    def read(self) -> DataFrame:
        start = F.col("first_second")
        end = F.col("last_second")
        is_burst = F.col("n_rows") >= self._min_rows
        near_week_boundary = _week_index(start - self._max_gap) != _week_index(
            end + self._max_gap
        )
        sessions_df = self._runs.read().filter(is_burst | near_week_boundary)
        merged_df = group_episodes(
            sessions_df, "customer_id", start, end, self._max_gap
        ).agg(
            clock.from_epoch_seconds(F.min(start)).alias("first_time"),
            clock.from_epoch_seconds(F.max(end)).alias("last_time"),
            *_total_aggregations(),
        )
        return merged_df.filter(is_burst).drop("episode")

    def _near(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return sessions within ``max_gap`` of the time range of their customer's new rows."""
        bounds_df = new_df.groupBy(F.col("customer_id").alias("owner")).agg(
            (F.min("first_second") - self._max_gap).alias("since"),
            (F.max("last_second") + self._max_gap).alias("until"),
        )
        overlaps = F.expr(
            "customer_id = owner AND last_second >= since AND first_second <= until"
        )
        return existing_df.join(bounds_df, overlaps, "semi")

    def _slots(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate by customer, week and ``max_gap``-second slot, which no gap can split."""
        slot = F.floor(F.col("event_second") / self._max_gap).alias("slot")
        slots_df = batch_df.groupBy(
            "customer_id", slot, _week_index("event_second").alias("week")
        ).agg(
            F.min("event_second").alias("first_second"),
            F.max("event_second").alias("last_second"),
            F.count("*").alias("n_rows"),
            F.count_if(is_confirmed_fraud()).alias("fraud_rows"),
            money.total_or_zero().alias("total_amount"),
        )
        return slots_df.drop("slot", "week")


def _week_index(epoch_seconds: Column | str) -> Column:
    return F.floor(F.try_divide(epoch_seconds, F.lit(clock.WEEK)))


def _total_aggregations() -> list[Column]:
    counts = (F.sum(name).alias(name) for name in ("n_rows", "fraud_rows"))
    return [*counts, money.total("total_amount").alias("total_amount")]
