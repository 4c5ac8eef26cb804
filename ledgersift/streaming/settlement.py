"""Match pending transactions to their settlements from the amendments stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions import clock
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import has_status
from ledgersift.operators.timeline import Timeline, running_min
from ledgersift.schema import AMOUNT, RECORD_KEY, build_ddl
from ledgersift.sources.versioned import UPSERT, VersionedTable
from ledgersift.streaming.job import StreamJob

FINAL_STATUSES = ("SUCCESS", "FAILED", "REVERSED")
UNSETTLED = "UNSETTLED"


class PendingSettlement(StreamJob):
    """Match each pending record to the first settlement received within +/- ``hours`` of it.

    A stream-stream outer join would delay unmatched records, and would pair every record for an
    ID with every settlement. This job emits a record as UNSETTLED immediately and upserts its
    outcome later. Each micro-batch rereads only the stored events near its own time range.
    """

    feeds = ("bank_txns", "txn_amendments")
    columns = (*RECORD_KEY, AMOUNT, "transaction_status", "amendment_id", "change_type")

    def __init__(self, spark: SparkSession, path: str, hours: int = 72):
        super().__init__(spark, path)
        common_ddl = (
            f"{build_ddl([*RECORD_KEY, AMOUNT])}, outcome string, amendment_id bigint"
        )
        self._events = VersionedTable(
            spark, f"{path}/events", f"{common_ddl}, second bigint"
        )
        self._matches = VersionedTable(
            spark,
            f"{path}/table",
            f"{common_ddl}, settled_at timestamp_ntz",
            RECORD_KEY,
        )
        self._hours = hours

    def transform(
        self, transactions_df: DataFrame, amendments_df: DataFrame
    ) -> DataFrame:
        pending_df = transactions_df.filter(has_status("PENDING")).select(
            *RECORD_KEY, AMOUNT
        )
        is_settlement = (F.col("change_type") == "UPSERT") & has_status(*FINAL_STATUSES)
        outcome = F.upper("transaction_status").alias("outcome")
        settlements_df = amendments_df.filter(is_settlement).select(
            *RECORD_KEY, outcome, "amendment_id"
        )
        events_df = pending_df.unionByName(settlements_df, allowMissingColumns=True)
        epoch_seconds = clock.to_epoch_seconds(F.col("received_at"))
        return events_df.filter(all_not_null("transaction_id")).withColumn(
            "second", epoch_seconds
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.commit(batch_id, batch_df)
        start, end = (
            self._events.added_by(batch_id)
            .agg(F.min("second"), F.max("second"))
            .first()
        )
        if start is None:
            return
        tolerance = self._hours * clock.HOUR

        def is_near_batch(seconds: int) -> Column:
            return F.col("second").between(start - seconds, end + seconds)

        # The batch can settle records within the tolerance, and their other candidate settlements
        # can be up to twice the tolerance away from the batch.
        is_candidate = is_near_batch(2 * tolerance) & (
            all_not_null("amendment_id") | is_near_batch(tolerance)
        )
        self._matches.commit(
            batch_id,
            self._match(self._events.read(batch_id).filter(is_candidate)),
            UPSERT,
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def _match(self, events_df: DataFrame) -> DataFrame:
        """Match settlements with a forward as-of lookup from the start of each record's window."""
        received_at = F.col("received_at")
        is_settlement = all_not_null("amendment_id")
        tolerance = F.make_dt_interval(hours=F.lit(self._hours))
        sort_time = F.when(is_settlement, received_at).otherwise(
            received_at - tolerance
        )
        shifted_df = events_df.withColumn("place", sort_time)
        settlement = F.when(
            is_settlement, F.struct(received_at, "amendment_id", "outcome")
        )
        timeline = Timeline.of(
            shifted_df, ["transaction_id"], ["place"], lambda df: df.distinct()
        )
        pending_df = timeline.from_here(next=running_min(settlement)).rows.filter(
            ~is_settlement
        )
        match = F.when(
            F.col("next.received_at") <= received_at + tolerance, F.col("next")
        )
        return pending_df.select(
            *RECORD_KEY,
            AMOUNT,
            F.coalesce(match["outcome"], F.lit(UNSETTLED)).alias("outcome"),
            match["amendment_id"].alias("amendment_id"),
            match["received_at"].alias("settled_at"),
        )
