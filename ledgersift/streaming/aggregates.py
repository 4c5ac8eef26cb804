"""Stateful streaming aggregations. Each micro-batch upserts only the groups it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions import clock, money, risk
from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_confirmed_fraud, is_success
from ledgersift.operators import enrichment, summaries
from ledgersift.operators.skew import join_null_safe
from ledgersift.schema import AMOUNT, MONEY_TYPE, MONEY_TOTAL_TYPE
from ledgersift.sources.versioned import UPSERT, VersionedTable
from ledgersift.streaming.job import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    StreamJob,
    commit_stateful_batch,
)


class MonthlySummary(StreamJob):
    """Streaming version of the batch job's monthly summary. Late data is never dropped."""

    columns = (
        "transaction_date",
        "channel",
        "transaction_direction",
        "transaction_status",
        AMOUNT,
        "is_fraud",
    )
    settings = SMALL_STATE_CONF

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "txn_year int, txn_month int, channel string, transaction_direction string, "
            f"total_amount {MONEY_TOTAL_TYPE}, total_count bigint, average_amount {MONEY_TYPE}, "
            f"max_amount {MONEY_TYPE}, fraud_count int"
        )
        self._table = VersionedTable(
            spark, f"{path}/table", schema, summaries.MONTHLY_KEY
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return summaries.monthly_summary(enrichment.filter_successful(records))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_stateful_batch(self._table, batch_id, batch_df, UPSERT)

    def read(self) -> DataFrame:
        return self._table.read()


class Watchlist(StreamJob):
    """Tracks customers with confirmed fraud or a HIGH risk score on a successful transaction.

    State is kept for every customer, so totals include activity from before they were listed.
    """

    columns = ("customer_id", "received_at", "transaction_status", *risk.INPUT_COLUMNS)
    settings = LARGE_STATE_CONF

    def __init__(
        self, spark: SparkSession, path: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
    ):
        super().__init__(spark, path)
        schema = (
            "customer_id bigint, listed_at timestamp_ntz, n_triggers bigint, n_rows bigint, "
            f"total_amount {MONEY_TOTAL_TYPE}, max_risk_score int"
        )
        self._table = VersionedTable(spark, f"{path}/table", schema, ["customer_id"])
        self._policy = policy

    def transform(self, records: DataFrame) -> DataFrame:
        eligible_df = records.filter(is_success() & all_not_null("customer_id"))
        is_trigger = is_confirmed_fraud() | (F.col("risk_label") == "HIGH")
        by_customer = enrichment.with_risk(eligible_df, self._policy).groupBy(
            "customer_id"
        )
        return by_customer.agg(
            F.min(F.when(is_trigger, F.col("received_at"))).alias("listed_at"),
            F.count_if(is_trigger).alias("n_triggers"),
            F.count("*").alias("n_rows"),
            money.total().alias("total_amount"),
            F.max("risk_score").alias("max_risk_score"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_stateful_batch(
            self._table, batch_id, batch_df.filter(F.col("n_triggers") > 0), UPSERT
        )

    def read(self) -> DataFrame:
        return self._table.read()


class FraudAlarms(StreamJob):
    """Detects high fraud rates per channel over 24-hour windows that slide every six hours.

    The stream aggregates rows into six-hour slots. This state is small and never evicted, so late
    data is never dropped. A window closes when a row arrives from beyond its end, and its alarm is
    then appended to ``raised`` exactly once.
    """

    columns = ("received_at", "channel", AMOUNT, "is_fraud")
    settings = SMALL_STATE_CONF

    _SLOT = 6 * clock.HOUR
    _SLOTS_PER_PERIOD = 4

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_fraud_rows: int = 3,
        min_fraud_percent: int = 5,
    ):
        super().__init__(spark, path)
        counts_ddl = f"channel string, n_rows bigint, fraud_rows bigint, fraud_amount {MONEY_TOTAL_TYPE}"
        window_ddl = "period_start timestamp_ntz, period_end timestamp_ntz"
        key = ["slot", "channel"]
        self._slots = VersionedTable(
            spark, f"{path}/slots", f"slot bigint, {counts_ddl}", key
        )
        self._raised = VersionedTable(
            spark, f"{path}/alarms", f"{window_ddl}, {counts_ddl}"
        )
        self._min_fraud_rows = min_fraud_rows
        self._min_fraud_percent = min_fraud_percent

    def transform(self, records: DataFrame) -> DataFrame:
        slot = F.floor(clock.to_epoch_seconds(F.col("received_at")) / self._SLOT).alias(
            "slot"
        )
        return records.groupBy(slot, "channel").agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_confirmed_fraud()).alias("fraud_rows"),
            money.total_or_zero(F.when(is_confirmed_fraud(), F.col(AMOUNT))).alias(
                "fraud_amount"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_stateful_batch(self._slots, batch_id, batch_df, UPSERT)
        latest_slot = self._slots.read().agg(F.max("slot")).scalar()
        closed_df = self.read().filter(
            F.col("period_end") <= clock.from_epoch_seconds(latest_slot * self._SLOT)
        )
        new_alarms_df = join_null_safe(
            closed_df, self.raised(), ["period_start", "channel"], "anti"
        )
        self._raised.commit(batch_id, new_alarms_df)

    def raised(self) -> DataFrame:
        """Return the alarms for closed windows, with counts as of the time each was raised."""
        return self._raised.read()

    def read(self) -> DataFrame:
        """Return open and closed windows that meet the fraud thresholds on all data so far."""
        start_slot = F.col("first")
        n_slots = self._SLOTS_PER_PERIOD
        start_slots = F.sequence(F.col("slot") - n_slots + 1, "slot")
        windows_df = self._slots.read().withColumn("first", F.explode(start_slots))
        totals_df = windows_df.groupBy(
            clock.from_epoch_seconds(start_slot * self._SLOT).alias("period_start"),
            clock.from_epoch_seconds((start_slot + n_slots) * self._SLOT).alias(
                "period_end"
            ),
            "channel",
        ).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("fraud_rows").alias("fraud_rows"),
            money.total("fraud_amount").alias("fraud_amount"),
        )
        is_high_rate = (
            F.col("fraud_rows") * 100 >= F.col("n_rows") * self._min_fraud_percent
        )
        return totals_df.filter(
            (F.col("fraud_rows") >= self._min_fraud_rows) & is_high_rate
        )
