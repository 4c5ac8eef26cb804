"""Streaming version of the batch job's fraud alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions import risk
from ledgersift.operators import enrichment
from ledgersift.operators.incremental import SequencedTable
from ledgersift.schema import AMOUNT, HISTORY_ORDER, RECORD_KEY
from ledgersift.streaming.job import StreamJob


class LiveAlerts(StreamJob):
    """Maintains fraud alerts over all rows received so far.

    A late row changes an existing row's predecessor, which can raise or retract that row's alert.
    Lateness is unbounded, so the history is kept in a table rather than in the state store.
    """

    columns = ("customer_id", *HISTORY_ORDER, *risk.INPUT_COLUMNS)

    def __init__(
        self, spark: SparkSession, path: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
    ):
        super().__init__(spark, path)
        self._table = SequencedTable(
            spark, f"{path}/table", self.columns, risk.is_alert(policy)
        )
        self._policy = policy

    def transform(self, records: DataFrame) -> DataFrame:
        return records.select(*self.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.load(batch_id, batch_df)

    def read(self) -> DataFrame:
        alerts_df = enrichment.with_spikes(self._table.read(), self._policy)
        return enrichment.with_risk(alerts_df, self._policy).select(
            *RECORD_KEY, "customer_id", AMOUNT, "risk_score", "risk_label", "spike_flag"
        )
