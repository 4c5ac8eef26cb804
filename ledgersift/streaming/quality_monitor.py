"""Streaming version of the batch job's data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.config import ROW_RULES
from ledgersift.operators import quality
from ledgersift.schema import REQUIRED_TYPES
from ledgersift.sources.versioned import UPSERT, VersionedTable
from ledgersift.streaming.job import (
    LARGE_STATE_CONF,
    StreamJob,
    commit_stateful_batch,
    deduplicate_stream,
)

# Maps each rule to the daily metrics column that counts its violations.
RULE_COLUMNS = {
    "negative_amount": "negative_amounts",
    "invalid_direction": "invalid_directions",
    "invalid_fraud_flag": "invalid_fraud_flags",
    "credit_score_range": "bad_credit_scores",
}
_COUNTS = ("n_rows", "n_ids", *RULE_COLUMNS.values())


class QualityMonitor(StreamJob):
    """Records quality metrics and a verdict per ingestion date. A FAIL does not stop the stream.

    Counts are summed across batches, and columns with nulls are tracked in a bitmask. Only the
    distinct ID count needs state: each ID increments a day's count when first seen on that day.
    """

    columns = (*REQUIRED_TYPES, "received_at")
    settings = LARGE_STATE_CONF

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS)
        schema = f"received_date date, null_bits int, {counts_ddl}"
        self._table = VersionedTable(spark, f"{path}/table", schema, ["received_date"])

    def transform(self, records: DataFrame) -> DataFrame:
        received_date = F.col("received_at").cast("date").alias("received_date")
        null_bits = (
            f"if({name} IS NULL, {2**k}, 0)" for k, name in enumerate(REQUIRED_TYPES)
        )
        violations = (
            f"if({rule.broken_when}, 1, 0) {RULE_COLUMNS[rule.name]}"
            for rule in ROW_RULES
        )
        metric_exprs = [
            f"{' + '.join(null_bits)} AS null_bits",
            "1 AS n_rows",
            *violations,
        ]
        row_metrics_df = records.select(received_date, *map(F.expr, metric_exprs))
        new_ids_df = deduplicate_stream(records, [received_date, "transaction_id"])
        id_counts_df = new_ids_df.select("received_date", F.lit(1).alias("n_ids"))
        return row_metrics_df.unionByName(id_counts_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._table.read(batch_id - 1)
        daily_metrics_df = (
            batch_df.withColumn("has_changed", F.lit(True))
            .unionByName(previous_df, allowMissingColumns=True)
            .groupBy("received_date")
            .agg(
                F.bool_or("has_changed").alias("has_changed"),
                F.bit_or("null_bits").alias("null_bits"),
                *(F.sum(name).alias(name) for name in _COUNTS),
            )
        )
        commit_stateful_batch(
            self._table, batch_id, daily_metrics_df.filter("has_changed"), UPSERT
        )

    def read(self) -> DataFrame:
        null_columns = F.bit_count("null_bits")
        duplicate_ids = F.col("n_rows") - F.col("n_ids")
        violation_counts = [
            F.col(RULE_COLUMNS[rule.name]) for rule in ROW_RULES if rule.is_issue
        ]
        issue_count = null_columns + sum(
            (n > 0).cast("int") for n in [*violation_counts, duplicate_ids]
        )
        return self._table.read().select(
            "received_date",
            "n_rows",
            null_columns.alias("null_columns"),
            *RULE_COLUMNS.values(),
            duplicate_ids.alias("duplicate_ids"),
            issue_count.alias("issue_count"),
            quality.verdict(issue_count).alias("verdict"),
        )
