"""Incremental tables that keep ``previous_amount`` correct when data arrives out of order."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions import clock
from ledgersift.functions.columns import all_not_null
from ledgersift.operators.skew import LookupJoin, can_broadcast, join_null_safe
from ledgersift.operators.timeline import Timeline
from ledgersift.schema import AMOUNT, HISTORY_ORDER, MONEY_TYPE, RECORD_KEY, build_ddl
from ledgersift.sources import receipts
from ledgersift.sources.folders import (
    short_lived_scratch,
    stage_with_count,
    stage_with_metrics,
)
from ledgersift.sources.versioned import DELETE, INSERT, UPSERT, VersionedTable

# Null dates sort first, so their sentinel month must precede all others.
_NULL_DATE_MONTH = -(2**31)


class SequencedTable:
    """An incremental table of the rows matching ``keep``, with ``columns`` and ``previous_amount``.

    Any row can precede an output row, so two state tables are also maintained. One holds each
    customer's last row, which is enough for in-order data. The other is a narrow history
    partitioned by month, from which a late row reads only its own month and the customer's
    adjacent ones. A late row affects only its immediate successor, so a load writes just the new
    rows and those successors. ``keep`` may depend on ``previous_amount``.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str], keep: Column
    ):
        self._columns = list(
            dict.fromkeys(["customer_id", *HISTORY_ORDER, AMOUNT, *columns])
        )
        self._keep = keep
        schema = build_ddl(self._columns)
        self._history = VersionedTable(
            spark, f"{path}/history", schema, part=_partition_month()
        )
        self._customers = VersionedTable(
            spark,
            f"{path}/customers",
            f"customer_id bigint, last struct<{build_ddl([*HISTORY_ORDER, AMOUNT])}>, months array<int>",
            key=["customer_id"],
        )
        # A duplicate always follows another copy of its record, so only the first copy is updated.
        self._kept = VersionedTable(
            spark,
            f"{path}/rows",
            f"{schema}, previous_amount {MONEY_TYPE}, is_repeat boolean",
            key=[*RECORD_KEY, "is_repeat"],
        )

    def load(self, version: int, batch: DataFrame) -> None:
        """Load a batch as ``version``. Versions must increase.

        Reloading a batch is idempotent and only completes any unfinished work. Loading different
        rows under an existing version raises ``StoredDataMismatch``.
        """
        rows = batch.select(*self._columns)
        with short_lived_scratch(batch.sparkSession):
            if version <= self._history.last_version:
                receipts.verify_receipts(
                    rows, [self._history.note(version)], self._history.path
                )
            else:
                self._finish()
                # Hash the stored copy to avoid rereading the source, unless a cast alters the hashes.
                field_pairs = zip(rows.schema, self._history.schema)
                needs_cast = any(
                    source.dataType != target.dataType for source, target in field_pairs
                )
                receipt = receipts.of(rows) if needs_cast else receipts.of
                self._history.commit(version, rows, note=receipt)
            self._finish()

    def catch_up(self, records: DataFrame, cutoffs: Sequence[date] = ()) -> None:
        """Load the records received after the high-water mark, in batches split at ``cutoffs``.

        Raises ``StoredDataMismatch`` if the remaining records differ from those already stored.
        """
        stored_receipts = [
            self._history.note(version) for version in self._history.versions
        ]
        if watermark := receipts.last_received(stored_receipts):
            is_stored = F.col("received_at") <= F.lit(watermark).cast("timestamp_ntz")
            receipts.verify_receipts(
                records.select(self._columns).filter(is_stored),
                stored_receipts,
                self._kept.path,
            )
            records = records.filter(~is_stored)
            cutoffs = [day for day in cutoffs if day.isoformat() > watermark]
        for start, end in pairwise([None, *sorted(cutoffs), None]):
            batch = records.filter(clock.received_between(start, end))
            self.load(self._history.last_version + 1, batch)

    def read(self) -> DataFrame:
        """Return the output rows, equivalent to a single full load of all batches."""
        return self._kept.read(final=F.col("is_repeat")).drop("is_repeat")

    def _finish(self) -> None:
        """Update the customer state and output tables to the latest history version."""
        version = self._history.last_version
        if version <= self._kept.last_version:
            return
        new_rows = self._history.added_by(version)
        n_new = self._history.note(version)["n_rows"]
        customers, metrics = stage_with_metrics(
            _build_customer_state(new_rows, n_new, self._customers.read(version - 1)),
            "customers",
            n_months=F.sum(F.size("needed")),
            n_known=F.count("was"),
        )
        self._customers.commit(
            version, customers, F.when(all_not_null("was"), UPSERT).otherwise(INSERT)
        )
        stored_rows = self._neighbours(customers, metrics["n_months"], version - 1)
        n_stored = metrics["n_known"]
        if metrics["n_months"]:
            # Stage these rows: they are sampled and then sorted, and each pass would rescan the history.
            stored_rows, n_stored = stage_with_count(stored_rows, "neighbours")
        affected = _get_affected_rows(stored_rows, new_rows, n_stored + n_new)
        action = (
            F.when(F.col("is_new"), F.when(self._keep, INSERT))
            .when(self._keep, UPSERT)
            .otherwise(DELETE)
        )
        self._kept.commit(version, affected.filter(action.isNotNull()), action)

    def _neighbours(
        self, customers: DataFrame, n_months: int | None, version: int
    ) -> DataFrame:
        """Return a superset of the stored rows that immediately precede or follow a new row."""
        is_covered = F.array_contains(
            "needed", _partition_month("was.transaction_date")
        )
        last_rows = customers.filter(all_not_null("was") & ~is_covered).select(
            "customer_id", "was.*"
        )
        if not n_months:
            return last_rows
        lookup_keys = customers.select(
            "customer_id", F.explode("needed").alias("month")
        )
        # Safe to collect: the list is bounded by the number of calendar months.
        [months] = lookup_keys.agg(F.collect_set("month")).first()
        history = self._history.read(version, parts=months).withColumn(
            "month", _partition_month()
        )
        candidates = LookupJoin(history, lookup_keys.columns).join(
            lookup_keys, "semi", n_months
        )
        return candidates.drop("month").unionByName(last_rows, allowMissingColumns=True)


def _partition_month(date_column: str = "transaction_date") -> Column:
    return F.coalesce(clock.month_index(date_column), F.lit(_NULL_DATE_MONTH))


def _build_customer_state(
    new_rows: DataFrame, n_new: int, previous_state: DataFrame
) -> DataFrame:
    """Build the updated state (``last`` and ``months``) for each customer in the batch.

    ``was`` is the previous value of ``last``. ``needed`` lists the stored months that may contain
    a row adjacent to one of the customer's late rows.
    """
    customer_ids = new_rows.select("customer_id")
    sort_key = F.struct(*HISTORY_ORDER, AMOUNT)
    if can_broadcast(customer_ids, n_new):
        previous_state = join_null_safe(
            previous_state, F.broadcast(customer_ids), ["customer_id"], "semi"
        )
    first_rows_by_month = F.collect_list(F.struct("month", "first"))
    batch_summary = (
        new_rows.groupBy("customer_id", _partition_month().alias("month"))
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("newest"))
        .groupBy("customer_id")
        .agg(F.max("newest").alias("newest"), first_rows_by_month.alias("at"))
    )
    stored_months = F.coalesce("months", F.array())

    def expand_to_adjacent_months(month: Column) -> Column:
        previous_month = F.array_max(
            F.filter(stored_months, lambda other: other < month)
        )
        next_month = F.array_min(F.filter(stored_months, lambda other: other > month))
        return F.array(previous_month, month, next_month)

    late_months = F.filter("at", lambda entry: entry["first"] < F.col("last"))["month"]
    return join_null_safe(
        batch_summary, previous_state, ["customer_id"], "left"
    ).select(
        "customer_id",
        F.greatest("last", "newest").alias("last"),
        F.array_union(stored_months, "at.month").alias("months"),
        F.col("last").alias("was"),
        F.array_intersect(
            stored_months,
            F.flatten(F.transform(late_months, expand_to_adjacent_months)),
        ).alias("needed"),
    )


def _get_affected_rows(
    stored_rows: DataFrame, new_rows: DataFrame, n_rows: int
) -> DataFrame:
    """Return the new rows and their immediate stored successors, each with ``previous_amount``."""
    flagged = stored_rows.withColumn("is_new", F.lit(False))
    combined = new_rows.withColumn("is_new", F.lit(True)).unionByName(
        flagged, allowMissingColumns=True
    )
    sort_columns = [*HISTORY_ORDER, "is_new", AMOUNT]
    timeline = Timeline.of(
        combined, ["customer_id"], sort_columns, n_rows=n_rows
    ).previous(
        previous_amount=AMOUNT,
        follows_new="is_new",
        previous_id="transaction_id",
        previous_received="received_at",
    )
    same_id = F.col("previous_id").eqNullSafe(F.col("transaction_id"))
    is_duplicate = same_id & F.col("previous_received").eqNullSafe(F.col("received_at"))
    affected = timeline.rows.filter(F.col("is_new") | F.col("follows_new"))
    return affected.withColumn("is_repeat", is_duplicate)
