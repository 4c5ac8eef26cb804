"""The ledger: one row per transaction id, kept up to date by amendments.

Received records and amendments are both *entries*. For each id, the highest amendment id takes
precedence, falling back to the latest received record. This rule is independent of load order, so
batches may be split arbitrarily, arrive late or be replayed.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, RiskPolicy
from ledgersift.functions import money, risk
from ledgersift.functions.clock import received_between
from ledgersift.functions.columns import holds, all_not_null
from ledgersift.functions.status import (
    has_status,
    is_confirmed_fraud,
    is_labelled,
    is_success,
)
from ledgersift.operators import summaries
from ledgersift.operators.records import deduplicate_by_key
from ledgersift.operators.skew import join_lookup
from ledgersift.operators.timeline import Timeline
from ledgersift.schema import (
    AMOUNT,
    HISTORY_ORDER,
    MONEY_TOTAL_TYPE,
    TRANSACTION_COLUMNS,
    build_ddl,
)
from ledgersift.sources import receipts
from ledgersift.sources.receipts import StoredDataMismatch
from ledgersift.sources.versioned import INSERT, UPSERT, VersionedTable

# Age bands for pending transactions (inclusive upper bound in days), and the band for null dates.
AGE_BANDS = {"FUTURE": -1, "0-7": 7, "8-30": 30, "31-90": 90, "OVER_90": math.inf}
UNDATED = "UNDATED"


class Ledger:
    """A persisted ledger. Every merge creates a new version and earlier versions stay readable."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{build_ddl(TRANSACTION_COLUMNS)}, amendment_id bigint, is_deleted boolean"
        )
        self._table = VersionedTable(spark, path, schema, key=["transaction_id"])

    def merge(self, entries: DataFrame, metadata: dict | None = None) -> int:
        """Upsert the entries that are new or supersede a stored row, and return the new version.

        Only the id and precedence of stored rows are read, and only changes are written. Deletes
        are stored as tombstones so that an older amendment cannot undo them.
        """
        action = F.when(all_not_null("_rival"), UPSERT).otherwise(INSERT)
        return self._commit(
            _select_entries_to_upsert(entries, self._table.read()), action, metadata
        )

    def amend(self, amendments: DataFrame) -> int:
        """Merge a batch of amendments, at a cost independent of the number of unamended records.

        Only a stored amendment can take precedence over a new one, so no other stored row is read.
        """
        amended = self._table.read().filter(all_not_null("amendment_id"))
        return self._commit(
            _select_entries_to_upsert(amendments_to_entries(amendments), amended),
            UPSERT,
            None,
        )

    def close_days(self, entries: DataFrame, days: Iterable[date]) -> dict[date, int]:
        """Map each day to the version containing the entries received before that day starts.

        Missing versions are created. Raises ``StoredDataMismatch`` if one would have to precede a
        stored version, or if the source entries of the stored versions have since changed.
        """
        path = self._table.path
        metadata_by_version = {n: self._table.note(n) for n in self._table.versions}
        if not all("as_of" in metadata for metadata in metadata_by_version.values()):
            raise StoredDataMismatch(f"{path} holds versions that belong to no day.")
        versions = {
            date.fromisoformat(metadata["as_of"]): n
            for n, metadata in metadata_by_version.items()
        }
        last_closed = max(versions, default=None)
        missing_days = sorted(set(days) - set(versions))
        if last_closed:
            receipts.verify_receipts(
                entries.filter(received_between(None, last_closed)),
                [*metadata_by_version.values()],
                path,
            )
            if missing_days and missing_days[0] < last_closed:
                raise StoredDataMismatch(
                    f"{path} has gone past {missing_days[0]} without a version."
                )
        for start, day in pairwise([last_closed, *missing_days]):
            batch = entries.filter(received_between(start, day))
            versions[day] = self.merge(batch, receipts.of(batch, as_of=day.isoformat()))
        return versions

    def read(self, version: int | None = None) -> DataFrame:
        """Return a version's transactions, each with the ``amendment_id`` that last changed it."""
        return self._table.read(version).filter(~F.col("is_deleted")).drop("is_deleted")

    def _commit(
        self, changes: DataFrame, action: Column | str, metadata: dict | None
    ) -> int:
        version = self._table.last_version + 1
        self._table.commit(version, changes, action, metadata)
        return version


def records_to_entries(records: DataFrame) -> DataFrame:
    """Convert received records to ledger entries, dropping those with a null id."""
    entry_defaults = {
        "amendment_id": F.lit(None).cast("bigint"),
        "is_deleted": F.lit(False),
    }
    return records.filter(all_not_null("transaction_id")).withColumns(entry_defaults)


def amendments_to_entries(amendments: DataFrame) -> DataFrame:
    """Convert amendments to ledger entries, keeping only UPSERTs and DELETEs with a non-null id."""
    change_type = F.col("change_type")
    valid_amendments = amendments.filter(
        all_not_null("transaction_id") & change_type.isin("UPSERT", "DELETE")
    )
    return valid_amendments.withColumn("is_deleted", change_type == "DELETE").drop(
        "change_type"
    )


def union_entries(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Union records and amendments as ledger entries."""
    return records_to_entries(records).unionByName(amendments_to_entries(amendments))


def deduplicate(records: DataFrame) -> DataFrame:
    """Return the full latest received record for each id, with its record count in ``n_copies``."""
    with_id = records.filter(all_not_null("transaction_id"))
    return deduplicate_by_key(
        with_id, "transaction_id", "received_at", F.count("*").alias("n_copies")
    )


def compute_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate a ledger into a single row of summary metrics."""
    return ledger.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_success()).alias("success_rows"),
        F.count_if(has_status("PENDING")).alias("pending_rows"),
        F.count_if(is_confirmed_fraud()).alias("fraud_rows"),
        money.total_or_zero(F.when(is_success(), F.col(AMOUNT))).alias(
            "success_amount"
        ),
    )


def find_restated_months(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return the monthly summary groups changed by the amendments, with old and new metrics."""
    columns = [
        "transaction_date",
        "channel",
        "transaction_direction",
        "transaction_status",
    ]
    stacked = _stack_before_after(
        union_entries(records, amendments), [*columns, AMOUNT, "is_fraud"]
    )

    def build_metrics(prefix: str, condition: Column) -> list[Column]:
        amount = F.when(condition, F.col(AMOUNT))
        return [
            money.total_or_zero(amount).alias(f"{prefix}_amount"),
            F.count(amount).alias(f"{prefix}_count"),
            F.coalesce(F.sum(F.when(condition, F.col("is_fraud"))), F.lit(0)).alias(
                f"{prefix}_fraud"
            ),
        ]

    def has_changed(metric: str) -> Column:
        return F.col(f"old_{metric}") != F.col(f"new_{metric}")

    amount_change = (
        (F.col("new_amount") - F.col("old_amount"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("amount_change")
    )
    count_columns = ["old_count", "new_count", "old_fraud", "new_fraud"]
    return (
        stacked.filter(is_success())
        .groupBy(*summaries.monthly_grouping_columns())
        .agg(
            *build_metrics("old", ~F.col("is_after")),
            *build_metrics("new", F.col("is_after")),
        )
        .filter(has_changed("amount") | has_changed("count") | has_changed("fraud"))
        .select(
            *summaries.MONTHLY_KEY,
            "old_amount",
            "new_amount",
            amount_change,
            *count_columns,
        )
    )


def find_alert_changes(
    records: DataFrame, amendments: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return the transaction ids whose alert was RAISED or WITHDRAWN by the amendments.

    The full ledger is evaluated both before and after the amendments, because amending one
    transaction can create or remove a spike in the next.
    """
    entries = union_entries(records, amendments).withColumn(
        "trips_rule", risk.matches_row_rule(policy)
    )
    sort_columns = [*HISTORY_ORDER, AMOUNT]
    timeline = Timeline.of(
        entries,
        ["customer_id", "is_after"],
        sort_columns,
        prepare=lambda rows: _stack_before_after(
            rows, ["customer_id", *sort_columns, "trips_rule"]
        ),
        unit="transaction_id",
    ).previous(previous_amount=AMOUNT)
    alerts = timeline.rows.filter(F.col("trips_rule") | risk.is_spike(policy))
    alert_counts = alerts.groupBy("transaction_id").agg(
        F.count("*").alias("n_sides"), F.bool_or("is_after").alias("is_after")
    )
    change = F.when(F.col("is_after"), "RAISED").otherwise("WITHDRAWN")
    return alert_counts.filter(F.col("n_sides") == 1).select(
        "transaction_id", change.alias("alert_change")
    )


def find_label_corrections(
    records: DataFrame, amendments: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return the transactions whose fraud label was CONFIRMED or CLEARED by the amendments.

    Fraud is confirmed if the label changes to 1 from any other value, including null, and cleared
    if it changes from 1 to 0. ``days_to_correct`` runs from when the transaction was first received
    to the amendment that last changed the label. ``was_alert`` is evaluated on the unamended
    ledger: for confirmed fraud, it shows whether the rules had detected it without the label.
    """
    sort_columns = [*HISTORY_ORDER, AMOUNT]
    matches_rule = risk.matches_row_rule(policy).alias("trips_rule")

    def build_unamended_ledger(rows: DataFrame) -> DataFrame:
        with_id = rows.filter(all_not_null("transaction_id"))
        projected = with_id.select(
            "customer_id", *sort_columns, "is_fraud", matches_rule
        )
        first_received = F.min("received_at").alias("first_received")
        return deduplicate_by_key(
            projected, "transaction_id", "received_at", first_received
        )

    timeline = Timeline.of(
        records,
        ["customer_id"],
        sort_columns,
        build_unamended_ledger,
        unit="transaction_id",
    )
    sequenced = timeline.previous(previous_amount=AMOUNT).rows
    relabelled = sequenced.join(_get_final_labels(amendments), "transaction_id")
    return relabelled.filter(
        holds(is_confirmed_fraud()) != F.col("is_confirmed")
    ).select(
        "transaction_id",
        "customer_id",
        AMOUNT,
        F.when(F.col("is_confirmed"), "CONFIRMED")
        .otherwise("CLEARED")
        .alias("correction"),
        F.date_diff("labelled_at", "first_received").alias("days_to_correct"),
        (F.col("trips_rule") | risk.is_spike(policy)).alias("was_alert"),
    )


def compute_pending_ageing(
    records: DataFrame, amendments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate the transactions known to be pending at the start of ``as_of`` by channel and age band.

    ``as_of`` defaults to today. Age is measured from the transaction date.
    """
    as_of = as_of or date.today()
    payload = F.struct("channel", "customer_id", AMOUNT, "transaction_date")
    is_pending = ~F.col("is_deleted") & has_status("PENDING")
    pending = (
        union_entries(records, amendments)
        .filter(received_between(None, as_of))
        .groupBy("transaction_id")
        .agg(F.max_by(F.when(is_pending, payload), _precedence()).alias("item"))
        .filter(all_not_null("item"))
        .select("item.*")
    )
    age = F.date_diff(F.lit(as_of), "transaction_date")
    bands = [F.when(age <= max_age, name) for name, max_age in AGE_BANDS.items()]
    band = F.coalesce(*bands, F.lit(UNDATED)).alias("age_band")
    return pending.groupBy(F.lit(as_of).alias("reporting_day"), "channel", band).agg(
        F.count("*").alias("n_items"),
        F.count_distinct("customer_id").alias("n_customers"),
        money.total_or_zero().alias("total_amount"),
        F.max(age).alias("oldest_days"),
    )


def _get_final_labels(amendments: DataFrame) -> DataFrame:
    """Return ids with a final label of 0 or 1 (``is_confirmed``) and when it was set (``labelled_at``)."""
    label = F.col("label")
    amendment_id = F.col("amendment_id")
    changes = amendments_to_entries(amendments).select(
        *("transaction_id", "amendment_id", "received_at"),
        F.when(~F.col("is_deleted") & is_labelled(), is_confirmed_fraud()).alias(
            "label"
        ),
    )
    final_label = F.max_by(label, amendment_id)
    last_differing_id = {
        value: F.max(F.when(~label.eqNullSafe(value), amendment_id))
        for value in (True, False)
    }
    outcomes = changes.groupBy("transaction_id").agg(
        final_label.alias("is_confirmed"),
        F.when(final_label, last_differing_id[True])
        .otherwise(last_differing_id[False])
        .alias("last_other"),
    )
    return (
        join_lookup(
            changes, outcomes.filter(all_not_null("is_confirmed")), ["transaction_id"]
        )
        .filter(~holds(amendment_id <= F.col("last_other")))
        .groupBy("transaction_id", "is_confirmed")
        .agg(F.min_by("received_at", amendment_id).alias("labelled_at"))
    )


def _precedence() -> Column:
    """Return the entry sort key. Nulls sort first, so any amendment outranks any received record."""
    return F.struct("amendment_id", "received_at")


def _select_entries_to_upsert(entries: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return each id's top-ranked entry, unless the stored precedence (``_rival``) is at least as high."""
    stored_precedence = stored_rows.select(
        "transaction_id", _precedence().alias("_rival")
    )
    candidates = deduplicate_by_key(entries, "transaction_id", _precedence())
    should_upsert = F.isnull("_rival") | (_precedence() > F.col("_rival"))
    return candidates.join(stored_precedence, "transaction_id", "left").filter(
        should_upsert
    )


def _pivot_before_after(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each id's columns ``before`` and ``after`` amendments; null where the id is absent."""
    payload = F.struct(*(name for name in columns if name != "transaction_id"))
    record_received_at = F.when(F.col("amendment_id").isNull(), F.col("received_at"))
    return entries.groupBy("transaction_id").agg(
        F.max_by(payload, record_received_at).alias("before"),
        F.max_by(F.when(~F.col("is_deleted"), payload), _precedence()).alias("after"),
    )


def _stack_before_after(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack the unamended and amended ledgers in one DataFrame, distinguished by ``is_after``."""
    snapshots = F.create_map(F.lit(False), "before", F.lit(True), "after")
    return (
        _pivot_before_after(entries, columns)
        .select("transaction_id", F.explode(snapshots).alias("is_after", "content"))
        .filter(all_not_null("content"))
        .select("transaction_id", "is_after", "content.*")
    )
