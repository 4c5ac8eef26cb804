"""Deduplicate raw records to one version per transaction id and assign event times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import clock
from ledgersift.functions.columns import all_not_null
from ledgersift.operators.timeline import Timeline

# Sort keys that put a customer's transactions in chronological order.
EVENT_ORDER = ("event_second", "transaction_id")


def deduplicate_by_key(
    df: DataFrame, key: str, precedence: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the highest precedence for each key, plus any ``extra_aggs``.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name != key))
    deduped_df = df.groupBy(key).agg(
        F.max_by(payload, precedence).alias("_best"), *extra_aggs
    )
    return deduped_df.select(key, "_best.*", *deduped_df.columns[2:])


def get_latest_records(
    df: DataFrame, columns: Sequence[Column | str], keep: Column
) -> DataFrame:
    """Return the id and ``columns`` of each transaction's latest record, if it satisfies ``keep``.

    An older version must never replace a latest record that fails the condition. Failing records
    are therefore included in deduplication, but are shuffled with a null payload.
    """
    payload = F.when(keep, F.struct(*columns)).alias("content")
    versions_df = df.filter(all_not_null("transaction_id"))
    versions_df = versions_df.select("transaction_id", "received_at", payload)
    latest_df = versions_df.groupBy("transaction_id").agg(
        F.max_by("content", "received_at").alias("row")
    )
    return latest_df.filter(all_not_null("row")).select("transaction_id", "row.*")


def filter_valid_events(df: DataFrame) -> DataFrame:
    """Keep rows with a customer id and a valid event time, and add ``event_second``."""
    valid_df = df.filter(all_not_null("customer_id") & clock.has_event_time())
    return valid_df.withColumn("event_second", clock.event_seconds())


def get_latest_events(
    df: DataFrame, columns: Sequence[Column | str], keep: Column | bool
) -> DataFrame:
    """Return latest records that are valid events, with ``customer_id`` and ``event_second``."""
    event_columns = ["customer_id", clock.event_seconds().alias("event_second")]
    is_valid = all_not_null("customer_id") & keep & clock.has_event_time()
    return get_latest_records(df, [*event_columns, *columns], is_valid)


def build_event_timeline(
    records_df: DataFrame,
    columns: Sequence[Column | str],
    keep: Column | bool = True,
    key: Sequence[str] = ("customer_id",),
    order: Sequence[str] = EVENT_ORDER,
) -> Timeline:
    """Build a timeline from ``get_latest_events``, by default per customer in event-time order."""
    return Timeline.of(
        records_df,
        key,
        order,
        lambda df: get_latest_events(df, columns, keep),
        unit="transaction_id",
    )
