"""Enrichment of transactions with calendar, currency, risk, size and spike columns.

Every step preserves all rows and passes unknown columns through.
"""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.config import DEFAULT_RISK_POLICY, USD_RATE, RiskPolicy, Settings
from ledgersift.functions import clock, money, risk
from ledgersift.functions.columns import named
from ledgersift.functions.status import is_success
from ledgersift.operators import quantiles, ranking
from ledgersift.operators.skew import join_null_safe
from ledgersift.operators.timeline import Timeline
from ledgersift.schema import AMOUNT, HISTORY_ORDER, MONEY_TYPE, RECORD_KEY
from ledgersift.sources.folders import stage

UPPER_CASE_COLUMNS = (
    "transaction_direction",
    "transaction_status",
    "account_type",
    "kyc_status",
)

# The columns that enrichment adds, in output order.
DERIVED_COLUMNS = (
    "txn_year",
    "txn_month",
    "txn_quarter",
    "txn_day_of_week",
    "is_weekend",
    "hour_band",
    "amount_usd",
    "risk_score",
    "risk_label",
    "is_large_transaction",
    "days_since_txn",
    "previous_amount",
    "amount_delta",
    "spike_flag",
)

CALENDAR_PARTS = {
    "txn_year": F.year,
    "txn_month": F.month,
    "txn_quarter": F.quarter,
    "txn_day_of_week": F.dayofweek,
}


def enrich(
    rows: DataFrame,
    settings: Settings = Settings(),
    n_rows: int | None = None,
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply all enrichment steps. The shuffle runs first to avoid shuffling derived columns.

    A caller that reuses the result can pass ``store`` to persist the rows it needs right after the
    shuffle, with their ``previous_amount``. Passing ``n_rows`` avoids a count.
    """
    sequenced = store(with_previous_amount(rows, n_rows))
    return with_derived(sequenced, large_threshold(rows, settings), settings)


def enrich_where(
    rows: DataFrame, condition: Column, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows matching ``condition``, enriched in the context of the full table.

    Other rows may still supply a ``previous_amount``, so they are shuffled too, but with only
    their customer id, sort key and amount.
    """
    required_columns = {"customer_id", *HISTORY_ORDER, AMOUNT}
    other_columns = [name for name in rows.columns if name not in required_columns]
    masked = rows.withColumn("_wanted", condition).withColumns(
        {name: F.when(F.col("_wanted"), named(name)) for name in other_columns}
    )
    return enrich(masked, settings).filter("_wanted").drop("_wanted")


def enrich_latest(
    rows: DataFrame, n: int, settings: Settings = Settings()
) -> DataFrame:
    """Return the ``n`` most recently received rows, enriched in the context of the full table.

    The rows are selected first, with their rank in ``place``. Their predecessors then come from a
    max aggregation over a few columns, which avoids shuffling or sorting the table.
    """
    sort_key = F.struct(*HISTORY_ORDER, AMOUNT)
    record_window = Window.partitionBy(*RECORD_KEY)
    latest = stage(
        ranking.top(rows, [F.desc("received_at"), "transaction_id"], n), "newest"
    )
    latest_keys = F.broadcast(
        latest.select("place", "customer_id", sort_key.alias("picked"))
    )
    earlier_rows = join_null_safe(rows, latest_keys, ["customer_id"]).filter(
        sort_key < F.col("picked")
    )
    predecessors = earlier_rows.groupBy("place").agg(
        F.max(sort_key)[AMOUNT].alias("previous_amount")
    )
    # A duplicate follows another copy of the same record, so its previous amount is its own.
    is_first_copy = F.col("place") == F.min("place").over(record_window)
    sequenced = latest.join(F.broadcast(predecessors), "place", "left").withColumn(
        "previous_amount",
        F.when(is_first_copy, F.col("previous_amount")).otherwise(F.col(AMOUNT)),
    )
    return with_derived(sequenced, large_threshold(rows, settings), settings).orderBy(
        "place"
    )


def with_derived(
    rows: DataFrame, size_threshold: Column, settings: Settings = Settings()
) -> DataFrame:
    """Apply all row-level enrichment steps. Requires the ``previous_amount`` column."""
    enriched = (
        rows.transform(with_spikes, settings.policy)
        .transform(normalize_categories)
        .transform(with_calendar)
        .transform(with_usd_amount, settings.usd_rate)
        .transform(with_risk, settings.policy)
        .transform(with_size_flag, size_threshold)
        .transform(with_age, settings.as_of)
    )
    input_columns = [
        named(name) for name in rows.columns if name not in DERIVED_COLUMNS
    ]
    return enriched.select(*input_columns, *DERIVED_COLUMNS)


def filter_successful(rows: DataFrame) -> DataFrame:
    """Keep successful transactions. Apply after ``enrich``, which needs rows of every status."""
    return rows.filter(is_success())


def with_risk_and_spike_columns(
    rows: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Add only the risk and spike columns, for reports that need nothing else.

    The score is computed before the shuffle so that its input columns can be pruned.
    """
    return with_spikes(with_previous_amount(with_risk(rows, policy)), policy)


def normalize_categories(rows: DataFrame) -> DataFrame:
    """Upper-case the categorical columns that rules depend on. Whitespace is not trimmed."""
    return rows.withColumns({name: F.upper(name) for name in UPPER_CASE_COLUMNS})


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the calendar parts of the date, ``is_weekend`` and ``hour_band``."""
    date_parts = {
        name: extract("transaction_date") for name, extract in CALENDAR_PARTS.items()
    }
    is_weekend = clock.is_weekend(date_parts["txn_day_of_week"])
    return rows.withColumns(
        {**date_parts, "is_weekend": is_weekend, "hour_band": clock.hour_band()}
    )


def with_usd_amount(rows: DataFrame, rate: Decimal = USD_RATE) -> DataFrame:
    """Add ``amount_usd`` at a fixed rate."""
    return rows.withColumn("amount_usd", money.amount_in_usd(rate))


def with_risk(rows: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY) -> DataFrame:
    """Add ``risk_score`` and ``risk_label``."""
    score = risk.score(policy)
    return rows.withColumns(
        {"risk_score": score.try_cast("int"), "risk_label": risk.label(score, policy)}
    )


def large_threshold(rows: DataFrame, settings: Settings = Settings()) -> Column:
    """Return the minimum amount of a large transaction. The approximation is evaluated lazily."""
    if settings.exact_quantile:
        return F.lit(
            quantiles.exact_quantiles(rows, [settings.large_quantile])[0]
        ).cast(MONEY_TYPE)
    return quantiles.approx_quantile(rows, settings.large_quantile)


def with_size_flag(rows: DataFrame, threshold: Column) -> DataFrame:
    """Add ``is_large_transaction``, which is null when the amount is null."""
    return rows.withColumn("is_large_transaction", F.col(AMOUNT) >= threshold)


def with_age(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``days_since_txn``, relative to ``as_of`` (default: today); negative for later dates."""
    reference_date = F.current_date() if as_of is None else F.lit(as_of)
    return rows.withColumn(
        "days_since_txn", F.date_diff(reference_date, "transaction_date")
    )


def customer_history(
    rows: DataFrame, *tie_breakers: str, n_rows: int | None = None
) -> Timeline:
    """Build an ordered timeline per customer. Rows with a null customer id count as one customer."""
    sort_columns = [name for name in HISTORY_ORDER if name in rows.columns]
    return Timeline.of(
        rows, ["customer_id"], [*sort_columns, *tie_breakers], n_rows=n_rows
    )


def with_previous_amount(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add the amount of the customer's preceding row, regardless of its status or age."""
    return (
        customer_history(rows, AMOUNT, n_rows=n_rows)
        .previous(previous_amount=AMOUNT)
        .rows
    )


def with_spikes(rows: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY) -> DataFrame:
    """Add ``amount_delta`` and ``spike_flag``. Requires the ``previous_amount`` column."""
    delta = F.col(AMOUNT) - F.col("previous_amount")
    return rows.withColumns(
        {"amount_delta": delta, "spike_flag": risk.is_spike(policy)}
    )
