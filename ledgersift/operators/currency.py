"""Conversion to USD at the exchange rate in effect on the transaction date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.columns import all_not_null
from ledgersift.operators.skew import can_broadcast
from ledgersift.schema import AMOUNT
from ledgersift.sources.folders import stage_with_metrics


def rate_calendar(rates: DataFrame) -> DataFrame:
    """Forward-fill the rates to one row per ``day``, from the first rate date to the last.

    If a date has several rates, the most recently published one is used.
    """
    latest_rates = (
        rates.filter(all_not_null("usd_rate"))
        .groupBy("rate_date")
        .agg(F.max_by("usd_rate", "published_at").alias("usd_rate"))
    )
    first_day = F.unix_date("rate_date")
    # The unpartitioned window is safe: publications are already reduced to one row per date.
    last_day = F.coalesce(
        F.lead(first_day).over(Window.orderBy("rate_date")) - 1, first_day
    )
    intervals = latest_rates.withColumn("days", F.sequence(first_day, last_day))
    return intervals.select(F.explode("days").alias("day"), "rate_date", "usd_rate")


def with_daily_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``usd_rate`` and ``amount_usd_daily``; null where no rate is known yet.

    Forward-filling turns the as-of join into an equi-join, and broadcasting the calendar avoids
    shuffling the transactions. Dates past the end of the calendar use its last rate.
    """
    calendar, metrics = stage_with_metrics(
        rate_calendar(rates),
        "rate_calendar",
        n_days=F.count("*"),
        last_day=F.max("day"),
    )
    if can_broadcast(calendar, metrics["n_days"]):
        calendar = F.broadcast(calendar)
    day = F.unix_date("transaction_date")
    last_day = F.lit(metrics["last_day"])
    join_key = F.when(day > last_day, last_day).otherwise(day)
    usd_amount = F.round(F.col(AMOUNT) * F.col("usd_rate"), 2).cast("decimal(22,2)")
    joined = rows.join(calendar, join_key == calendar["day"], "left").drop(
        calendar["day"]
    )
    return joined.withColumn("amount_usd_daily", usd_amount)
