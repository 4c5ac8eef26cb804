"""Calendar fields and wall-clock arithmetic, independent of the session time zone.

Timestamps are represented as whole seconds since an epoch of 0001-01-01 (not the Unix epoch).
These values are never negative and are cheap to sort, subtract and bucket.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Time-of-day bands as inclusive hour ranges. Any other hour maps to the fallback band.
HOUR_BANDS = {"NIGHT": (0, 5), "MORNING": (6, 11), "AFTERNOON": (12, 17)}
FALLBACK_BAND = "EVENING"

SUNDAY, SATURDAY = 1, 7


def start_of_day(day: date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 0001-01-01, truncating fractional seconds."""
    return (timestamp - start_of_day(date.min)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert seconds since 0001-01-01 to a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", seconds, start_of_day(date.min))


def has_event_time() -> Column:
    """Return whether a transaction has a date and a valid time of day."""
    is_valid = F.col("transaction_time").rlike(rf"\A{TIME_OF_DAY}\z")
    return F.isnotnull("transaction_date") & is_valid


def event_seconds() -> Column:
    """Return the event time in seconds since 0001-01-01, or null if it is missing or invalid."""
    time = F.col("transaction_time")
    hours, minutes, seconds = (
        F.substring(time, start, 2).cast("int") for start in (1, 4, 7)
    )
    days = F.date_diff("transaction_date", start_of_day(date.min).cast("date")).cast(
        "bigint"
    )
    return F.when(has_event_time(), days * DAY + hours * HOUR + minutes * 60 + seconds)


def received_between(start: date | None, end: date | None) -> Column:
    """Return whether ``received_at`` is in ``[start, end)``. None leaves that side unbounded."""
    received_at = F.col("received_at")
    on_or_after_start = (
        F.lit(True) if start is None else received_at >= start_of_day(start)
    )
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (received_at < start_of_day(end))
    )


def year_and_month() -> list[Column]:
    """Return the year and month grouping keys for monthly reports."""
    txn_date = F.col("transaction_date")
    return [F.year(txn_date).alias("txn_year"), F.month(txn_date).alias("txn_month")]


def month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential index that increases by one each month."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_weekend(day_of_week: Column) -> Column:
    """Return whether a day of the week (1 = Sunday) is Saturday or Sunday."""
    return day_of_week.isin(SUNDAY, SATURDAY)


def hour_band() -> Column:
    """Return the time-of-day band for ``transaction_hour``; never null."""
    hour = F.col("transaction_hour")
    bands = [
        F.when(hour.between(*hour_range), band)
        for band, hour_range in HOUR_BANDS.items()
    ]
    return F.coalesce(*bands, F.lit(FALLBACK_BAND))
