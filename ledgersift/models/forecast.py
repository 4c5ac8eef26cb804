"""Forecasting of daily successful transaction counts per channel."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import all_not_null
from ledgersift.functions.status import is_success
from ledgersift.sources.folders import stage

# The level changes faster than the weekly seasonality, so it uses a shorter lookback window.
LEVEL_DAYS = 28
SEASONALITY_DAYS = 26 * 7


def forecast_daily_volume(
    df: DataFrame, train_start: date, train_end: date, horizon_days: int
) -> DataFrame:
    """Return ``forecast_rows`` and ``actual_rows`` for each channel and day after ``train_end``.

    The forecast is the channel's recent daily level times a day-of-week factor. It is fitted only
    on ``train_start`` to ``train_end``, which must span at least a week. Missing days count as 0.
    """
    train_days = ((train_end - train_start).days + 1) // 7 * 7
    if train_days <= 0:
        raise ValueError("A forecast needs at least one week to learn from.")
    level_days = min(LEVEL_DAYS, train_days)
    seasonality_days = min(SEASONALITY_DAYS, train_days)
    day = F.col("transaction_date")
    forecast_end = train_end + timedelta(horizon_days)
    in_scope = (
        is_success() & all_not_null("channel") & day.between(train_start, forecast_end)
    )
    daily_df = stage(
        df.filter(in_scope).groupBy("channel", day).count(), "daily_counts"
    )

    def count_recent(n_days: int, condition: Column | bool = True) -> Column:
        is_recent = (day > train_end - timedelta(n_days)) & condition
        return F.sum(F.when(is_recent, F.col("count")).otherwise(0))

    weekly_level = count_recent(level_days) * 7 / level_days
    weekday_counts = [
        count_recent(seasonality_days, F.weekday(day) == weekday)
        for weekday in range(7)
    ]
    weekday_forecasts = [
        weekly_level * F.try_divide(n, count_recent(seasonality_days))
        for n in weekday_counts
    ]
    models_df = (
        daily_df.filter(day <= train_end)
        .groupBy("channel")
        .agg(F.array(*weekday_forecasts).alias("week"))
    )
    horizon = F.sequence(F.lit(train_end + timedelta(1)), F.lit(forecast_end))
    forecast_df = models_df.withColumn("transaction_date", F.explode(horizon))
    return forecast_df.join(daily_df, ["channel", "transaction_date"], "left").select(
        "channel",
        day,
        F.coalesce("count", F.lit(0)).alias("actual_rows"),
        F.coalesce(F.col("week")[F.weekday(day)], F.lit(0.0)).alias("forecast_rows"),
    )
