"""Gap-based sessionization of time intervals into episodes."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def group_episodes(
    intervals: DataFrame, key: str, start: Column, end: Column, max_gap: int
) -> GroupedData:
    """Group intervals by ``key`` and ``episode``; a gap over ``max_gap`` starts a new episode.

    Intervals may overlap. Pre-aggregate raw rows to one interval per key and time bucket, so that
    the number of buckets bounds what one task has to sort, even for a skewed key.
    """
    window = Window.partitionBy(key).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("_after_pause", start - max_previous_end > max_gap)
    numbered = flagged.withColumn("episode", F.count_if("_after_pause").over(window))
    return numbered.groupBy(key, "episode")
