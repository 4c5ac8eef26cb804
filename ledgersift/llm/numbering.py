"""Global row numbers and prefix sums, without moving the table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.session import get_shuffle_partitions
from ledgersift.sources.folders import stage


def numbered(df: DataFrame, output_col: str, *order: str) -> DataFrame:
    """Add ``output_col``, a zero-based global row number ordered by ``order``.

    Each range partition is sorted and numbered by its own task. A table of partition sizes, with
    one row per shuffle partition, then converts the local numbers to global ones.
    """
    indexed = _number_within_ranges(df, output_col, order)
    sizes = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.min(output_col).alias("first")
    )
    return _apply_range_offsets(indexed, output_col, sizes)


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value: Column, *order: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows ordered by ``order``."""
    indexed = _number_within_ranges(df, output_col, order)
    sizes = indexed.groupBy("_range").agg(
        F.sum(value).alias("size"), F.lit(0).alias("first")
    )
    running_sum = F.sum(value).over(Window.partitionBy("_range").orderBy(output_col))
    partitioned = indexed.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    return _apply_range_offsets(
        partitioned.withColumn(output_col, running_sum - value), output_col, sizes
    )


def _number_within_ranges(
    df: DataFrame, output_col: str, order: tuple[str, ...]
) -> DataFrame:
    """Add the range partition id as ``_range`` and consecutive ids within it as ``output_col``."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    return stage(partitioned.withColumns(id_columns), "numbered")


def _apply_range_offsets(df: DataFrame, output_col: str, sizes: DataFrame) -> DataFrame:
    """Offset each range's values so that ``first`` maps to the total ``size`` of earlier ranges."""
    preceding_total = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = sizes.select("_range", (preceding_total - F.col("first")).alias("_shift"))
    joined = df.join(F.broadcast(offsets), "_range")
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )
