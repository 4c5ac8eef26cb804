"""Compaction of the small files left by repeated loads into a partitioned Parquet table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.operators.skew import LookupJoin
from ledgersift.sources import sinks
from ledgersift.sources.folders import stage_with_count
from ledgersift.sources.rewrite import StagedRewrite

TARGET_FILE_BYTES = 128 * 2**20

# Tiny files are mostly overhead, so size estimates are only reliable after the first pass.
_MAX_PASSES = 3


def get_partition_file_stats(table_df: DataFrame, column: str) -> DataFrame:
    """Return file statistics per partition: ``n_files``, ``n_bytes`` and ``largest_bytes``."""
    files_df = table_df.select(
        column, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(column).agg(
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.max("file_size").alias("largest_bytes"),
    )


def compact(
    spark: SparkSession,
    path: str,
    column: str = "state",
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact partitions with files averaging under half the target size, or any over twice it.

    Other partitions are left unchanged. Rerun to resume an interrupted compaction.
    """

    def overwrite_partitions(df: DataFrame) -> None:
        [max_file_id] = df.agg(F.max("_file")).first()
        repartitioned_df = df.repartitionById(max_file_id + 1, "_file").drop("_file")
        sinks.write_parquet(repartitioned_df, path, [column], scope="dynamic")

    rewrite = StagedRewrite(spark, path, overwrite_partitions)
    rewrite.resume()
    for _ in range(_MAX_PASSES):
        table_df = sinks.read_partitioned(spark, path, column)
        if table_df is None:
            return
        plan, n_partitions = stage_with_count(
            _plan_compaction(table_df, column, target_bytes), "compaction"
        )
        if not n_partitions:
            return
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        hashed_df = table_df.withColumns(
            {"_draw": row_hash, "_partition": F.xxhash64(column)}
        )
        joined_df = LookupJoin(hashed_df, ["_partition"]).join(plan, size=n_partitions)
        file_id = (F.col("_first") + F.pmod("_draw", "_n_files")).cast("int")
        rewrite.replace_with(
            joined_df.withColumn("_file", file_id).drop("_draw", *plan.columns)
        )


def _plan_compaction(table_df: DataFrame, column: str, target_bytes: int) -> DataFrame:
    """Return the output file count and first file ID for each partition that needs compaction."""
    size_ratio = F.col("n_bytes") / target_bytes
    needs_compaction = (F.col("n_files") > 1 + 2 * size_ratio) | (
        F.col("largest_bytes") > 2 * target_bytes
    )
    n_files = F.ceil(size_ratio)
    offset = F.sum(n_files).over(Window.orderBy(column)) - n_files
    candidates_df = get_partition_file_stats(table_df, column).filter(needs_compaction)
    return candidates_df.select(
        F.xxhash64(column).alias("_partition"),
        n_files.alias("_n_files"),
        offset.alias("_first"),
    )
