"""Writers for the published outputs.

Each writer overwrites its target folder and returns a DataFrame read back from the new files.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.functions.columns import named
from ledgersift.session import get_shuffle_partitions
from ledgersift.sources.folders import checkpoint_rows, list_folder

log = logging.getLogger(__name__)

# Shuffle partitions coalesced into each write task, so that files are still reasonably sized
# after the task's rows are split across output partitions.
PARTITIONS_PER_WRITER = 8

# Excel-style CSV: quotes are doubled. Null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark also reads "" as null unless nullValue is set to a distinct sentinel.
_CSV_READING = {**_CSV_DIALECT, "multiLine": True, "nullValue": "\0null\0"}


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), scope: str = "static"
) -> DataFrame:
    """Write a DataFrame to Parquet using its current partitioning, without a shuffle.

    ``scope`` is the partition overwrite mode: ``dynamic`` only replaces partitions in ``rows``.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    log.info("Wrote %s", path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*map(named, rows.columns))


def write_partitioned(
    rows: DataFrame, path: str, column: str, order: Sequence[Column] = ()
) -> DataFrame:
    """Write Parquet partitioned by ``column``, with each file sorted by ``order``.

    Rows are not shuffled by ``column``, so a skewed value stays spread across tasks. Nulls and
    empty strings share a partition and are both read back as null.
    """
    return write_parquet(_arranged(rows, column, order), path, [column])


def replace_partitions(
    rows: DataFrame, path: str, column: str, emptied: Collection[str] = ()
) -> DataFrame:
    """Overwrite only the partitions whose ``column`` values appear in ``rows``.

    Partitions for the ``emptied`` values are also truncated. This happens first, so that a row
    moving out of one of them is never duplicated.
    """
    spark = rows.sparkSession
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    partition_names = {
        catalog_utils.getPartitionPathString(column, value) for value in emptied
    }
    for name in partition_names.intersection(list_folder(spark, path)):
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{name}")
    return write_parquet(_arranged(rows, column, ()), path, [column], scope="dynamic")


def read_partitioned(spark: SparkSession, path: str, column: str) -> DataFrame | None:
    """Read a Parquet table partitioned by ``column``, with partition values as strings.

    Return None if there are no partitions, since the schema cannot be inferred.
    """
    if not any(name.startswith(f"{column}=") for name in list_folder(spark, path)):
        return None
    schema = spark.read.parquet(path).drop(column).schema.add(column, "string")
    return spark.read.schema(schema).parquet(path)


def write_small_csv(
    rows: DataFrame, path: str, order: Sequence[Column | str]
) -> DataFrame:
    """Write a summary of bounded size as a single sorted CSV file with a header."""
    return _write_csv(rows.repartition(1).sortWithinPartitions(*order), path)


def write_sorted_csv(
    rows: DataFrame, path: str, order: Sequence[Column | str], n_files: int = 1
) -> DataFrame:
    """Write up to ``n_files`` globally sorted CSV files with headers, named in sort order.

    The sort is distributed. For a single file, the write task only concatenates sorted partitions.
    """
    if n_files > 1:
        partitioned_df = rows.repartitionByRange(n_files, *order)
        return _write_csv(partitioned_df.sortWithinPartitions(*order), path)
    return _write_csv(checkpoint_rows(rows.orderBy(*order)).coalesce(1), path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV written by this module. Without a schema, all columns are read as strings."""
    return spark.read.options(**_CSV_READING).csv(path, schema)


def write_text(lines_df: DataFrame, path: str) -> None:
    """Write a short document as one UTF-8 file, from ``line`` values ordered by ``place``."""
    sorted_df = (
        lines_df.coalesce(1).sortWithinPartitions("place", "line").select("line")
    )
    sorted_df.write.mode("overwrite").text(path)
    log.info("Wrote %s", path)


def _arranged(rows: DataFrame, column: str, order: Sequence[Column]) -> DataFrame:
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_writers = max(get_shuffle_partitions(spark) // PARTITIONS_PER_WRITER, n_cores)
    return rows.coalesce(n_writers).sortWithinPartitions(column, *order)


def _write_csv(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    log.info("Wrote %s", path)
    return read_csv(rows.sparkSession, path, rows.schema)
