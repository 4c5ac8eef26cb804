"""Crash-safe overwrite of a table with data derived from that same table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources import folders


class StagedRewrite:
    """Stages new rows in ``<path>.rewrite`` until ``publish`` has written them to ``path``.

    ``publish`` must be idempotent. After an interruption, call ``resume`` before any other write
    to ``path``.
    """

    def __init__(
        self, spark: SparkSession, path: str, publish: Callable[[DataFrame], object]
    ):
        self._spark = spark
        self._work = f"{path.rstrip('/')}.rewrite"
        self._publish = publish

    def replace_with(self, df: DataFrame) -> None:
        """Stage and then publish a DataFrame, which may read from the target table itself."""
        df.write.mode("overwrite").parquet(f"{self._work}/rows")
        self._mark("saved")
        self.resume()

    def resume(self) -> None:
        """Publish any pending staged rows, then clear the staged data."""
        staging_path = f"{self._work}/rows"
        if self._count("saved") > self._count("published"):
            self._publish(self._spark.read.parquet(staging_path))
            self._mark("published")
        if folders.list_folder(self._spark, staging_path):
            self._spark.range(0).write.mode("overwrite").parquet(staging_path)

    def _count(self, step: str) -> int:
        return len(folders.list_folder(self._spark, f"{self._work}/{step}"))

    def _mark(self, step: str) -> None:
        folders.touch(self._spark, f"{self._work}/{step}/{self._count(step)}")
