"""Helpers for running NumPy code on the Arrow batches of each Spark partition."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import ledgersift
from ledgersift.session import configured
from ledgersift.sources.folders import stage_with_count

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_LARGE_STAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare_workers(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Spark's default is 64 MB per batch, and several copies are held across the JVM and the Python
    worker. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(ledgersift.__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        for batch in func(batches):
            yield batch
            pa.default_memory_pool().release_unused()
        # Workers are reused across tasks and would otherwise retain their peak memory.
        pa.system_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def slice_text_batches(
    batches: Batches, max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that their ``text`` column holds at most ``max_bytes`` plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(find_run_boundaries(end_offsets // max_bytes)):
            yield batch.slice(start, stop - start)


def find_run_boundaries(values: np.ndarray) -> list[int]:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [0, *change_indices.tolist(), len(values)] if len(values) else []


def stage_large(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Stage and count rows with zstd compression, and clean up their shuffle files immediately."""
    with configured(df.sparkSession, _LARGE_STAGE_CONF):
        return stage_with_count(df, label)
