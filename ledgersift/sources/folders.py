"""Utilities for folders and scratch space on the cluster's shared file system.

Scratch space is located under ``spark.checkpoint.dir``, so it is accessible to all executors and
survives executor loss.
"""

import json
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Scratch folders created by this thread in its innermost ``short_lived_scratch`` block.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("short_lived")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    file_system, path = _get_fs_and_path(spark, tempfile.mkdtemp(prefix="ledgersift-"))
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(path.toString())
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted no later than application exit."""
    folder = f"{get_checkpoint_root(spark)}/{label}-{uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Delete scratch folders created in a ``with`` block on exit, optionally keeping the last.

    This prevents staged tables from accumulating in a long-running application.
    """
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        if keep_last and created_folders:
            _scoped_scratch_folders.get([]).append(created_folders.pop())
        for folder in created_folders:
            file_system, path = _get_fs_and_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path for output ``name`` under ``output_dir``, or a new scratch folder if unset."""
    return f"{output_dir or create_scratch_folder(spark, 'output')}/{name}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning
    downstream and gives the optimizer accurate size statistics.
    """
    path = resolve_output_folder(df.sparkSession, None, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return stage(df.observe(observation, *metric_exprs), label), observation.get


def stage_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows in the same pass."""
    staged_df, metrics = stage_with_metrics(df, label, n_rows=F.count("*"))
    return staged_df, metrics["n_rows"]


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage. Unlike ``stage``, this preserves row order."""
    spark = df.sparkSession
    root = get_checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    checkpoint_df = df.checkpoint()
    file_system, path = _get_fs_and_path(
        spark, checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    file_system.deleteOnExit(path)
    return checkpoint_df


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob pattern."""
    file_system, pattern = _get_fs_and_path(spark, location)
    matches = file_system.globStatus(pattern) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. Fails if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path, False).close()


def write_metadata(spark: SparkSession, location: str, metadata: dict) -> None:
    """Write a small metadata dict to a JSON file."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, location: str) -> dict:
    """Read a file written by ``write_metadata``, or return an empty dict if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return {}
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
