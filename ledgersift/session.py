"""SparkSession creation and the session settings that the library reads or overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For steps that convert many columns. The JVM does not JIT-compile methods over 8000 bytes,
# so stages that exceed this limit run faster without whole-stage codegen.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class TuningParameter(NamedTuple):
    """A session setting that affects how work is distributed but never changes results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Keys with fewer rows are never split across tasks, as the overhead would outweigh the benefit.
MIN_HOT_KEY_ROWS = TuningParameter("spark.ledgersift.minHotKeyRows", 40_000)

# Maximum in-memory size for broadcasting a table with a known row count.
MAX_BROADCAST_BYTES = TuningParameter("spark.ledgersift.maxBroadcastBytes", 32 * 2**20)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    settings = {**_RECOMMENDED_CONF, **(overrides or {})}
    return SparkSession.builder.appName("ledgersift").config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings in a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
