"""Hot key detection and skew-aware joins.

Hot keys are detected from a small sample. The sample affects only how work is distributed: every
row is processed, and results are the same regardless of which keys are detected.
"""

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, types
from pyspark.sql import functions as F

from ledgersift.session import (
    MAX_BROADCAST_BYTES,
    MIN_HOT_KEY_ROWS,
    get_shuffle_partitions,
)
from ledgersift.sources.folders import stage_with_count

# A key is hot if it would fill half an average shuffle partition and accounts for at least
# 1 / ``MAX_HOT_KEYS`` of the rows. This bounds the hot key data that is collected or broadcast.
MAX_HOT_KEYS = 50_000
SAMPLES_PER_HOT_KEY = 32

# Per-row overhead in a broadcast table, and the maximum size of one fixed-width value.
_ROW_BYTES, _VALUE_BYTES = 48, 24
_FIXED_WIDTH = (
    types.NumericType,
    types.BooleanType,
    types.DateType,
    types.TimestampNTZType,
)


def sample_keys(
    df: DataFrame, unit: str | None = None, n_rows: int | None = None
) -> DataFrame | None:
    """Sample so that a key at the hot key threshold yields about ``SAMPLES_PER_HOT_KEY`` rows.

    Rows with the same value in the ``unit`` column are included or excluded together. Return None
    if the table is too small to have a hot key. Pass ``n_rows`` to avoid a count.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    hot_key_limit = min(2 * get_shuffle_partitions(spark), MAX_HOT_KEYS)
    hot_key_threshold = max(n_rows / hot_key_limit, MIN_HOT_KEY_ROWS.of(spark))
    if n_rows <= hot_key_threshold:
        return None
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_key_threshold)
    if unit is None:
        return df.sample(fraction=fraction, seed=1)
    return df.filter(F.abs(F.xxhash64(unit) / 2.0**63) < fraction)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], n_rows: int | None = None
) -> DataFrame | None:
    """Return the table's hot keys, or None if there are none.

    The keys are collected to the driver once, so every use of the result sees the same set.
    """
    sample_df = sample_keys(df.select(*key), n_rows=n_rows)
    if sample_df is None:
        return None
    hot_keys_df = (
        sample_df.groupBy(*key)
        .count()
        .filter(F.col("count") >= SAMPLES_PER_HOT_KEY)
        .select(*key)
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def split(df: DataFrame, hot_keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys and all other rows, without a shuffle."""
    broadcast_keys_df = F.broadcast(hot_keys_df)
    return (
        join_null_safe(df, broadcast_keys_df, hot_keys_df.columns, "semi"),
        join_null_safe(df, broadcast_keys_df, hot_keys_df.columns, "anti"),
    )


def can_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows fit the broadcast limit; False for variable-width schemas."""
    size_bytes = n_rows * (_ROW_BYTES + _max_size_bytes(df.schema))
    return size_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def _max_size_bytes(data_type: types.DataType) -> float:
    if isinstance(data_type, types.StructType):
        return sum(_max_size_bytes(field.dataType) for field in data_type)
    return _VALUE_BYTES if isinstance(data_type, _FIXED_WIDTH) else math.inf


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class LookupJoin:
    """Skew-aware, null-safe joins to lookup tables that have at most one row per key.

    A lookup that is known to be small is broadcast. Otherwise both sides are shuffled, except for
    rows with hot keys, which are joined to a broadcast of their few matching lookup rows.
    Adaptive query execution (AQE) alone is not enough, because it does not split skewed join
    partitions when the next step groups by the same key.

    To speed up hot key detection, pass ``n_rows`` or ``same_keys``, a DataFrame that has the same
    keys as ``df`` and is cheaper to read.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        n_rows: int | None = None,
        same_keys: DataFrame | None = None,
    ):
        self._rows = df
        self._key = key
        self._n_rows = n_rows
        self._same_keys = df if same_keys is None else same_keys

    def join(
        self, lookup_df: DataFrame, how: str = "inner", size: int | None = None
    ) -> DataFrame:
        """Join to a lookup table of ``size`` rows; ``how`` is inner, left, semi or anti."""
        if size is not None and can_broadcast(lookup_df, size):
            return join_null_safe(self._rows, F.broadcast(lookup_df), self._key, how)
        if self._hot is None:
            return self._shuffle_join(self._rows, lookup_df, how)
        hot_df, non_hot_df = split(self._rows, self._hot)
        hot_lookup_df, _ = split(lookup_df, self._hot)
        hot_joined_df = join_null_safe(
            hot_df, F.broadcast(hot_lookup_df), self._key, how
        )
        return hot_joined_df.unionByName(self._shuffle_join(non_hot_df, lookup_df, how))

    def _shuffle_join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(df, lookup_df, self._key, how)

    @cached_property
    def _hot(self) -> DataFrame | None:
        return find_hot_keys(self._same_keys, self._key, self._n_rows)


class IterativeLookupJoin(LookupJoin):
    """A ``LookupJoin`` for repeated joins in iterative algorithms. Join keys must not be null.

    On the first lookup that is too large to broadcast, the input is repartitioned and sorted by
    key, then persisted until ``close``, so later joins shuffle only the lookup side. Pass a staged
    DataFrame so that cached partitions can be recomputed if an executor is lost.
    """

    _arranged: DataFrame | None = None

    def close(self) -> None:
        """Unpersist the cached input."""
        if self._arranged is not None:
            self._arranged.unpersist()

    def _shuffle_join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        if self._arranged is None:
            repartitioned_df = df.repartition(
                get_shuffle_partitions(df.sparkSession), *self._key
            )
            self._arranged = repartitioned_df.sortWithinPartitions(*self._key).persist()
        return self._arranged.join(lookup_df, list(self._key), how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Materialize and count a lookup table, then join to it with ``LookupJoin``."""
    staged_df, size = stage_with_count(lookup_df, "lookup")
    return LookupJoin(df, key, n_rows).join(staged_df, how, size)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its ``count_column`` value, distributing large counts across tasks."""
    spark = df.sparkSession
    count = F.col(count_column)
    offset = F.col("_done")
    chunk_size = F.lit(MIN_HOT_KEY_ROWS.of(spark))
    chunk_offsets = F.explode(F.sequence(F.lit(0), count - 1, chunk_size))
    chunks_df = df.filter(count > 0).withColumn("_done", chunk_offsets)
    # An explicit partition count stops AQE from coalescing the few chunk rows into one task.
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(spark), count, offset
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least(count - offset, chunk_size)))
    return repartitioned_df.withColumn("_copy", copy_index).drop(
        count_column, "_done", "_copy"
    )
