"""Ordered window functions that tolerate heavily skewed keys.

A standard window sorts all rows of a key in one task, which adaptive query execution cannot split.
A ``Timeline`` range-partitions each hot key into slices of similar size and runs the window per
slice. The table is still shuffled only once, and without hot keys the plan is a standard window.

Slice boundaries are sampled rows that act as inclusive upper bounds, so the row preceding a slice
is known without reading other slices. Running aggregates start from per-slice partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.functions.columns import with_optimizer_barrier, all_not_null
from ledgersift.operators import skew

# The row's slice ID, which is 0 for all keys that are not hot.
_SLICE = "_slice"
# Flags rows in a tie group too large for one task, such as a record replayed many times.
_TIE_GROUP = "_crowd"

# Keep slices much smaller than a shuffle partition, since several may hash to the same one.
_SAMPLES_PER_SLICE = skew.SAMPLES_PER_HOT_KEY // 4
_SAMPLES_PER_TIE_GROUP = skew.SAMPLES_PER_HOT_KEY // 2


class RunningAggregate(NamedTuple):
    """A running aggregate and the function that merges two of its partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least)


class _SliceBoundaries(NamedTuple):
    """Slice boundaries for all hot keys.

    ``per_key`` holds each key's sorted boundaries (``_cuts``), the boundaries that fall in
    oversized tie groups (``_crowds``) and its first slice ID (``_first_slice``).
    """

    per_key: DataFrame
    most_per_key: int
    has_crowds: bool


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``, ascending with nulls first.

    Transformations can be chained, and ``rows`` returns the result::

        Timeline.of(payments, ["payer"], ["paid_at", "amount"]).previous(last="amount").rows
    """

    frame: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    cuts: _SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        unit: str | None = None,
        n_rows: int | None = None,
    ) -> Timeline:
        """Build a timeline with sliced hot keys, running two small jobs to count and sample ``df``.

        The timeline wraps ``prepare(df)``. To keep sampling cheap, the sample is drawn before
        ``prepare`` runs, so ``prepare`` must process each row independently, or else each group
        of rows sharing a value in the ``unit`` column. ``df`` must be deterministic.
        Pass ``n_rows`` to skip the count.
        """
        sample_df = skew.sample_keys(df, unit, n_rows)
        boundaries = (
            None
            if sample_df is None
            else _find_slice_boundaries(prepare(sample_df), key, order)
        )
        prepared_df = (
            prepare(df)
            if boundaries is None
            else _assign_slices(prepare(df), key, order, boundaries)
        )
        return cls(prepared_df, key, order, boundaries)

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, with the added columns and without the internal ones."""
        return self.frame.drop(_SLICE, _TIE_GROUP)

    def previous(self, **source_columns: str) -> Timeline:
        """Add each source column's value from the preceding row, or null for a key's first row.

        The source columns must be part of ``order``, even if only as its final tie-breakers.
        This also makes the result deterministic.
        """
        if missing_columns := set(source_columns.values()) - set(self.order):
            raise ValueError(
                f"These columns are not part of the order: {sorted(missing_columns)}"
            )
        if not self._has_crowds:
            return replace(self, frame=self._lag(self.frame, source_columns))
        # Deduplicate oversized tie groups before sorting. Each extra duplicate follows an
        # identical row, so its lagged values equal its own.
        tie_counts_df = (
            self.frame.filter(_TIE_GROUP)
            .select(F.struct("*").alias("row"))
            .groupBy("row")
            .count()
        )
        deduplicated_df = self.frame.filter(~F.col(_TIE_GROUP)).unionByName(
            tie_counts_df.select("row.*")
        )
        duplicates_df = tie_counts_df.select(
            "row.*", (F.col("count") - 1).alias("_times")
        )
        duplicates_df = duplicates_df.withColumns(
            {name: F.col(source) for name, source in source_columns.items()}
        )
        result_df = self._lag(deduplicated_df, source_columns).unionByName(
            skew.repeat_rows(duplicates_df, "_times")
        )
        return replace(self, frame=result_df)

    def so_far(self, **measures: RunningAggregate) -> Timeline:
        """Add running aggregates from the key's first row through the current row and its ties."""
        return replace(self, frame=self._accumulate(measures, F.asc))

    def from_here(self, **measures: RunningAggregate) -> Timeline:
        """Add running aggregates from the current row and its ties through the key's last row."""
        return replace(self, frame=self._accumulate(measures, F.desc))

    @property
    def _has_crowds(self) -> bool:
        return self.cuts is not None and self.cuts.has_crowds

    def _per_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, *([] if self.cuts is None else [_SLICE]))

    def _lag(self, df: DataFrame, source_columns: dict[str, str]) -> DataFrame:
        window = self._per_slice().orderBy(*self.order)
        lag_columns = {
            name: F.lag(source).over(window) for name, source in source_columns.items()
        }
        if self.cuts is None:
            return df.withColumns(lag_columns)
        # Copy each boundary row into the next slice, where it sorts first and seeds the lag.
        boundaries_df = self.cuts.per_key.select(
            "*", F.posexplode("_cuts").alias("_place", "_cut")
        )
        next_slice = (F.col("_first_slice") + F.col("_place") + 1).alias(_SLICE)
        overlap_df = boundaries_df.select(
            *self.key, "_cut.*", next_slice, F.lit(True).alias("_is_lent")
        )
        padded_df = df.unionByName(overlap_df, allowMissingColumns=True)
        return (
            padded_df.withColumns(lag_columns)
            .filter(F.isnull("_is_lent"))
            .drop("_is_lent")
        )

    def _accumulate(
        self, measures: dict[str, RunningAggregate], direction: Callable[[str], Column]
    ) -> DataFrame:
        window = self._per_slice().orderBy(*map(direction, self.order))
        slice_aggregates = {
            name: m.aggregate(m.value).over(window) for name, m in measures.items()
        }
        if self.cuts is None:
            return self.frame.withColumns(slice_aggregates)

        # An oversized tie group lies on its slice's upper bound and gets its own partial aggregate.
        hot_rows_df = self.frame.filter(F.col(_SLICE) > 0)
        partials_df = hot_rows_df.groupBy(*self.key, _SLICE, _TIE_GROUP).agg(
            *(m.aggregate(m.value).alias(name) for name, m in measures.items())
        )
        partials_window = Window.partitionBy(*self.key).orderBy(
            direction(_SLICE), direction(_TIE_GROUP)
        )

        def with_prefix_aggregates(df: DataFrame, frame_end: int) -> DataFrame:
            prefix_window = partials_window.rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            totals = (
                m.aggregate(name).over(prefix_window).alias(name)
                for name, m in measures.items()
            )
            prefix_df = partials_df.select(
                _SLICE, _TIE_GROUP, F.struct(*totals).alias("_carry")
            )
            # Small enough to broadcast: there are at most two partial aggregates per slice.
            return df.join(F.broadcast(prefix_df), [_SLICE, _TIE_GROUP], "left")

        prefix_aggregates = {name: F.col("_carry")[name] for name in measures}
        regular_df = (
            self.frame.filter(~F.col(_TIE_GROUP)) if self._has_crowds else self.frame
        )
        result_df = with_prefix_aggregates(
            regular_df.withColumns(slice_aggregates), -1
        ).withColumns(
            {
                name: m.combine(prefix_aggregates[name], F.col(name))
                for name, m in measures.items()
            }
        )
        if self._has_crowds:
            # All rows in a tie group take the prefix aggregate as their result, avoiding a shuffle.
            tie_groups_df = with_prefix_aggregates(
                self.frame.filter(_TIE_GROUP), Window.currentRow
            )
            result_df = result_df.unionByName(
                tie_groups_df.withColumns(prefix_aggregates)
            )
        return result_df.drop("_carry")


def _find_slice_boundaries(
    sample_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Find each hot key's slice boundaries, collected once so every use sees the same values."""
    boundary = F.col("_cut")
    window = Window.partitionBy(*key).orderBy("_cut")
    in_tie_group = (
        F.lag(boundary, _SAMPLES_PER_TIE_GROUP).over(window).eqNullSafe(boundary)
    )
    boundaries_df = (
        sample_df.select(*key, F.struct(*order).alias("_cut"))
        .withColumns({_TIE_GROUP: in_tie_group, "_rank": F.row_number().over(window)})
        .filter(F.col("_rank") % _SAMPLES_PER_SLICE == 0)
        .groupBy(*key)
        .agg(
            F.max("_rank").alias("_n_samples"),
            F.sort_array(F.collect_set(boundary)).alias("_cuts"),
            F.collect_set(F.when(F.col(_TIE_GROUP), boundary)).alias("_crowds"),
        )
        .filter(F.col("_n_samples") >= skew.SAMPLES_PER_HOT_KEY)
        .drop("_n_samples")
    )
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    boundary_counts, tie_group_counts = (
        pc.list_value_length(arrow_table[c]).to_pylist() for c in ("_cuts", "_crowds")
    )
    first_slice_ids = accumulate((n + 1 for n in boundary_counts[:-1]), initial=1)
    indexed_df = sample_df.sparkSession.createDataFrame(
        arrow_table.append_column(
            "_first_slice", pa.array(first_slice_ids, pa.int32())
        ),
        StructType(list(boundaries_df.schema)).add("_first_slice", "integer"),
    )
    return _SliceBoundaries(indexed_df, max(boundary_counts), any(tie_group_counts))


def _assign_slices(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    boundaries: _SliceBoundaries,
) -> DataFrame:
    """Assign each row a slice ID by binary search over its key's boundaries."""
    sort_key = F.col("_position")
    offset = F.col("_passed")
    joined_df = skew.join_null_safe(
        df, F.broadcast(boundaries.per_key), key, "left"
    ).withColumns(
        {
            "_position": F.when(all_not_null("_first_slice"), F.struct(*order)),
            "_passed": F.lit(0),
        }
    )
    for power in reversed(range(boundaries.most_per_key.bit_length())):
        next_offset = offset + 2**power
        is_past_boundary = F.get("_cuts", next_offset - 1) < sort_key
        joined_df = joined_df.withColumn(
            "_passed", F.when(is_past_boundary, next_offset).otherwise(offset)
        )
    slice_id = F.coalesce(F.col("_first_slice") + offset, F.lit(0))
    in_tie_group = F.coalesce(F.array_contains("_crowds", sort_key), F.lit(False))
    sliced_df = joined_df.withColumn(_TIE_GROUP, in_tie_group).withColumn(
        _SLICE, with_optimizer_barrier(slice_id)
    )
    return sliced_df.drop("_cuts", "_crowds", "_first_slice", "_position", "_passed")
