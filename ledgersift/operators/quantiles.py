"""Approximate and exact quantiles of amounts, computed without a global sort."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions import money
from ledgersift.functions.columns import all_not_null
from ledgersift.schema import AMOUNT

# A sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 400

# A large table has too many input partitions for one task to merge their sketches, so the merge is
# distributed across this many salt buckets.
N_SALT_BUCKETS = 256

# The first histogram of the exact search has this many bins per doubling of the amount, so under
# 62,000 for all 18-digit amounts. Each later pass splits a bin into ``_BINS_PER_PASS`` sub-bins.
_BINS_PER_DOUBLING = 512
_BINS_PER_PASS = 16_384


class _SearchRange(NamedTuple):
    """A range from ``low`` to ``high`` cents whose ``rank``-th smallest amount is the target."""

    low: int
    high: int
    rank: int


def select_with_salt(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and add a salt column, ``lane``, derived from the input partition id."""
    return df.select(*columns, (F.spark_partition_id() % N_SALT_BUCKETS).alias("lane"))


def approx_quantile(df: DataFrame, quantile: float) -> Column:
    """Return an approximate quantile as a single-pass scalar subquery, evaluated only if used.

    Each salt bucket merges its partitions' sketches into ``SKETCH_ACCURACY`` evenly spaced
    quantiles, each representing the same number of rows. This bounds the input to the final task
    and keeps the rank error under twice that of one sketch. The result is a double because the
    sketch uses doubles, and casting the largest amounts back to decimal would overflow.
    """
    midpoints = (
        f"{(step + 0.5) / SKETCH_ACCURACY}D" for step in range(SKETCH_ACCURACY)
    )
    probabilities = F.expr(f"array({', '.join(midpoints)})")
    salted_df = select_with_salt(
        df.where(all_not_null(AMOUNT)), F.col(AMOUNT).cast("double")
    )
    sketch = F.percentile_approx(AMOUNT, probabilities, SKETCH_ACCURACY)
    partial_df = salted_df.groupBy("lane").agg(
        F.count("*").alias("n"), sketch.alias("marks")
    )
    points_df = partial_df.select("n", F.explode("marks").alias("mark"))
    cumulative, total = (
        F.sum("n").over(w) for w in (Window.orderBy("mark"), Window.partitionBy())
    )
    flagged_df = points_df.withColumn(
        "is_reached", cumulative >= total * F.lit(Decimal(str(quantile)))
    )
    return flagged_df.where("is_reached").agg(F.min("mark")).scalar()


def exact_quantiles(df: DataFrame, quantiles: Sequence[float]) -> list[Decimal | None]:
    """For each quantile q, return the smallest amount whose cumulative fraction is at least q.

    Spark's built-in exact percentile collects all distinct values in one task. This uses iterative
    histogram refinement instead: each pass reads one column and returns a bounded number of bins.
    Typical amounts need two passes, and the worst case is five.
    """
    cents = F.col("cents")
    cents_df = df.select(money.amount_in_cents().alias("cents"))
    cents_df = cents_df.where(cents.isNotNull())
    log_bin = F.floor(F.signum(cents) * F.log2(F.abs(cents) + 1) * _BINS_PER_DOUBLING)
    bins = _compute_histogram(cents_df, log_bin)
    if bins.empty:
        return [None] * len(quantiles)
    n_values = int(bins["n"].sum())
    ranks = [
        max(1, math.ceil(Fraction(str(quantile)) * n_values)) for quantile in quantiles
    ]
    brackets = [_find_bracket_for_rank(bins, rank) for rank in ranks]
    while ranges := {(low, high) for low, high, _ in brackets if low < high}:
        bins = _compute_histogram(
            cents_df, F.coalesce(*(_bin_start(cents, *bounds) for bounds in ranges))
        )
        brackets = [_narrow_bracket(bracket, bins) for bracket in brackets]
    return [Decimal(bracket.low).scaleb(-2) for bracket in brackets]


def _bin_start(cents: Column, low: int, high: int) -> Column:
    """Return the lower bound of a value's bin, or null if the value is outside the range."""
    width = (high - low) // _BINS_PER_PASS + 1
    return F.when(cents.between(low, high), cents - (cents - low) % width)


def _compute_histogram(cents_df: DataFrame, bin_expr: Column) -> pd.DataFrame:
    binned_df = cents_df.withColumn("bin", bin_expr).where(F.col("bin").isNotNull())
    histogram_df = binned_df.groupBy("bin").agg(
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
        F.count("*").alias("n"),
    )
    return histogram_df.drop("bin").toArrow().to_pandas().sort_values("low")


def _narrow_bracket(bracket: _SearchRange, bins: pd.DataFrame) -> _SearchRange:
    if bracket.low == bracket.high:
        return bracket
    return _find_bracket_for_rank(
        bins[bins["low"].between(bracket.low, bracket.high)], bracket.rank
    )


def _find_bracket_for_rank(bins: pd.DataFrame, rank: int) -> _SearchRange:
    cumulative_counts = bins["n"].cumsum().to_numpy()
    bin_index = cumulative_counts.searchsorted(rank)
    low, high, n = map(int, bins.iloc[bin_index])
    return _SearchRange(low, high, rank - int(cumulative_counts[bin_index]) + n)
