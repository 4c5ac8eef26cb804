"""Mix sources into a single training order using weights that vary over the course of training.

Training progress runs from position 0 to 1. A source's schedule lists its weights at evenly spaced
positions, with linear interpolation between them. The total area under the schedule determines the
source's share of the budget, and the cumulative area determines how much of that share should be
consumed by a given position. Each source's documents are put in a seeded random order, and each is
assigned the position at which cumulative consumption reaches its midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.columns import named
from ledgersift.llm.columns import bind_once, unique_column_name, with_lookup_columns
from ledgersift.operators.skew import join_null_safe
from ledgersift.session import get_shuffle_partitions
from ledgersift.sources.folders import stage, stage_with_count

# Split each source into this many buckets per shuffle partition to spread large sources over all tasks.
_BUCKETS_PER_PARTITION = 4


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: float = 2
) -> DataFrame:
    """Allocate a budget across sources in proportion to the areas under their schedules.

    ``sizes`` has ``source`` and ``source_size``. ``schedules`` has ``source`` and ``schedule``, an
    array of weights; a single weight means a constant schedule. Both have one row per source, and
    null is a valid source. The result has their columns plus ``target``.

    Each target is capped at ``max_epochs`` times the source's size. The excess is redistributed
    proportionally among the other sources, up to their own caps. A source without a schedule gets
    a target of 0, and null or negative weights are treated as 0.
    """
    raw_weights = F.when(F.size("schedule") > 0, F.col("schedule")).otherwise(
        F.array(F.lit(0))
    )
    weights = F.transform(
        raw_weights, lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    schedule = F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(
        weights
    )
    joined = join_null_safe(
        sizes.select("source", "source_size"),
        schedules.select("source", "schedule"),
        ["source"],
        "left",
    )
    sources = stage(joined.withColumn("schedule", schedule), "sources")
    area = F.element_at(_cumulative_areas(F.col("schedule")), -1)
    cap = F.col("source_size") * float(max_epochs)
    # Each iteration caps more sources, which raises the allocation per unit area for the rest.
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = area * rate > cap
        n_capped, capped_total, uncapped_area = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, area)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_area:
            return sources.withColumn("target", F.least(area * rate, cap))
        rate = max(rate, (budget - (capped_total or 0)) / uncapped_area)
        prev_n_capped = n_capped


def compute_source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Return the total document size of each ``source`` as ``source_size``."""
    by_source = docs.groupBy(named(source_col).alias("source"))
    return by_source.agg(F.sum(_non_negative_size(size)).alias("source_size"))


def mix(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return documents in training order, one row per use, with zero-based ``epoch`` and ``position``.

    ``targets`` comes from ``compute_source_targets``, and ``size`` must use the same unit.
    Documents are never split, so a source misses its target by at most half a document. A document
    is repeated only after all others from its source have been used equally often.

    Documents with a null or non-positive size are dropped. Duplicate rows are treated as separate
    documents. The order depends only on ``seed``, ids and sizes, not on the physical data layout;
    it is nondeterministic only among rows with the same source, id (including null) and size.
    """
    source = named(source_col)
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    size_col = unique_column_name(docs, "size")
    bucket_col = unique_column_name(docs, "lot")
    sized_docs = docs.withColumn(size_col, _non_negative_size(size))
    size = F.col(size_col)
    bucket = F.col(bucket_col)
    sort_hash = F.xxhash64(F.lit(seed), named(id_col), size)
    bucket_number = F.shiftright(sort_hash, 64 - n_buckets.bit_length())
    bucket_key = F.struct(
        F.xxhash64(source).alias("source"), bucket_number.alias("number")
    )
    bucket_plan, n_plan_rows = _plan_buckets(
        sized_docs.select(bucket_key.alias("key"), size.alias("size")), targets
    )

    bucketed = with_lookup_columns(
        sized_docs, bucket_key, bucket_plan, lambda row: {bucket_col: row}, n_plan_rows
    )
    running_window = Window.partitionBy(bucket_key).orderBy(sort_hash, size)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    midpoint = bucket["start"] + F.sum(size).over(running_window) - size / 2
    bucketed = bucketed.withColumn(bucket_col, bucket.withField("middle", midpoint))

    n_epochs = F.ceil(
        F.try_divide(bucket["target"] - bucket["middle"], bucket["source_size"])
    ).cast("int")
    epochs = F.when((size > 0) & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1))
    target_fraction = (
        F.col("epoch") * bucket["source_size"] + bucket["middle"]
    ) / bucket["target"]
    samples = bucketed.withColumn("epoch", F.explode(epochs))
    samples = samples.withColumn(
        "position", _position(bucket["schedule"], bucket["areas"], target_fraction)
    )
    sort_keys = (F.col("position"), source)
    return (
        samples.drop(bucket_col, size_col)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _non_negative_size(size: Column) -> Column:
    return F.greatest(size.cast("bigint"), F.lit(0))


def _plan_buckets(sizes: DataFrame, targets: DataFrame) -> tuple[DataFrame, int]:
    """Compute each bucket's start offset within its source and join the source's target and schedule."""
    running_window = Window.partitionBy("key.source").orderBy("key.number")
    totals = sizes.groupBy("key").agg(F.sum("size").alias("size"))
    offsets = totals.select(
        "key", (F.sum("size").over(running_window) - F.col("size")).alias("start")
    )
    joined = offsets.join(targets, F.col("key.source") == F.xxhash64("source"))
    areas = _cumulative_areas(F.col("schedule")).alias("areas")
    bucket_plan = joined.select(
        "key", "start", "source_size", "target", "schedule", areas
    )
    return stage_with_count(bucket_plan, "lots")


def _cumulative_areas(schedule: Column) -> Column:
    """Compute the cumulative area under a schedule at each point, using the trapezoidal rule."""
    n_steps = F.size(schedule) - 1

    def append_area(acc: Column, step: Column) -> Column:
        step_area = (schedule[step] + schedule[step + 1]) / 2 / n_steps
        return F.array_append(acc, acc[step] + step_area)

    initial = F.array(F.lit(0)).cast("array<double>")
    return F.aggregate(F.sequence(F.lit(0), n_steps - 1), initial, append_area)


def _position(schedule: Column, areas: Column, fraction: Column) -> Column:
    """Return the position where a schedule's cumulative area reaches ``fraction`` (> 0) of its total."""
    n_steps = F.size(schedule) - 1
    target_area = F.least(fraction, F.lit(1.0)) * F.element_at(areas, -1)

    def solve_in_step(step: Column) -> Column:
        weight = schedule[step]
        slope = schedule[step + 1] - schedule[step]
        remainder = (target_area - areas[step]) * n_steps
        # Solve weight * x + slope * x^2 / 2 = remainder, in a form that is also valid for slope 0.
        sqrt_discriminant = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0))
        )
        return (
            step + F.least(2 * remainder / (weight + sqrt_discriminant), F.lit(1.0))
        ) / n_steps

    return bind_once(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_step
    )
