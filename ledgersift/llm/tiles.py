"""Pairwise comparison within buckets of any size, split into tiles that each fit in one task.

A bucket's members are hash-partitioned into numbered blocks, and a tile pairs two blocks, or one
block with itself. Rows are shuffled once per tile rather than once per pair, and each tile emits
only the rows needed to determine which members are connected.
"""

from collections.abc import Callable, Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.tasks import Batches, map_batches, find_run_boundaries
from ledgersift.operators.skew import LookupJoin
from ledgersift.session import TuningParameter, get_shuffle_partitions
from ledgersift.sources.folders import stage_with_count

# A tile's rows as arrays keyed by column name.
Tile = dict[str, np.ndarray]

# A node assigned to more tiles than this is salted, so that several tasks join its contents.
MAX_TILES_PER_SALT = TuningParameter("spark.ledgersift.laneSeats", 256)

_ROWS_PER_BATCH = 10_000


def assign_block(n_blocks: Column) -> Column:
    """Return the zero-based index of the block that a ``node`` hashes to."""
    return F.pmod(F.xxhash64("node"), n_blocks)


def assign_tiles(members_df: DataFrame, is_closed: Column) -> DataFrame:
    """Emit each ``node`` of a ``bucket`` once per ``tile``, with ``left`` and ``right`` side flags.

    Closed members need no comparison with each other and are hashed into ``n_closed`` blocks. The
    rest form ``n_open`` blocks, which are paired with every block. When a block is paired with
    itself, its members are on both sides.
    """
    block, other_block, n_open, n_closed = map(
        F.col, ["part", "partner", "n_open", "n_closed"]
    )
    assigned_block = F.when(is_closed, n_open + assign_block(n_closed)).otherwise(
        assign_block(n_open)
    )
    n_paired_blocks = F.when(is_closed, n_open).otherwise(n_open + n_closed)
    return (
        members_df.filter(n_open > 0)
        .withColumn("part", assigned_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .withColumns({"left": block <= other_block, "right": block >= other_block})
        .drop("part", "partner")
    )


def join_contents(assignments_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    """Join tile assignments to ``contents_df``, which has one wide row per ``node``.

    A node compared against a large bucket appears in many tiles, which skews the join. Its
    assignments are salted and its content row is replicated once per salt, so that no single task
    has to process them all.
    """
    spark = assignments_df.sparkSession
    assignments_df, n_assignments = stage_with_count(assignments_df, "seats")
    required_salts = F.least(
        F.ceil(F.count("*") / MAX_TILES_PER_SALT.of(spark)),
        F.lit(get_shuffle_partitions(spark)),
    )
    hot_keys_df = (
        assignments_df.groupBy("node")
        .agg(required_salts.alias("n_lanes"))
        .filter(F.col("n_lanes") > 1)
    )
    hot_keys_df, n_hot_keys = stage_with_count(hot_keys_df, "lanes")
    n_salts = F.coalesce("n_lanes", F.lit(1))

    def add_salt(lookup_join: LookupJoin, salt: Column) -> DataFrame:
        return (
            lookup_join.join(hot_keys_df, "left", n_hot_keys)
            .withColumn("lane", salt)
            .drop("n_lanes")
        )

    salted_df = add_salt(
        LookupJoin(assignments_df, ["node"], n_assignments), F.pmod("tile", n_salts)
    )
    replicated_df = add_salt(
        LookupJoin(contents_df, ["node"]), F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, ["node", "lane"]).drop("lane")


def compare_in_tiles(
    assignments_df: DataFrame,
    compare: Callable[[Tile], Iterator[tuple]],
    *output_cols: str,
) -> DataFrame:
    """Apply ``compare`` to each tile and return its rows as bigint columns named ``output_cols``.

    ``assignments_df`` must have at most one row per ``tile`` and ``node``.
    """

    def compare_partition(batches: Batches) -> Batches:
        tiles = (
            tile for tile in _iter_complete_tiles(batches) if len(tile["tile"]) > 1
        )
        for rows in batched(chain.from_iterable(map(compare, tiles)), _ROWS_PER_BATCH):
            yield pa.record_batch(list(np.array(rows, np.int64).T), list(output_cols))

    # A tile's compute cost grows faster than its size, so small partitions must not be coalesced.
    partitioned_df = assignments_df.repartition(
        get_shuffle_partitions(assignments_df.sparkSession), "tile"
    )
    schema = ", ".join(f"{name} bigint" for name in output_cols)
    # Sort members deterministically so that a retried task emits identical rows.
    return map_batches(
        partitioned_df.sortWithinPartitions("tile", "node"), compare_partition, schema
    )


def _iter_complete_tiles(batches: Batches) -> Iterator[Tile]:
    tile = None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        for start, stop in pairwise(find_run_boundaries(columns["tile"])):
            rows = {name: values[start:stop] for name, values in columns.items()}
            if tile and tile["tile"][0] == rows["tile"][0]:
                rows = {name: np.concatenate([tile[name], rows[name]]) for name in rows}
            elif tile:
                yield tile
            tile = rows
    if tile:
        yield tile
