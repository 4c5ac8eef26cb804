"""Partition documents into size-limited shards using extendible hashing.

A shard holds the documents that share a hash prefix. An oversized shard is split on its next bit
without affecting any other shard (Fagin, Nievergelt, Pippenger and Strong, 1979). A document's
shard can therefore be looked up from its hash alone, and as a corpus grows, documents only ever
move from a shard to one of its children.

A shard's id is its hash prefix with a leading 1 bit: shard 1 is the whole corpus, and the children
of shard ``n`` are ``2n`` and ``2n + 1``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import named
from ledgersift.llm.columns import text_or_empty, unique_column_name
from ledgersift.operators.skew import LookupJoin, can_broadcast
from ledgersift.sources.folders import stage, stage_with_count, stage_with_metrics

SHARD_BYTES = 32 * 2**20

# Subdirectory for the shard manifest. Spark readers skip names that start with an underscore.
MANIFEST = "_manifest"

_HASH_BITS = 62

# The number of extra hash bits resolved by each pass over the documents in oversized buckets.
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class ShardDirectory:
    """An extendible hashing directory that maps hashes to shards."""

    # One row per shard: ``shard``, ``depth`` (local depth), ``n_docs``, ``n_bytes``, ``oversized``.
    shards: DataFrame
    n_shards: int
    # Global depth: the number of leading hash bits that index the directory.
    depth: int
    # The columns that are hashed.
    key: Sequence[str]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column to the documents that the directory was built from.

        A shard shallower than the directory spans several slots. The rare deeper shards share a
        slot, so two huge documents with similar hashes cannot repeatedly double the directory.
        """
        shard, depth = F.col("shard"), F.col("depth")
        range_start, range_size = (
            _shift_bits("left", n, _HASH_BITS - depth) for n in (shard, F.lit(1))
        )
        slots = F.sequence(
            _hash_prefix(range_start, self.depth),
            _hash_prefix(range_start + (range_size - 1), self.depth),
        )
        entry_col = unique_column_name(docs, "slot")
        entries_df = self.shards.select(F.explode(slots).alias("slot"), shard, depth)
        entries_df = entries_df.select(F.struct("*").alias(entry_col))
        if can_broadcast(entries_df, 2**self.depth + self.n_shards):
            entries_df = F.broadcast(entries_df)
        hash_col = unique_column_name(docs, "code")
        hash_code = F.col(hash_col)
        entry = F.col(entry_col)
        in_slot = _hash_prefix(hash_code, self.depth) == entry["slot"]
        in_shard = _hash_prefix(hash_code, entry["depth"]) == entry["shard"]
        hashed_df = docs.withColumn(hash_col, _code(self.key))
        joined_df = hashed_df.join(entries_df, in_slot & in_shard, "left")
        return joined_df.withColumn("shard", entry["shard"]).drop(entry_col, hash_col)


def build_directory(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id", "text"),
    text_col: str = "text",
) -> ShardDirectory:
    """Split buckets until none holds more than ``max_bytes`` of UTF-8 text.

    Rows with the same ``key`` cannot be split. If they exceed the limit, as a single very long text
    can, they get their own shard, marked ``oversized``. A null text counts as zero bytes, a null
    key is hashed like any other, and empty buckets do not become shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    sizes_df = docs.select(
        _code(key).alias("code"), F.octet_length(text_or_empty(text_col)).alias("size")
    )
    sizes_df, corpus_metrics = stage_with_metrics(
        sizes_df, "sizes", n_bytes=F.zeroifnull(F.sum("size"))
    )
    # Hashes are uniform, so nearly all splitting ends within two bits of the average depth.
    directory_depth = (corpus_metrics["n_bytes"] // max_bytes).bit_length() + 2
    min_depth = 0
    max_depth = directory_depth
    leaf_dfs = []
    while True:
        needs_next_pass = F.col("splits") & (F.col("depth") == max_depth)
        buckets_df, bucket_metrics = stage_with_metrics(
            _roll_up_buckets(sizes_df, min_depth, max_depth, max_bytes),
            "buckets",
            unsettled=F.count_if(needs_next_pass),
        )
        leaf_dfs.append(_select_leaf_buckets(buckets_df, min_depth))
        if not bucket_metrics["unsettled"]:
            break
        lookup_join = LookupJoin(
            sizes_df.withColumn("shard", _hash_prefix(F.col("code"), max_depth)),
            ["shard"],
        )
        pending_df = buckets_df.filter(needs_next_pass).select("shard")
        sizes_df = stage(
            lookup_join.join(pending_df, "semi", bucket_metrics["unsettled"]), "sizes"
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)
    shards_df = reduce(DataFrame.unionByName, leaf_dfs).select(
        "shard",
        "depth",
        "n_docs",
        "n_bytes",
        (F.col("n_bytes") > max_bytes).alias("oversized"),
    )
    return ShardDirectory(*stage_with_count(shards_df, "shards"), directory_depth, key)


def write_shards(docs: DataFrame, directory: ShardDirectory, path: str) -> DataFrame:
    """Write each shard as one Parquet file in the new folder ``path``, and read them back.

    Files are partitioned as ``shard=<number>/``. Rows are sorted by hash, which gives a
    deterministic pseudo-random order. The shard manifest is written last, to ``MANIFEST``.
    """
    sharded_df = directory.assign(docs)
    # Shards split the hash space evenly, so partitioning by position gives about one per task.
    depth = F.length(F.bin("shard")) - 1
    n_partitions = max(directory.n_shards, 1)
    partition_id = (F.col("shard") / F.pow(F.lit(2), depth) - 1) * n_partitions
    partitioned_df = sharded_df.repartitionById(n_partitions, partition_id.cast("int"))
    partitioned_df.sortWithinPartitions("shard", _code(directory.key)).write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    directory.shards.write.parquet(f"{path}/{MANIFEST}/shards")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _code(key_cols: Sequence[str]) -> Column:
    """Return the hash of the key columns, prefixed with a 1 bit."""
    return (
        F.shiftrightunsigned(F.xxhash64(*map(named, key_cols)), 64 - _HASH_BITS)
        + 2**_HASH_BITS
    )


def _shift_bits(direction: str, value: Column, n_bits: Column | int) -> Column:
    return F.call_function(f"shift{direction}", value.cast("bigint"), F.lit(n_bits))


def _hash_prefix(hash_code: Column, depth: Column | int) -> Column:
    return _shift_bits("right", hash_code, _HASH_BITS - depth)


def _roll_up_buckets(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate buckets at ``max_depth`` and roll them up to each depth through ``min_depth``."""
    deepest_df = sizes_df.groupBy(_hash_prefix(F.col("code"), max_depth)).agg(
        F.min("code").alias("lowest"),
        F.max("code").alias("highest"),
        F.count("*").alias("n_docs"),
        F.sum("size").alias("n_bytes"),
    )
    should_split = (F.sum("n_bytes") > max_bytes) & (F.min("lowest") < F.max("highest"))
    return (
        deepest_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(_hash_prefix(F.col("lowest"), F.col("depth")).alias("shard"), "depth")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            should_split.alias("splits"),
        )
    )


def _select_leaf_buckets(buckets_df: DataFrame, min_depth: int) -> DataFrame:
    """Return unsplit buckets whose parent is split. At ``min_depth``, any parent is already split."""
    child_ids = F.array(F.col("shard") * 2, F.col("shard") * 2 + 1)
    children_df = buckets_df.filter("splits").select(
        F.explode(child_ids).alias("shard")
    )
    unsplit_df = buckets_df.filter(~F.col("splits"))
    return unsplit_df.filter(F.col("depth") == min_depth).unionByName(
        unsplit_df.join(children_df, "shard", "semi")
    )
