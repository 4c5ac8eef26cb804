"""Near-duplicate text detection using weighted MinHash LSH over TF-IDF word shingles.

Each distinct text gets an ``icws`` signature, whose bands assign it to LSH buckets. Texts in the
same bucket get an edge if their exact weighted Jaccard similarity meets the threshold, and each
connected component is a cluster. Bucket size is unbounded, so verification runs in two passes.
The first compares every member with the bucket's hub (its most central text), which resolves large
groups of near duplicates in linear time. The second compares the texts that are not yet connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import named
from ledgersift.llm import duplicates, tiles
from ledgersift.llm.columns import (
    fingerprint,
    text_or_empty,
    uniform_hash,
    unique_column_name,
    with_lookup_columns,
    apply_preserving_columns,
)
from ledgersift.llm.icws import BandedSampler
from ledgersift.llm.shingles import compute_weighted_shingles
from ledgersift.llm.tasks import Batches, map_batches, stage_large
from ledgersift.operators.skew import join_lookup
from ledgersift.session import TuningParameter
from ledgersift.sources.folders import (
    short_lived_scratch,
    stage,
    stage_with_count,
    stage_with_metrics,
)

# Shingles per block of a bucket. A task holds two blocks at a time.
MAX_SHINGLES_PER_BLOCK = TuningParameter("spark.ledgersift.tileShingles", 50_000)

# Approximate cap on texts per block, since the cost of a tile also grows with its text count.
_TEXTS_PER_BLOCK = 64


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Texts with similarity s share no bucket with probability (1 - s ** band_size) ** n_bands,
    # giving a false negative rate of 0.00006 at s = 0.8.
    n_bands: int = 32
    band_size: int = 6
    # IDF of a shingle found in every text; a shingle unique to one text has IDF 1. With 0 (plain
    # logarithmic IDF), a text's similarity to its edited copies would fall as their number grows.
    idf_floor: float = 0.5
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the lowest id in the document's cluster), ``class_size`` and ``kept``.

    ``kept`` flags the document whose id is the ``class_id``. Differences in case and in whitespace
    between words are ignored. Exact duplicates count once in document frequencies.

    A text shorter than a shingle matches only texts with the same words, so null, empty and blank
    texts form one cluster. Null ids sort last. Rows with the same id and text get the same result.
    If different texts in a cluster share its lowest id, only one is kept.
    """
    text = text_or_empty(text_col)
    doc_id = named(id_col)
    key = fingerprint(text)
    texts = docs.select(key.alias("key"), doc_id.alias("id"), text.alias("text"))
    with short_lived_scratch(docs.sparkSession, keep_last=True):
        clusters, n_rows = stage_with_count(
            _build_duplicate_clusters(texts, settings), "classes"
        )
    return with_lookup_columns(
        docs,
        key,
        clusters,
        lambda row: duplicates.membership_columns(row, doc_id),
        n_rows,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per near-duplicate cluster, even if that row is repeated."""

    def deduplicate(df: DataFrame) -> DataFrame:
        canonical = cluster_near_duplicates(df, settings, id_col, text_col).filter(
            "kept"
        )
        key_col = unique_column_name(canonical, "key")
        return canonical.withColumn(
            key_col, fingerprint(text_or_empty(text_col))
        ).dropDuplicates([key_col])

    return apply_preserving_columns(docs, deduplicate, id_col, text_col)


def _build_duplicate_clusters(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    size = F.max(F.octet_length("text")).alias("size")
    distinct_texts, corpus_stats = stage_with_metrics(
        texts.groupBy("key").agg(
            *duplicates.exact_duplicate_aggregates(F.col("id")), size
        ),
        "contents",
        n_texts=F.count("*"),
        n_bytes=F.zeroifnull(F.sum("size")),
    )
    # A text's similarity is bounded above by the fraction of its weight shared with other texts.
    shingle_sets = compute_weighted_shingles(
        texts,
        **corpus_stats,
        width=settings.shingle_words,
        idf_floor=settings.idf_floor,
        min_shared=settings.threshold,
    )
    shingle_sets, _ = stage_large(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "shingles"
    )
    clusters = duplicates.classes(
        distinct_texts,
        shingle_sets.select("key", "node"),
        _find_similarity_edges(shingle_sets, settings),
    )
    return clusters.drop("size", "first_id", "n_copies")


def _find_similarity_edges(
    shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges ``a``-``b`` that yield the same components as all verified candidate pairs."""
    sampler = BandedSampler(settings.n_bands, settings.band_size, settings.seed)
    # An original's shingles are more frequent than its edits'. The hash is a stable tie-breaker.
    centrality = (uniform_hash("key") / 2**20 - F.col("rarity")).alias("centrality")
    signatures = map_batches(
        shingle_sets.select(
            "node", "total", "shared", centrality, "shingles", "weights"
        ),
        partial(_compute_signatures, sampler=sampler),
        "node long, total double, shared double, centrality double, size long, buckets array<long>",
    )
    candidates, n_candidates = stage_with_count(
        _find_candidates(signatures, settings), "candidates"
    )

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        tile_nodes = assignments.select("node", "group", "tile", "left", "right")
        tile_rows = tiles.join_contents(
            tile_nodes, shingle_sets.select("node", "shingles", "weights")
        )
        compare = partial(_find_spanning_edges, threshold=settings.threshold)
        return tiles.compare_in_tiles(tile_rows, compare, "a", "b")

    hub_edges, _ = stage_large(
        verify_candidates(_assign_hub_tiles(candidates)), "links"
    )
    # A text connected to several hubs is grouped with the highest-degree one.
    hubs = join_lookup(hub_edges, hub_edges.groupBy("a").count(), ["a"])
    top_hub = F.max(F.struct("count", "a"))["a"].alias("group")
    grouped = candidates.join(
        hubs.groupBy(F.col("b").alias("node")).agg(top_hub), "node", "left"
    )
    grouped = grouped.select(
        "bucket", "node", "size", F.coalesce("group", "node").alias("group")
    )
    return hub_edges.unionByName(
        verify_candidates(
            _assign_cross_group_tiles(stage(grouped, "groups"), n_candidates)
        )
    )


def _compute_signatures(batches: Batches, sampler: BandedSampler) -> Batches:
    for batch in batches:
        sizes, buckets = [], []
        for shingles, weights in zip(batch["shingles"], batch["weights"]):
            hashes = np.frombuffer(shingles.as_py(), np.uint64)
            sizes.append(len(hashes))
            buckets.append(
                sampler.buckets(hashes, np.frombuffer(weights.as_py(), np.float32))
            )
        yield (
            batch.drop_columns(["shingles", "weights"])
            .append_column("size", pa.array(sizes, pa.int64()))
            .append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))
        )


def _find_candidates(signatures: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one row per candidate text and bucket, with the bucket's ``hub`` and ``n_parts``.

    The similarity upper bound assumes that all of a text's shared weight overlaps the bucket's
    lowest-weight text. Pruning on this bound removes heavily edited copies from large buckets.
    """
    signatures, n_signatures = stage_with_count(signatures, "signatures")
    effective_size = F.greatest(
        "size",
        F.lit(MAX_SHINGLES_PER_BLOCK.of(signatures.sparkSession) // _TEXTS_PER_BLOCK),
    )
    members = signatures.withColumn("size", effective_size).withColumn(
        "bucket", F.explode("buckets")
    )
    buckets = members.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("hub"),
        F.min("total").alias("lightest"),
        _count_blocks(members, F.sum("size")).alias("n_parts"),
        F.count("*").alias("n_texts"),
    )
    buckets = buckets.filter(F.col("n_texts") > 1).drop("n_texts")
    members = join_lookup(
        members, buckets, ["bucket"], n_rows=n_signatures * settings.n_bands
    )
    min_union = F.col("total") + F.greatest(
        F.col("lightest") - F.col("shared"), F.lit(0)
    )
    candidates = members.filter(F.col("shared") / min_union >= settings.threshold)
    return candidates.select("bucket", "node", "size", "hub", "n_parts")


def _count_blocks(members: DataFrame, n_shingles: Column) -> Column:
    return F.ceil(n_shingles / MAX_SHINGLES_PER_BLOCK.of(members.sparkSession))


def _assign_hub_tiles(candidates: DataFrame) -> DataFrame:
    """Assign tiles so that each text is compared with the hubs of its buckets, once per hub."""
    tile_id = F.xxhash64("bucket", tiles.assign_block(F.col("n_parts")))
    hub_pairs = (
        candidates.filter(F.col("node") != F.col("hub"))
        .groupBy("hub", "node")
        .agg(F.max_by(tile_id, "bucket").alias("tile"))
    )
    nodes = hub_pairs.select(
        "tile", F.posexplode(F.array("hub", "node")).alias("side", "node")
    )
    is_hub = F.col("side") == 0
    return nodes.distinct().withColumns(
        {"group": F.col("node"), "left": is_hub, "right": ~is_hub}
    )


def _assign_cross_group_tiles(candidates: DataFrame, n_candidates: int) -> DataFrame:
    """Assign tiles that cover all pairs in a bucket, except those within its largest group."""
    total_size = F.sum("size")
    max_size = F.max("size")
    unresolved_buckets = (
        candidates.groupBy("bucket", "group")
        .agg(total_size.alias("size"))
        .groupBy("bucket")
        .agg(
            F.max_by("group", "size").alias("largest"),
            _count_blocks(candidates, max_size).alias("n_closed"),
            _count_blocks(candidates, total_size - max_size).alias("n_open"),
        )
        .filter(F.col("n_open") > 0)
    )
    candidates = candidates.select("bucket", "node", "group")
    candidates = join_lookup(
        candidates, unresolved_buckets, ["bucket"], n_rows=n_candidates
    )
    return tiles.assign_tiles(candidates, F.col("group") == F.col("largest"))


def _find_spanning_edges(
    tile: tiles.Tile, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a tile's verified left-to-right edges, skipping pairs that are already connected."""
    nodes, groups = tile["node"], tile["group"].copy()
    if (groups == groups[0]).all():
        return
    offsets = (
        np.cumsum([0, *map(len, tile["shingles"])]) // np.dtype(np.uint64).itemsize
    )
    shingles = np.frombuffer(b"".join(tile["shingles"]), np.uint64)
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    weights = np.frombuffer(b"".join(tile["weights"]), np.float32).astype(float)
    totals = np.add.reduceat(weights, offsets[:-1])
    for left in np.flatnonzero(tile["left"]):
        is_candidate = tile["right"] & (groups != groups[left])
        if not is_candidate.any():
            continue
        left_slice = slice(offsets[left], offsets[left + 1])
        left_weights = np.bincount(
            codes[left_slice], weights[left_slice], len(vocabulary)
        )
        intersections = np.add.reduceat(
            np.minimum(left_weights[codes], weights), offsets[:-1]
        )
        similarities = intersections / (totals + totals[left] - intersections)
        matches = np.flatnonzero(is_candidate & (similarities >= threshold))
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        yield from ((nodes[left], node) for node in nodes[matches[first_indices]])
        groups[np.isin(groups, matched_groups)] = groups[left]
