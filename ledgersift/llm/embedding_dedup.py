"""Detect near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table
projects the vectors onto a few Gaussian directions and quantises the projections into cells;
vectors in the same cells share a bucket. Within each bucket, exact cosine similarities are computed
as tiled matrix products.

Pairwise comparison of a dense cluster of near duplicates would take quadratic time. However, by the
triangle inequality, all vectors within half the threshold angle of a centre match one another.
Such a *core* is counted in aggregate, and its members are compared only with vectors outside it.

Each table shuffles every vector, and larger inputs need more tables. Tables are therefore processed
in rounds, each of which hashes the single staged copy of the vectors and then frees its shuffle files.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ledgersift.functions.columns import holds, named
from ledgersift.llm import duplicates, tiles
from ledgersift.llm.columns import fingerprint, uniform_hash, with_lookup_columns
from ledgersift.llm.tasks import Batches, map_batches, stage_large
from ledgersift.operators.skew import join_lookup
from ledgersift.session import TuningParameter, get_shuffle_partitions
from ledgersift.sources.folders import (
    short_lived_scratch,
    stage,
    stage_with_count,
    stage_with_metrics,
)

# Vectors per block of a bucket. A task holds the similarity matrix for two blocks at a time.
MAX_VECTORS_PER_BLOCK = TuningParameter("spark.ledgersift.tileVectors", 512)

# Byte budget per shuffle partition. Each round processes as many tables as fit, and at least one.
MAX_BYTES_PER_ROUND = TuningParameter("spark.ledgersift.hashRoundBytes", 64 * 2**20)

# Size of a shuffled row, excluding its vector.
_BYTES_PER_ROW = 80

# Cell width, as a multiple of the distance that corresponds to the similarity threshold.
_CELL_WIDTH = 4

# Projections per table scale with the input size to keep about this many unrelated vectors per bucket.
_FALSE_POSITIVES_PER_BUCKET = 128
_MIN_PROJECTIONS = 6

# Centres are estimated by sampling the largest buckets of the first few tables. They only affect
# which edges can be inferred without computing a cosine similarity.
_MAX_CENTRES = 512
_CENTRE_TABLES = 3
_CENTRE_SAMPLE = 64

# Quantising to this step makes projections exact in double precision, so cells match across machines.
_QUANTIZATION_STEP = 2.0**-20

_NO_CORE = -1
_HASHED_SCHEMA = (
    "node bigint, n_copies bigint, vector binary, core bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class PStableLSH:
    """A family of locality-sensitive hash tables for unit vectors."""

    n_tables: int
    n_projections: int
    cell_width: float
    seed: int

    @classmethod
    def sized_for(cls, n_vectors: int, threshold: float, recall: float, seed: int):
        """Size the tables so a pair at cosine similarity ``threshold`` collides with probability ``recall``."""
        threshold_distance = math.sqrt(2 - 2 * threshold)
        orthogonal_distance = math.sqrt(2)
        width = _CELL_WIDTH * threshold_distance
        false_positive_rate = _FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1)
        n_required = math.ceil(
            math.log(
                false_positive_rate, _collision_probability(orthogonal_distance, width)
            )
        )
        n_projections = max(n_required, _MIN_PROJECTIONS)
        log_miss_probability = math.log1p(
            -(_collision_probability(threshold_distance, width) ** n_projections)
        )
        return cls(
            math.ceil(math.log1p(-recall) / log_miss_probability),
            n_projections,
            width,
            seed,
        )

    def buckets(
        self, unit_vectors: np.ndarray, tables: range | None = None
    ) -> np.ndarray:
        """Return each vector's 64-bit bucket id for a contiguous range of tables (all by default)."""
        tables = range(self.n_tables) if tables is None else tables
        selection = slice(
            tables.start * self.n_projections, tables.stop * self.n_projections
        )
        directions, offsets, factors = (
            a[..., selection]
            for a in _generate_projections(self, unit_vectors.shape[1])
        )
        cells = np.floor(
            _quantise(unit_vectors) @ directions / self.cell_width + offsets
        ).astype(np.int64)
        terms = (2 * cells + 1) * factors
        return terms.reshape(len(unit_vectors), len(tables), self.n_projections).sum(
            axis=2
        )


@dataclass(frozen=True)
class _SearchConfig:
    """Settings shared by all tasks so that bucket and core assignments are consistent."""

    hashing: PStableLSH
    threshold: float
    dtype: type
    centres: Sequence[list[float]] = ()

    def cores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first centre within half the threshold angle of each vector."""
        length = unit_vectors.shape[1]
        centre_indices = np.flatnonzero(
            [len(centre) == length for centre in self.centres]
        )
        if not len(centre_indices):
            return np.full(len(unit_vectors), _NO_CORE)
        centres = np.array([self.centres[i] for i in centre_indices])
        # The margin accounts for quantisation error in both operands.
        min_similarity = (
            math.sqrt((1 + self.threshold) / 2)
            + 2 * math.sqrt(length) * _QUANTIZATION_STEP
        )
        is_near = _quantise(unit_vectors) @ _quantise(centres).T >= min_similarity
        return np.where(
            is_near.any(axis=1), centre_indices[is_near.argmax(axis=1)], _NO_CORE
        )


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the lowest id in the connected component) and ``kept``.

    Pairs with cosine similarity below ``threshold`` never match. A pair exactly at the threshold is
    found with probability ``recall``, more similar pairs with higher probability, and identical
    vectors always. ``kept`` marks the vector whose id is the component id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match each other. A duplicate row counts as an additional
    vector and gets the same result. Null ids sort last.

    Exact duplicates are compared only once. A cluster too dispersed to form a core takes quadratic
    time, but the work is spread across all tasks and pairs are never materialised as rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1.")
    vector, row_id = named(vector_col), named(id_col)
    join_key = F.when(_is_finite_nonzero(vector), fingerprint(vector))
    distinct = (
        df.filter(_is_finite_nonzero(vector))
        .groupBy(fingerprint(vector).alias("key"))
        .agg(
            *duplicates.exact_duplicate_aggregates(row_id),
            F.first(vector).alias("vector")
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    with short_lived_scratch(df.sparkSession, keep_last=True):
        distinct, metrics = stage_with_metrics(
            distinct,
            "vectors",
            n_vectors=F.count("*"),
            n_values=F.zeroifnull(F.sum(F.size("vector"))),
        )
        hashing = PStableLSH.sized_for(metrics["n_vectors"], threshold, recall, seed)
        is_float32 = distinct.schema["vector"].dataType.elementType == FloatType()
        search = _SearchConfig(
            hashing, threshold, np.float32 if is_float32 else np.float64
        )
        edges = _find_similarity_edges(
            distinct.select("node", "n_copies", "vector"), search, **metrics
        )
        clusters, n_members = stage_with_count(
            _build_duplicate_clusters(distinct.drop("vector"), edges), "classes"
        )

    def derive_columns(cluster_row: Column) -> dict[str, Column]:
        membership = duplicates.membership_columns(cluster_row, row_id)
        return {
            "n_links": F.zeroifnull(cluster_row["n_links"]),
            "component_id": membership["class_id"],
            "kept": membership["kept"],
        }

    return with_lookup_columns(df, join_key, clusters, derive_columns, n_members)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return holds(is_finite & F.exists(vector, lambda value: value != 0))


def _build_duplicate_clusters(contents: DataFrame, edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return (
        duplicates.classes(
            contents, contents.select("key", "node"), edges.select("a", "b")
        )
        .join(degrees, "node", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1)
        .drop("node", "first_id", "n_copies")
    )


def _find_similarity_edges(
    vectors: DataFrame, search: _SearchConfig, n_vectors: int, n_values: int
) -> DataFrame:
    """Return each matched vector ``a`` per tile or core, with its local ``n_links`` and a reachable node ``b``."""
    spark = vectors.sparkSession
    all_tables = range(search.hashing.n_tables)
    block_size = MAX_VECTORS_PER_BLOCK.of(spark)
    search = replace(search, centres=_find_dense_centres(vectors, search, block_size))
    table_bytes = (
        n_values * np.dtype(search.dtype).itemsize + n_vectors * _BYTES_PER_ROW
    )
    tables_per_round = max(
        MAX_BYTES_PER_ROUND.of(spark)
        * get_shuffle_partitions(spark)
        // max(table_bytes, 1),
        1,
    )
    compare = partial(_count_links, search=search)
    edge_dfs = [_find_core_edges(vectors, search)] if search.centres else []
    for start in all_tables[::tables_per_round]:
        tables = all_tables[start : start + tables_per_round]
        with short_lived_scratch(spark, keep_last=True):
            tiled = _assign_bucket_tiles(
                _assign_buckets(vectors, search, tables),
                n_vectors * len(tables),
                block_size,
            )
            edges = tiles.compare_in_tiles(tiled, compare, "a", "b", "n_links")
            edge_dfs.append(stage_large(edges, "links")[0])
    return reduce(DataFrame.unionByName, edge_dfs)


def _find_core_edges(vectors: DataFrame, search: _SearchConfig) -> DataFrame:
    members = _hash_vectors(vectors, search, range(0)).filter(F.col("core") != _NO_CORE)
    members = stage(
        members.select(F.col("node").alias("a"), "n_copies", "core"), "cores"
    )
    cores = members.groupBy("core").agg(
        F.min("a").alias("b"), F.sum("n_copies").alias("size")
    )
    n_links = F.col("size") - F.col("n_copies")
    return members.join(F.broadcast(cores), "core").select(
        "a", "b", n_links.alias("n_links")
    )


def _hash_vectors(
    vectors: DataFrame, search: _SearchConfig, tables: range
) -> DataFrame:
    return map_batches(
        vectors, partial(_hash_batches, search=search, tables=tables), _HASHED_SCHEMA
    )


def _assign_buckets(
    vectors: DataFrame, search: _SearchConfig, tables: range
) -> DataFrame:
    """Return one row per vector and ``table``, with the vector's ``bucket`` in that table."""
    exploded_buckets = F.posexplode("buckets").alias("table", "bucket")
    members = (
        _hash_vectors(vectors, search, tables)
        .select("*", exploded_buckets)
        .drop("buckets")
    )
    return members.withColumn("table", F.col("table") + tables.start)


def _find_dense_centres(
    vectors: DataFrame, search: _SearchConfig, min_size: int
) -> list[list[float]]:
    """Estimate the centre of the densest region of each oversized bucket, largest bucket first."""

    def estimate_centre(sample: pa.Table) -> pa.Table:
        unit_vectors = _decode_unit_vectors(
            sorted(sample["vector"].to_pylist()), search.dtype
        )
        adjacency = unit_vectors @ unit_vectors.T >= search.threshold
        neighbours = unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]]
        centre = _l2_normalise(neighbours.mean(axis=0, keepdims=True))
        return pa.table({"n": sample["n"][:1], "centre": centre.tolist()})

    members = _assign_buckets(
        vectors, search, range(min(_CENTRE_TABLES, search.hashing.n_tables))
    )
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > min_size)
    )
    largest_buckets = sizes.orderBy(F.desc("n"), "bucket").limit(_MAX_CENTRES)
    is_sampled = uniform_hash("node") * F.col("n") < _CENTRE_SAMPLE
    samples = (
        members.join(F.broadcast(largest_buckets), "bucket")
        .filter(is_sampled)
        .groupBy("bucket")
    )
    centre_rows = samples.applyInArrow(
        estimate_centre, "n bigint, centre array<double>"
    ).collect()
    return [row.centre for row in sorted(centre_rows, reverse=True)]


def _assign_bucket_tiles(
    members: DataFrame, n_members: int, block_size: int
) -> DataFrame:
    """Assign tiles covering all pairs in a bucket, except within an oversized bucket's largest core."""
    bucket_size = F.sum("count")
    core_size = F.when(F.col("core") != _NO_CORE, F.col("count"))
    max_core_size = F.zeroifnull(F.max(core_size))
    oversized_buckets = (
        members.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("core", core_size).alias("largest"),
            F.ceil(max_core_size / block_size).alias("n_closed"),
            F.ceil((bucket_size - max_core_size) / block_size).alias("n_open"),
        )
        .filter(F.col("n_closed") + F.col("n_open") > 1)
    )
    joined = join_lookup(members, oversized_buckets, ["bucket"], "left", n_members)
    joined = joined.fillna({"n_open": 1, "n_closed": 0})
    return tiles.assign_tiles(joined, F.col("core") == F.col("largest")).drop(
        *oversized_buckets.columns
    )


def _hash_batches(batches: Batches, search: _SearchConfig, tables: range) -> Batches:
    for batch in batches:
        for sub_batch in _split_by_length(batch, batch["vector"].value_lengths()):
            values = sub_batch["vector"].flatten().to_numpy().astype(search.dtype)
            vectors = values.reshape(len(sub_batch), -1)
            unit_vectors = _l2_normalise(vectors)
            offsets = np.arange(len(sub_batch) + 1, dtype=np.int32) * len(tables)
            buckets = search.hashing.buckets(unit_vectors, tables).ravel()
            yield (
                sub_batch.select(["node", "n_copies"])
                .append_column(
                    "vector", pa.array([vector.tobytes() for vector in vectors])
                )
                .append_column("core", pa.array(search.cores(unit_vectors)))
                .append_column("buckets", pa.ListArray.from_arrays(offsets, buckets))
            )


def _split_by_length(batch: pa.RecordBatch, lengths: pa.Array) -> Batches:
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())


def _count_links(
    tile: tiles.Tile, search: _SearchConfig
) -> Iterator[tuple[int, int, int]]:
    nodes = tile["node"]
    cores = tile["core"]
    unit_vectors = _decode_unit_vectors(tile["vector"], search.dtype)
    is_candidate = np.outer(tile["left"], tile["right"]) & (
        (cores != cores[:, None]) | (cores == _NO_CORE)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= search.threshold) & (
        is_candidate | is_candidate.T
    )
    np.fill_diagonal(adjacency, False)
    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    if not len(matched_indices):
        return
    nodes = nodes[matched_indices]
    adjacency = adjacency[np.ix_(matched_indices, matched_indices)]
    # Count each pair only in the first table where it collides.
    for prior_buckets in search.hashing.buckets(
        unit_vectors[matched_indices], range(tile["table"][0])
    ).T:
        adjacency &= prior_buckets != prior_buckets[:, None]
    n_links = adjacency @ tile["n_copies"][matched_indices]
    has_edge = n_links > 0
    yield from zip(
        nodes[has_edge],
        _label_components(nodes, adjacency)[has_edge],
        n_links[has_edge],
    )


def _label_components(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return min_labels
        labels = min_labels


def _decode_unit_vectors(packed: Sequence[bytes], dtype: type) -> np.ndarray:
    return _l2_normalise(
        np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


@cache
def _generate_projections(hashing: PStableLSH, length: int) -> tuple[np.ndarray, ...]:
    """Generate each projection's direction, cell offset and hash factor for dimension ``length``."""
    rng = np.random.default_rng([hashing.seed, length])
    n = hashing.n_tables * hashing.n_projections
    directions = _quantise(rng.standard_normal((length, n)))
    return directions, rng.random(n), rng.integers(2**63, size=n)


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points ``distance`` apart to the same cell."""
    ratio = width / distance
    boundary_correction = (
        math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))
    )
    return math.erf(ratio / math.sqrt(2)) - boundary_correction
