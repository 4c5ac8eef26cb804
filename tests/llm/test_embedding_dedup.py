"""Tests for near-duplicate embedding detection."""

import math

import numpy as np
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.embedding_dedup import (
    MAX_VECTORS_PER_BLOCK,
    MAX_BYTES_PER_ROUND,
    PStableLSH,
    find_near_duplicate_vectors,
)
from ledgersift.session import configured
from tests.llm.support import frame, collect_records, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, values

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows, element_type="double"):
    return frame(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors):
    is_similar = units(vectors) @ units(vectors).T >= 0.95
    component_ids = np.arange(len(vectors))
    for _ in range(50):
        component_ids = np.where(is_similar, component_ids, len(vectors)).min(axis=1)
    return [
        (n, is_similar[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize("n_vectors", [100, 10**8])
def test_lsh_meets_target_recall_at_similarity_threshold(n_vectors):
    base, orthogonal = map(units, np.random.default_rng(0).normal(size=(2, 3000, 64)))
    orthogonal = units(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    lsh = PStableLSH.sized_for(n_vectors, 0.95, recall=0.99, seed=0)
    buckets = lsh.buckets(base)
    collisions = buckets == lsh.buckets(
        0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    )
    assert (
        collisions.any(axis=1).mean() > 0.98
        and (buckets == lsh.buckets(orthogonal)).mean() < 0.003
    )


@pytest.mark.parametrize(
    "round_bytes", ["9000000", "60000"], ids=["one round", "three rounds"]
)
def test_clusters_duplicates_and_chains_match_brute_force_with_small_tiles(
    spark, round_bytes
):
    rng = np.random.default_rng(1)
    unrelated = rng.normal(size=(200, 16))
    cluster = unrelated[0] + rng.normal(size=(120, 16)) * 0.1
    chain = np.pad(
        [[math.cos(n / 4), math.sin(n / 4)] for n in range(12)], ((0, 0), (0, 14))
    )
    vectors = np.concatenate(
        [unrelated, cluster, chain, [cluster[0]] * 90, unrelated[5:9] * 3]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    with configured(
        spark,
        {
            **LARGE_DATA_CONF,
            MAX_VECTORS_PER_BLOCK.name: "16",
            MAX_BYTES_PER_ROUND.name: round_bytes,
        },
    ):
        result_df = find_near_duplicate_vectors(
            embeddings(spark, enumerate(vectors.tolist()), "float")
        )
        assert values(result_df, *RESULT_COLUMNS) == brute_force_dedup(
            vectors.astype(float)
        )


def test_counts_links_in_clique_with_a_billion_edges(spark):
    embedding_sql = "transform(sequence(1, 32), k -> 1 + xxhash64(id, k) / 1e20)"
    cluster_df = spark.range(50_000).selectExpr(
        "id AS vec_id", f"{embedding_sql} AS embedding"
    )
    counts_df = (
        find_near_duplicate_vectors(cluster_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert values(counts_df) == [(49_999, 0, 50_000)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [3.0, 0.1]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [0.9499, -math.sqrt(1 - 0.9499**2)]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid_vectors), *rows]), "kept", "vector"
    )
    result_df = find_near_duplicate_vectors(embeddings_df)
    assert len(collect_records(result_df)) == 19
    assert values(result_df, *RESULT_COLUMNS) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(12)),
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        *((n, 0, n, True) for n in (22, 23, 24)),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    rows = values(
        jobs.read_table(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_dedup(np.array([vector for _, vector in rows]))
    assert values(jobs.near_duplicate_embeddings(spark, small_dir)) == expected
