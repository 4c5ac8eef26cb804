"""Tests for near-duplicate detection with weighted MinHash."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from ledgersift.llm import jobs, minhash, shingles, tiles
from ledgersift.llm.icws import BandedSampler
from ledgersift.session import configured
from tests.llm.support import (
    documents,
    replace_words,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, values

SMALL_TASKS_CONF = {
    **LARGE_DATA_CONF,
    minhash.MAX_SHINGLES_PER_BLOCK.name: "1500",
    shingles.BLOCK_BYTES.name: "9000",
    tiles.MAX_TILES_PER_SALT.name: "3",
}


def brute_force_components(rows):
    """Pair each ID with the lowest ID in its connected component (weighted Jaccard >= 0.8)."""
    shingle_counts = {}
    for _, text in rows:
        words = text.lower().split()
        shingle_counts[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    doc_frequency = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 - math.log(n, len(shingle_counts)) / 2
        for shingle, n in doc_frequency.items()
    }
    total_weights = {
        text: sum(n * idf[shingle] for shingle, n in counts.items())
        for text, counts in shingle_counts.items()
    }
    labels = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    for a, b in combinations(shingle_counts, 2):
        overlap = sum(
            min(shingle_counts[a][s], shingle_counts[b][s]) * idf[s]
            for s in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8:
            low, high = sorted([labels[a], labels[b]])
            labels = {
                text: low if label == high else label for text, label in labels.items()
            }
    return sorted((doc_id, labels[text]) for doc_id, text in rows)


@pytest.mark.parametrize("n_members", [3, 40, 700])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(n_members):
    rng = np.random.default_rng(n_members)
    sampler = BandedSampler(1000, 4, seed=1)
    members = np.arange(n_members, dtype=np.uint64)
    weights_a, weights_b = rng.lognormal(size=(2, n_members)).astype(np.float32)
    collision_rate = np.mean(
        sampler.samples(members, weights_a)
        == sampler.samples(members[::-1], weights_b[::-1])
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(expected, abs=0.03)


def test_job_matches_brute_force(spark, small_dir):
    rows = values(jobs.read_table(spark, small_dir, "documents"), "doc_id", "text")
    actual = jobs.near_duplicate_documents(spark, small_dir).toArrow()
    expected = brute_force_components(rows)
    cluster_sizes = Counter(label for _, label in expected)
    assert values(actual) == [
        (n, label, cluster_sizes[label], n == label) for n, label in expected
    ]


def test_clusters_chains_and_near_misses_match_brute_force_with_small_tiles(spark):
    rng = Random(0)
    cluster_text = prose("crowd", 200)
    chain_text = prose("chain", 200)
    texts = [cluster_text] * 80 + [prose(n) for n in range(20)]
    texts += [
        replace_words(cluster_text, rng.sample(range(200), 1 + n % 7), n)
        for n in range(70)
    ]
    texts += [replace_words(chain_text, range(0, 20 * n, 10)) for n in range(10)]
    texts += [f"{prose('passage', 60)} {prose(n, 25)}" for n in range(20)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    with configured(spark, SMALL_TASKS_CONF):
        actual = values(
            minhash.cluster_near_duplicates(documents(spark, rows)),
            "doc_id",
            "class_id",
        )
    assert actual == brute_force_components(rows)
    (_, cluster_size), (_, chain_size) = Counter(
        label for _, label in actual
    ).most_common(2)
    assert 90 < cluster_size < 150 and chain_size == 10


def test_large_cluster_includes_minor_edits_and_excludes_major_edits(spark):
    original = prose("crowd", 200)
    edit_positions = [range(5 + n % 37, 196, 200 if n % 2 else 50) for n in range(8000)]
    edited_rows = [
        (n, replace_words(original, positions, n))
        for n, positions in enumerate(edit_positions)
    ]
    clustered_df = minhash.cluster_near_duplicates(
        documents(spark, [(-1, original), *edited_rows])
    )
    assert values(clustered_df.filter("class_size > 1"), "doc_id", "class_id") == [
        (n, -1) for n in range(-1, 8000, 2)
    ]


def test_handles_edge_case_rows(spark):
    text, long_text = prose(0), prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (5, "two words"),
        (6, "two birds"),
    ]
    rows += [
        (7, long_text),
        (8, replace_words(long_text, [99_999])),
        (9, f"{long_text[:9000]} {prose(2, 9000)}"),
    ]
    rows += [
        (10, text),
        (10, text),
        (10, replace_words(text, [0])),
        (None, text),
        (None, prose(3)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "class_id")
    clustered = collect_records(minhash.cluster_near_duplicates(docs_df))
    cluster_sizes = Counter(row["class_id"] for row in clustered)
    assert cluster_sizes == {1: 3, 4: 2, 6: 1, 7: 2, 9: 1, 10: 4, None: 1}
    assert all(row["class_size"] == cluster_sizes[row["class_id"]] for row in clustered)
    deduplicated = collect_records(minhash.drop_near_duplicates(docs_df.union(docs_df)))
    assert Counter(row["doc_id"] for row in deduplicated) == dict.fromkeys(
        cluster_sizes, 1
    )
    assert (
        list(deduplicated[0]) == docs_df.columns and deduplicated[0]["kept"] == "kept"
    )


def test_empty_table(spark):
    assert minhash.cluster_near_duplicates(documents(spark, [])).isEmpty()
