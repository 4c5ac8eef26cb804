"""Tests for sharding with extendible hashing."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import jobs, sharding
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, values

ROWS = [(n, prose(n, 1 + n % 30)) for n in range(400)]


def compute_expected_shards(entries, max_bytes, shard=1):
    """Map each document ID to its shard, given (ID, signed 64-bit hash, size) entries."""
    if (
        sum(size for *_, size in entries) <= max_bytes
        or len({doc_hash for _, doc_hash, _ in entries}) == 1
    ):
        return {doc_id: shard for doc_id, *_ in entries}
    shift = 64 - shard.bit_length()
    low, high = (
        [entry for entry in entries if entry[1] >> shift & 1 == bit] for bit in (0, 1)
    )
    return compute_expected_shards(low, max_bytes, 2 * shard) | compute_expected_shards(
        high, max_bytes, 2 * shard + 1
    )


def get_shard_assignments(docs, max_bytes):
    return dict(
        values(
            sharding.build_directory(docs, max_bytes).assign(docs), "doc_id", "shard"
        )
    )


@pytest.mark.parametrize("limit", [150, 3000, 10**9])
def test_only_oversized_buckets_split(spark, as_if_huge, limit):
    docs = documents(spark, ROWS)
    entries = docs.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    assert get_shard_assignments(docs, limit) == compute_expected_shards(entries, limit)


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    before, after = (
        get_shard_assignments(documents(spark, rows), 3000)
        for rows in (ROWS[:150], ROWS)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )


def test_unsplittable_documents_are_isolated_in_shards_flagged_oversized(spark):
    edge_case_rows = [
        (1000, "é" * 500_000),
        *[(1001, "x" * 400)] * 3,
        (None, None),
        (1002, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, ROWS + edge_case_rows), "shard", "depth"
    )
    directory = sharding.build_directory(docs, 1000)
    assert values(directory.shards.filter("oversized"), "n_docs", "n_bytes") == [
        (1, 10**6),
        (3, 1200),
    ]
    assigned_rows = collect_records(directory.assign(docs))
    assert len(assigned_rows) == sum(values(directory.shards, "n_docs")) == 406
    assert {row["shard"] for row in assigned_rows} == set(
        values(directory.shards, "shard")
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["some", "none"])
def test_writes_one_file_per_shard_with_matching_manifest(spark, tmp_path, rows):
    docs = documents(spark, rows)
    output_dir = tmp_path / "shards"
    written_df = sharding.write_shards(
        docs, sharding.build_directory(docs, 9000), str(output_dir)
    )
    assert_results_equal(written_df.drop("shard"), docs)
    manifest = spark.read.parquet(str(output_dir / sharding.MANIFEST / "shards"))
    assert sum(values(manifest, "n_docs")) == len(rows)
    for shard, n_bytes in values(manifest, "shard", "n_bytes"):
        [shard_file] = (output_dir / f"shard={shard}").glob("*.parquet")
        assert (
            len("".join(values(pq.ParquetFile(shard_file).read(), "text")).encode())
            == n_bytes
            <= 9000
        )


def test_job_lists_every_document_once(spark, small_dir):
    assignments_df = jobs.document_shards(spark, small_dir)
    assert values(assignments_df, "doc_id") == values(
        jobs.read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert not uses_python_workers(assignments_df)
