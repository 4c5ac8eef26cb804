"""Tests for the corpus jobs CLI."""

import pyarrow.parquet as pq

from ledgersift.llm.__main__ import main


def test_job_writes_result_and_retains_shard_files(spark, small_dir, tmp_path):
    main(["document_shards", small_dir, str(tmp_path / "result"), str(tmp_path)])
    result, shards = (pq.read_table(tmp_path / name) for name in ("result", "shards"))
    assert result.num_rows == shards.num_rows > 0


def test_training_sequences_are_padded_and_include_every_document(
    spark, small_dir, tmp_path
):
    main(["training_sequences", small_dir, str(tmp_path / "result")])
    sequences = pq.read_table(tmp_path / "result").to_pylist()
    for sequence in sequences:
        n_tokens = sum(sequence["lengths"])
        assert len(sequence["ids"]) == 4 * (
            n_tokens if n_tokens.bit_count() == 1 else 2048
        )
    doc_ids = pq.read_table(f"{small_dir}/documents.parquet")["doc_id"].to_pylist()
    assert {doc_id for sequence in sequences for doc_id in sequence["doc_ids"]} == set(
        doc_ids
    )


def test_formatted_conversations_have_one_loss_span_per_assistant_turn(
    spark, small_dir, tmp_path
):
    main(["formatted_conversations", small_dir, str(tmp_path / "result")])
    formatted = pq.read_table(tmp_path / "result").to_pylist()
    roles = pq.read_table(f"{small_dir}/conversations.parquet")["role"].to_pylist()
    assert sum(row["n_turns"] for row in formatted) == len(roles)
    assert (
        sum(len(row["loss_spans"]) for row in formatted) == roles.count("assistant") > 0
    )
