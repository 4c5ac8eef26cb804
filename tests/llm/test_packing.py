"""Tests for tokenization and least-squares sequence packing."""

import math
from collections import Counter, defaultdict
from itertools import accumulate
from operator import itemgetter
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgersift.llm import jobs, packing, packing_plan
from ledgersift.llm.tokens import ID_TYPE, Encoder
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tests.support import values

TEXT_FRAGMENTS = [
    *"ab1'.,<|> \n\t\r\0\x1f\x85\xa0é中 　",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.default_tokenizer_file()


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpacked(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


def group_by_sequence(pieces, context_length):
    """Group pieces by sequence in offset order, asserting no gaps and no context overflow."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        sequences[piece["sequence_id"]].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [
            piece["offset"] for piece in sequence
        ] == offsets and end <= context_length
    return list(sequences.values())


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
            | st.text()
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(unpacked, encoder.encode([text.encode() for text in texts])))
            == expected
        )

    assert_encodings_match()


@pytest.mark.parametrize("shape", [(8, 40), (30, 10)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(0)
    matrix = rng.random(shape)
    target = rng.random(shape[0])
    solution = packing_plan.non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-7
        and np.abs(neg_gradient @ solution) < 1e-7
    )


def test_nnls_finds_optimal_plan_that_greedy_packing_misses():
    histogram = np.bincount([3, 3, 4], minlength=11) * 10**9
    assert packing_plan.plan_patterns(histogram, depth=3) == {(4, 3, 3): 10**9}
    assert packing_plan.plan_patterns(histogram, depth=1).total() > 1.1 * 10**9


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=30))
def test_plan_assigns_every_piece_exactly_once(counts):
    histogram = np.array([0, *counts])
    assigned_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern, n_sequences in packing_plan.plan_patterns(histogram, depth=3).items():
        assert sum(pattern) <= len(counts) and n_sequences > 0
        np.add.at(assigned_counts, list(pattern), n_sequences)
    assert assigned_counts.tolist() == histogram.tolist()


def test_job_packs_every_token_once_with_little_padding(spark, sample_dir, ids_of):
    texts = values(jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, start, len(chunk), crc32(np.array(chunk, ID_TYPE)), len(ids))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in texts)
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    pieces = jobs.packed_pieces(spark, sample_dir).toArrow()
    assert values(pieces, *pieces.column_names[:5]) == expected
    assert sum(values(pieces, "length")) > 0.98 * 2048 * len(
        group_by_sequence(pieces.to_pylist(), 2048)
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, tokenizer_file, ids_of
):
    rows = [
        (None, None),
        (1, ""),
        (2, prose(0, 9)),
        (2, prose(0, 9)),
        (3, prose(1, 20_000)),
    ]
    rows += [
        (4, " a" * 49),
        (5, " a" * 50),
        (6, "<|endoftext|>"),
        *[(7, " a" * 31)] * 6,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "start", "length", "piece", "sequence_id"
    )
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file, packing.PackingSettings(window=50)
    )
    actual = Counter()
    for piece in collect_records(pieces_df):
        indexed_ids = enumerate(unpacked(piece["ids"]), piece["start"])
        actual.update((piece["doc_id"], *indexed_id) for indexed_id in indexed_ids)
    assert actual == Counter(
        (n, *indexed_id) for n, text in rows for indexed_id in enumerate(ids_of(text))
    )
    assembled = values(
        packing.assemble_sequences(pieces_df, 50, pad_id=258), "sequence_id", "ids"
    )
    for sequence, (_, ids) in zip(
        group_by_sequence(collect_records(pieces_df), 50), assembled, strict=True
    ):
        unpadded = unpacked(b"".join(piece["ids"] for piece in sequence))
        assert unpacked(ids) == unpadded + [258] * (
            0 if len(unpadded).bit_count() == 1 else 50 - len(unpadded)
        )


@pytest.mark.parametrize("n_docs, n_words", [(60, 1100), (3000, 1)])
def test_splits_documents_when_no_efficient_plan_exists(
    spark, tokenizer_file, ids_of, n_docs, n_words
):
    rng = Random(0)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=n_words + n % 3))) for n in range(n_docs)
    ]
    tokenized_df = packing.tokenize(documents(spark, rows), tokenizer_file)
    pieces = sorted(
        collect_records(packing.place(tokenized_df)), key=itemgetter("doc_id", "start")
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        ids = unpacked(piece["ids"])
        assert (piece["start"], piece["length"]) == (
            len(ids_by_doc[piece["doc_id"]]),
            len(ids),
        )
        ids_by_doc[piece["doc_id"]] += ids
    assert ids_by_doc == {n: ids_of(text) for n, text in rows}
    assert len(group_by_sequence(pieces, 2048)) == math.ceil(
        sum(map(len, ids_by_doc.values())) / 2048
    )
    digests = values(
        packing.place(tokenized_df, digest=F.crc32), "doc_id", "start", "ids"
    )
    assert digests == [
        (piece["doc_id"], piece["start"], crc32(piece["ids"])) for piece in pieces
    ]


def test_does_not_split_documents_when_padding_is_unlimited(spark, tokenizer_file):
    docs_df = documents(spark, [(n, " a" * 19) for n in range(10)])
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file, packing.PackingSettings(32, max_padding=1)
    )
    assert values(pieces_df, "sequence_id", "length") == [(n, 20) for n in range(10)]


def test_sequences_follow_given_sort_order(spark, tokenizer_file):
    docs_df = documents(spark, [(n, " a" * (n * 7 % 30)) for n in range(3000)])
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file, packing.PackingSettings(32), [-F.col("doc_id")]
    )
    assert pieces_df.corr("doc_id", "sequence_id") < -0.99


def test_empty_table(spark, tokenizer_file):
    assert packing.assemble_sequences(
        packing.pack_documents(documents(spark, []), tokenizer_file)
    ).isEmpty()
