"""Tests for k-nearest-neighbour quality scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import jobs
from ledgersift.llm.quality_neighbours import classify, fit, term_features
from tests.llm.support import (
    documents,
    frame,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values


def junk(seed):
    """Generate synthetic spam: uppercase text, pipe-separated words or a repeated prefix."""
    text = prose(seed)
    return [text.upper().replace(" ", "! "), text.replace(" ", " | "), text[:30] * 20][
        seed % 3
    ]


def make_labels_df(spark, rows):
    return frame(spark, rows, "doc_id bigint, quality int")


def score_texts(spark, model, texts, **options):
    scored_df = classify(documents(spark, enumerate(texts)), model, **options)
    return [score for _, score in values(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, [(n, prose(n) if n % 2 else junk(n)) for n in range(300)])
    )
    return fit(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(300)]), max_examples=200
    )


def test_size_capped_model_separates_unseen_prose_from_spam(spark, model):
    assert model.vectors.shape == (200, 64)
    assert min(score_texts(spark, model, map(prose, range(300, 330)))) >= 0.7
    assert max(score_texts(spark, model, map(junk, range(300, 330)))) <= 0.3


def test_blockwise_scores_match_brute_force(spark, model):
    texts = [f"{prose(n, n % 90)} {junk(n)[: 3 * n]} end" for n in range(900)]
    expected = []
    for text in texts:
        vector = term_features(text) @ model.projection
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-60:]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    assert score_texts(spark, model, texts, n_neighbours=60) == pytest.approx(expected)
    assert sum(0.1 < score < 0.9 for score in expected) > 100


def test_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    text = prose(0)
    docs = documents(
        spark, [(1, text), (1, text), (2, text), (3, text), (4, None), (None, text)]
    )
    labels = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (3, None), (3, 7), (4, 1), (None, 1), (9, 1)]
    )
    assert score_texts(
        spark, fit(docs, labels), [text], n_neighbours=1
    ) == pytest.approx([0.5])


def test_handles_edge_case_inputs(spark, model):
    mostly_spam = prose(0, 2000) + " | ".join(prose(1, 100_000).split())
    assert score_texts(spark, model, [None, "", " \n", mostly_spam]) == [0, 0, 0, 0]
    assert score_texts(spark, model, []) == []
    empty_model = fit(documents(spark, []), make_labels_df(spark, []))
    assert score_texts(spark, empty_model, ["word", None]) == [0.5, 0]
    docs = with_conflicting_columns(
        documents(spark, [(None, prose(0))] * 2), "score", "predicted"
    )
    assert [row["predicted"] for row in collect_records(classify(docs, model))] == [
        1,
        1,
    ]


def test_job_is_accurate_on_held_out_documents_without_shuffle(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scored_df)
    held_out_df = scored_df.filter("held_out").join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("quality") == F.col("predicted")).cast("int"))
        ).first()[0]
        > 0.95
    )
