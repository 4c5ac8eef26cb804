"""Tests for hierarchical language identification."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import jobs, language, svm
from ledgersift.llm.sparse import SparseExample
from tests.llm.support import (
    SYLLABLES,
    documents,
    frame,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tests.support import values


def make_labelled_docs_df(spark, rows):
    return frame(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 5 + n % 40, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    rows += [(n, prose(n, 20), "de") for n in range(2000)]
    rows += [(None, None, "de"), (1, "12 34", "xx"), (2, prose(0, lang="ru"), None)] * 2
    return language.fit(
        with_conflicting_columns(make_labelled_docs_df(spark, rows), "ticket"),
        max_examples=300,
    )


def predict_languages(spark, model, texts):
    predictions_df = language.identify_language(
        documents(spark, enumerate(texts)), model
    )
    return [
        row
        for _, *row in values(
            predictions_df, "doc_id", "lang_pred", "score", "lang_family"
        )
    ]


def test_svm_solver_minimises_squared_hinge_loss():
    labels = np.repeat([1, -1], 60)
    features = np.random.default_rng(0).normal(size=(120, 5)) / 3 + labels[:, None] / 6
    examples = [SparseExample("", np.arange(5), row) for row in features]
    weights = np.zeros(5)
    for _ in range(3000):
        weights -= (
            weights
            - 2 * (labels * np.maximum(1 - labels * (features @ weights), 0)) @ features
        ) / 100
    assert svm.fit_binary_svm(examples[:60], examples[60:], 5, cost=1) == pytest.approx(
        weights, abs=0.05
    )


def test_second_stage_classifiers_are_grouped_by_language_family(model):
    langs_by_family = {
        family: classifier.classes for family, classifier in model.within_family.items()
    }
    assert langs_by_family == {
        "Germanic": ("de", "nl"),
        "Romance": ("es",),
        "Slavic": ("ru",),
        "zh": ("zh",),
    }


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    langs = list(SYLLABLES) * 10
    predictions = predict_languages(
        spark, model, [prose(-n, 30, lang).upper() for n, lang in enumerate(langs, 1)]
    )
    assert [lang for lang, *_ in predictions] == langs
    assert all(0.8 < score <= 1 for _, score, _ in predictions)


def test_classifies_long_text_without_truncation(spark, model):
    [(lang, _, family)] = predict_languages(
        spark, model, [prose(0, 5000) + prose(0, 100_000, "ru")]
    )
    assert (lang, family) == ("ru", "Slavic")


def test_returns_undetermined_for_non_alphabetic_text_or_empty_model(spark, model):
    undetermined = ["und", 0.0, "und"]
    assert (
        predict_languages(spark, model, [None, "", " 12 ² 😀 _\0"])
        == [undetermined] * 3
    )
    assert predict_languages(spark, model, ["ŧ"])[0][0] in SYLLABLES
    assert predict_languages(
        spark, language.fit(make_labelled_docs_df(spark, [])), ["text"]
    ) == [undetermined]
    assert predict_languages(spark, model, []) == []


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    rows = [
        (None, prose(1)),
        (1, prose(2)),
        (1, prose(2)),
        (2, prose(3, lang="es")),
        (3, "404"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "_accepted")
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {
        row["score"] for row in collect_records(filtered_df)
    } == {"score"}
    assert values(filtered_df, "doc_id") == [None, 1, 1, 2]
    assert values(
        language.filter_by_language(docs_df, model, languages=["es"]), "doc_id"
    ) == [2]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    held_out_df = jobs.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )
