"""Tests for the corpus pipeline, comparing each stage's output with that of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    replace_words,
    frame,
    prose,
    collect_records,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = prose("footer", 30)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input records followed by each stage's output records."""
    data_dir = tmp_path_factory.mktemp("corpus")
    text = prose("original")
    langs = ["de", "es"] * 30
    rows = [
        (n, prose(n, lang=lang), lang, f"s{n % 3}", 0) for n, lang in enumerate(langs)
    ]
    rows += [(n, f"{prose(n)}\n{FOOTER}", "de", "s0", 0) for n in range(70, 75)]
    rows += [(60, text, None, None, None)] * 2
    rows += [(61, f"{replace_words(text, [0])}\n{FOOTER}", "de", "s1", 0)] * 2
    rows += [(None, prose("long", 20_000), "de", "s2", 0)]
    rows += [
        (80, None, "de", "s0", 0),
        (81, "", "es", "s0", 0),
        (82, "404 500", "de", "s0", 0),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "score", "n_lines", "kept", "position"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    names = ["documents.parquet", *(name for name, _ in corpus_pipeline.STAGES)]
    return [collect_records(spark.read.parquet(str(data_dir / name))) for name in names]


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_input_columns(results):
    for rows in results[1:-1]:
        assert list(rows[0]) == list(results[0][0])
        assert all(
            rows[0][name] == name for name in ("score", "n_lines", "kept", "position")
        )


def test_drops_documents_with_undetermined_language(results):
    assert ids(results[0]) - ids(results[1]) == {80: 1, 81: 1, 82: 1}


def test_line_dedup_keeps_footer_in_one_document(results):
    assert ids(results[2]) == ids(results[1])
    assert ids(row for row in results[2] if FOOTER in row["text"]) == {74: 1}
    assert all(row["n_chars"] == len(row["text"]) for row in results[2])


def test_removes_near_duplicates_exposed_by_footer_removal(results):
    assert ids(results[2]) - ids(results[3]) == {60: 1, 61: 2}


def test_source_mix_upsamples_to_150_percent_of_word_count(results):
    before, after = (
        sum(len(row["text"].split()) for row in rows) for rows in results[3:5]
    )
    assert abs(after - 1.5 * before) <= 10_000 + 3 * 55
    assert max(ids(results[4]).values()) == 2


def test_every_document_occurrence_is_packed(results):
    assert ids(piece for piece in results[5] if piece["start"] == 0) == ids(results[4])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_all_null_rows(spark, tmp_path, name, stage):
    expected_counts = {
        "language_id": 0,
        "line_dedup": 2,
        "near_dedup": 1,
        "source_mix": 0,
        "packing": 2,
    }
    docs_df = frame(spark, [(None,) * 5] * 2, SCHEMA)
    assert stage(spark, docs_df, str(tmp_path)).count() == expected_counts[name]


def test_empty_table(spark, tmp_path):
    frame(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
