"""Tests for line-level deduplication across documents."""

import pyarrow.parquet as pq

from ledgersift.llm import jobs
from ledgersift.llm.line_dedup import drop_common_lines
from tests.llm.support import (
    documents,
    run_duckdb_query,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, values

BANNER = "Subscribe to our newsletter for updates."


def run_line_dedup(spark, rows, **options):
    result_df = drop_common_lines(documents(spark, rows), **options)
    return values(result_df, "doc_id", "text", "n_lines", "n_dropped")


def test_job_matches_sql(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    result_df = jobs.common_line_removal(spark, sample_dir)
    assert_results_equal(
        result_df, run_duckdb_query(jobs.COMMON_LINE_REMOVAL_SQL, documents=table)
    )
    assert not uses_python_workers(result_df)


def test_line_removal_requires_forty_characters_and_five_documents(spark):
    assert len(BANNER) == 40
    rare_line = BANNER.replace("our", "the")
    rows = [(n, f"{BANNER}\n{BANNER[:-1]}\n{rare_line}\n{rare_line}") for n in range(4)]
    rows.append((9, f"\t {BANNER.upper()}\r\n{BANNER[:-1]}\n{BANNER}\n"))
    expected = [(n, f"{BANNER[:-1]}\n{rare_line}\n{rare_line}", 4, 1) for n in range(4)]
    assert run_line_dedup(spark, rows) == [*expected, (*rows[-1], 4, 0)]


def test_normalises_only_ascii_case_and_whitespace(spark):
    rows = [(1, "ÉA"), (2, "éA"), (3, " éa"), (4, "\x0béa\x0c")]
    actual = run_line_dedup(spark, rows, min_documents=2, min_length=2)
    assert [n_dropped for *_, n_dropped in actual] == [0, 1, 0, 0]


def test_handles_nulls_and_duplicate_ids(spark):
    rows = [
        (None, "a\nb"),
        (1, "b\na"),
        (1, "b\na"),
        (1, "a\nc\nc"),
        (2, "a"),
        (3, None),
        (4, ""),
    ]
    assert run_line_dedup(spark, rows, min_documents=3, min_length=1) == [
        (None, "b", 2, 1),
        *[(1, "b", 2, 1)] * 2,
        (1, "c\nc", 3, 1),
        (2, "a", 1, 0),
        (3, "", 1, 0),
        (4, "", 1, 0),
    ]


def test_handles_line_shared_by_all_documents_and_long_text(spark, as_if_huge):
    unique_lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (0, f"\n{BANNER}\n".join(unique_lines)),
        *((n, BANNER) for n in range(1, 300)),
    ]
    first, *middle, last = run_line_dedup(spark, rows)
    assert first == (0, "\n".join(unique_lines), 59_999, 29_999)
    assert {text for _, text, *_ in middle} == {""} and last == (299, BANNER, 1, 0)


def test_handles_empty_table_and_conflicting_columns(spark):
    assert run_line_dedup(spark, []) == []
    docs_df = with_conflicting_columns(
        documents(spark, [(n, BANNER) for n in range(5)]), "n_dropped", "line"
    )
    assert (
        sum(row["n_dropped"] for row in collect_records(drop_common_lines(docs_df)))
        == 4
    )
