"""Tests for rule-based quality filtering."""

import re
from collections import Counter
from random import Random

import pytest

from ledgersift.llm import jobs
from ledgersift.llm.quality_rules import COUNT_COLUMNS, Threshold, apply_rules
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values


def compute_expected_counts(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_failed_rules(spark, texts, **options):
    result_df = apply_rules(documents(spark, enumerate(texts)), **options)
    return [
        failed_rules for _, failed_rules in values(result_df, "doc_id", "failed_rules")
    ]


def test_counts_match_brute_force_on_edge_case_texts(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "\n", "\r", "\x0b", "#😀 ", " ", "<é>\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n\n ",
        "a " * 8,
        "a " * 9,
        prose(0, 60_000) + " " + prose(0, 30_000),
    ]
    actual = values(
        apply_rules(documents(spark, enumerate(texts))), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (n, *compute_expected_counts(text)) for n, text in enumerate(texts)
    ]


def test_each_violation_reports_only_the_matching_rule(spark):
    lines = [prose(n, 6) for n in range(20)]
    violations = {
        "n_words": prose(1, 19),
        "repeat_word_ratio": f"{prose(2, 20)} {prose(6, 30)} {prose(2, 20)}",
        "mean_word_length": prose(3).replace(" ", "xxxxxxxxxxxxxxxxxxxx der "),
        "symbol_ratio": prose(4).replace(" ", " ### ", 5),
        "stop_word_ratio": prose(5, lang="ru"),
        "dup_line_ratio": "\n".join(f"{line}\nshare\nprint" for line in lines),
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    assert get_failed_rules(spark, [prose(0), *violations.values()]) == [
        [],
        *([name] for name in violations),
    ]


def test_thresholds_are_inclusive(spark):
    words = [f"w{n}" for n in range(85)]
    texts = [" ".join(words + words[:15]), " ".join(words[:84] + words[:15])]
    thresholds = [
        Threshold("repeat_word_ratio", highest=0.3),
        Threshold("n_words", lowest=100),
    ]
    assert get_failed_rules(spark, texts, thresholds=thresholds) == [
        [],
        ["repeat_word_ratio", "n_words"],
    ]


def test_handles_edge_case_inputs(spark):
    assert get_failed_rules(spark, []) == []
    assert get_failed_rules(spark, [None], thresholds=[]) == [[]]
    docs = with_conflicting_columns(
        documents(spark, [(None, None), (1, " "), (1, " ")]), "kept", "n_words"
    )
    actual = [
        (r["kept"], r["failed_rules"], r["symbol_ratio"])
        for r in collect_records(apply_rules(docs))
    ]
    assert actual == [(False, ["n_words"], None)] * 3
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(docs, [Threshold("n_vowels", 1)])


def test_job_keeps_prose_and_drops_spam_without_shuffle_or_python_workers(
    spark, sample_dir
):
    result_df = jobs.quality_rule_verdicts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df) and not uses_python_workers(
        result_df
    )
    labelled_df = result_df.join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
    outcomes = Counter(values(labelled_df, "quality", "base_failed", "kept"))
    assert (
        outcomes[1, False, False]
        == outcomes[1, True, True]
        == outcomes[0, True, True]
        == 0
    )
    assert outcomes[0, False, True] < outcomes[0, False, False] / 10
