"""Rule-based text quality checks: a table of thresholds compiled into one Spark SQL projection."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.columns import (
    WORD_PATTERN,
    bind_once,
    split_lines,
    split_words,
    text_or_empty,
    with_derived_columns,
)


class Threshold(NamedTuple):
    """Inclusive bounds for a quality metric. None means unbounded on that side."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


# Requirements for any training text: a minimum length and at most 30% repeated passages.
BASE_THRESHOLDS = (
    Threshold("n_words", lowest=20),
    Threshold("repeat_word_ratio", highest=0.3),
)

# The base thresholds plus the expected ranges for prose.
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", lowest=3, highest=10),
    Threshold("symbol_ratio", highest=0.1),
    Threshold("stop_word_ratio", lowest=0.02),
    Threshold("dup_line_ratio", highest=0.5),
    Threshold("bullet_line_ratio", highest=0.9),
    Threshold("ellipsis_line_ratio", highest=0.3),
)

# The most common function words in each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())

# Symbols typical of markup and spam, list item prefixes, and suffixes of truncated lines.
SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_PATTERN = r"\A\s*[-*•‣◦▪]"
ELLIPSES = ("...", "…")

# The minimum length, in words, for a passage to count as repeated.
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``RATIOS``, ``failed_rules`` and ``kept`` columns for each text.

    ``failed_rules`` lists the out-of-range metrics in threshold order, and ``kept`` is true when
    that list is empty. Lines with no words are not counted. Pass lowercase ``stop_words`` for
    every language that should be kept.

    A null or blank text has zero counts and null ratios, and a null metric never fails a rule. Rows
    are evaluated independently, with no shuffle, so duplicate rows get the same result.
    """
    unknown_metrics = {threshold.measure for threshold in thresholds} - {
        *COUNT_COLUMNS,
        *RATIOS,
    }
    if unknown_metrics:
        raise ValueError(
            f"There are no such measures: {', '.join(sorted(unknown_metrics))}"
        )

    def build_output_columns(counts: Column) -> dict[str, Column]:
        metrics = {name: counts[name] for name in COUNT_COLUMNS}
        metrics |= {
            name: F.try_divide(counts[a], counts[b]) for name, (a, b) in RATIOS.items()
        }
        failed_rules = _failed_rules(thresholds, metrics)
        return metrics | {
            "failed_rules": failed_rules,
            "kept": F.size(failed_rules) == 0,
        }

    return with_derived_columns(
        docs,
        _compute_text_counts(text_or_empty(text_col), stop_words),
        build_output_columns,
    )


def _failed_rules(
    thresholds: Sequence[Threshold], metrics: Mapping[str, Column]
) -> Column:
    names = [
        F.when(
            (metrics[name] < F.lit(min_value)) | (metrics[name] > F.lit(max_value)),
            name,
        )
        for name, min_value, max_value in thresholds
    ]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    # Matching the common case variants is far cheaper than lowercasing every word.
    case_variants = {
        variant
        for word in stop_words
        for variant in (word, word.capitalize(), word.upper())
    }

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith(ELLIPSES[0]) | trimmed.endswith(ELLIPSES[1])

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(sorted(case_variants)))
            ),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_words(text),
        lambda w: bind_once(lines_with_words, lambda lines: build_counts(w, lines)),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once in the text."""

    def count_if_repeated(window_hashes: Column) -> Column:
        # Most texts have no repeated windows, and a hash set detects that faster than a sort.
        has_repeats = F.size(F.array_distinct(window_hashes)) < F.size(window_hashes)
        return F.when(
            has_repeats,
            bind_once(
                _find_repeated_window_starts(window_hashes), _count_covered_words
            ),
        )

    window_hashes = _window_hashes(words, REPEAT_WINDOW)
    return F.zeroifnull(
        F.when(
            F.size(words) > REPEAT_WINDOW, bind_once(window_hashes, count_if_repeated)
        )
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of every window of ``width`` words by combining half-width hashes."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half_width = (width + 1) // 2
    n_windows = F.size(words) - width + 1

    def combine_hashes(hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(hashes, start, n_windows) for start in (1, 1 + width - half_width)
        )
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return bind_once(_window_hashes(words, half_width), combine_hashes)


def _find_repeated_window_starts(window_hashes: Column) -> Column:
    """Return the ascending positions of duplicate windows. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    indexed_windows = F.transform(
        window_hashes,
        lambda w, start: F.struct(w.alias("window"), start.alias("start")),
    )
    return bind_once(F.sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_non_overlapping_words),
        F.lit(0),
        lambda total, n: total + n,
    )
