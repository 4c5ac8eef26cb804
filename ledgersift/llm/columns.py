"""Column expressions for text, and helpers for adding columns to DataFrames of any schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import with_optimizer_barrier, named
from ledgersift.operators.skew import LookupJoin

# ASCII whitespace characters. A word is a run of any other characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str) -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(named(column_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    """Count the words in the text."""
    return F.size(split_words(text)).cast("bigint")


def split_lines(text: Column) -> Column:
    """Split text into lines. An empty string or a trailing newline yields an empty last line."""
    return F.split(text, "\n")


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash. A 64-bit hash would produce collisions across billions of values."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    An expression inlined in a lambda would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def apply_preserving_columns(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply an operator that reads ``input_cols``, and return only the original columns.

    All other columns are temporarily renamed so the operator's output cannot overwrite them.
    """
    temp_prefix = unique_column_name(df, "column")
    aliases = [
        name if name in input_cols else f"{temp_prefix}{i}"
        for i, name in enumerate(df.columns)
    ]
    return operator(df.toDF(*aliases)).select(*map(named, aliases)).toDF(*df.columns)


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate an expensive expression once and add the columns ``derive_columns`` builds from it."""
    temp_col = unique_column_name(df, "value")
    computed = df.withColumn(temp_col, with_optimizer_barrier(value))
    return computed.withColumns(dict(derive_columns(F.col(temp_col)))).drop(temp_col)


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join a lookup table and add the columns ``derive_columns`` builds from the matched row.

    ``lookup_df`` must be unique on its ``key`` column. ``derive_columns`` receives the matched row
    as a struct, or null if there is no match. Any number of rows in ``df`` may share a join key.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "fact")
    payload = F.struct(*lookup_df.drop("key").columns)
    packed_lookup = lookup_df.select(
        F.col("key").alias(key_col), payload.alias(match_col)
    )
    joined = LookupJoin(df.withColumn(key_col, join_key), [key_col]).join(
        packed_lookup, "left", n_lookup_rows
    )
    return joined.withColumns(dict(derive_columns(F.col(match_col)))).drop(
        key_col, match_col
    )
