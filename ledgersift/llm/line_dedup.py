"""Line-level deduplication of shared boilerplate, such as banners, footers and licence notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import with_optimizer_barrier, named
from ledgersift.llm.columns import (
    WHITE_SPACE,
    fingerprint,
    bind_once,
    split_lines,
    text_or_empty,
    with_lookup_columns,
)
from ledgersift.operators.skew import join_lookup
from ledgersift.sources.folders import stage_with_count


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines from each text, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_length`` code points that appears in at least ``min_documents`` documents is kept only
    in the document with the highest id. Other lines are unchanged.

    Every row is returned, even if its text becomes empty. A null text counts as one empty line.
    Rows with the same id count as one document, as do all rows with a null id, which sorts lowest.

    Counting and matching use only line hashes and positions. Texts are shuffled once, by document,
    to join them with the line positions to drop.
    """
    text = text_or_empty(text_col)
    doc_key = F.struct(named(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    # Compute the key before exploding, to avoid rehashing the whole text for every line.
    keyed = docs.select(doc_key.alias("key"), text.alias("text"))
    lines = keyed.select("key", F.posexplode(split_lines(F.col("text"))))
    long_lines = lines.withColumn(
        "line", with_optimizer_barrier(_normalise_line(F.col("col")))
    ).filter(F.length("line") >= min_length)
    line_hashes, n_hashes = stage_with_count(
        long_lines.select("key", "pos", fingerprint(F.col("line")).alias("hash")),
        "lines",
    )
    common_lines = (
        line_hashes.select("hash", "key.id")
        .distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("n_documents"), F.max("id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
        .select("hash", "keeper")
    )
    positions_to_drop = (
        join_lookup(line_hashes, common_lines, ["hash"], n_rows=n_hashes)
        .filter(~F.col("key.id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("pos").alias("positions"))
    )

    def build_output_columns(dropped: Column) -> dict[str, Column]:
        cleaned = bind_once(
            split_lines(text),
            lambda lines: _join_remaining_lines(lines, dropped["positions"]),
        )
        return {
            text_col: F.when(dropped.isNull(), text).otherwise(cleaned),
            "n_lines": F.size(split_lines(text)).cast("bigint"),
            "n_dropped": F.zeroifnull(F.array_size(dropped["positions"])).cast(
                "bigint"
            ),
        }

    return with_lookup_columns(docs, doc_key, positions_to_drop, build_output_columns)


def _normalise_line(line: Column) -> Column:
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(line) == F.length(line)
    translated = F.translate(stripped, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(stripped)).otherwise(translated)


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(F.sort_array(kept_positions), lambda pos: lines[pos]), "\n"
    )
