"""Jobs that run the corpus operators on a data folder, with equivalent DuckDB SQL where available.

The tables are Parquet: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, and either
text or parts).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm import (
    chat,
    curriculum,
    embedding_dedup,
    language,
    line_dedup,
    minhash,
    packing,
    quality_neighbours,
    quality_rules,
    sharding,
)
from ledgersift.llm.columns import count_words, text_or_empty, with_lookup_columns
from ledgersift.llm.numbering import numbered
from ledgersift.operators.skew import LookupJoin, join_null_safe
from ledgersift.sources.folders import resolve_output_folder, stage, stage_with_count

TOKENIZER_NAME = "byte_bpe_50k.json"

# Weight schedules, assigned to sources round-robin. They average 3, 1 and 2: training starts with
# a uniform mix and shifts towards the higher-weighted sources.
SCHEDULE_CYCLE = ((2.0, 3.25, 3.5), (2.0, 0.75, 0.5), (2.0, 2.0, 2.0))

# Mix size as a multiple of the corpus word count, and the maximum number of epochs per document.
MIX_SIZE, MAX_EPOCHS = 1.5, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the default tokenizer path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def build_cyclic_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Build mixing targets, assigning ``SCHEDULE_CYCLE`` round-robin by source name, nulls last."""
    sizes = curriculum.compute_source_sizes(docs, size).withColumn(
        "is_unnamed", F.isnull("source")
    )
    sources = numbered(sizes, "place", "is_unnamed", "source")
    cycle = F.array(*(F.lit(list(schedule)) for schedule in SCHEDULE_CYCLE))
    schedules = sources.withColumn(
        "schedule", cycle[F.col("place") % len(SCHEDULE_CYCLE)]
    )
    (total_size,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()
    return curriculum.compute_source_targets(
        sources, schedules, MIX_SIZE * total_size, MAX_EPOCHS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag one per cluster to keep."""
    clustered = minhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clustered.select("doc_id", "class_id", "class_size", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its labelled neighbours, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    model = quality_neighbours.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = quality_neighbours.classify(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, n_folds=3)
    predictions = language.identify_language(docs, language.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_family"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and training positions in the curriculum mix."""
    join_keys = ["doc_id", "source", "size"]
    size = F.col("size")
    docs = read_table(spark, data_dir, "documents")
    docs = stage(
        docs.withColumn("size", count_words(text_or_empty("text"))).select(*join_keys),
        "sizes",
    )
    targets = build_cyclic_targets(docs, size)
    usage = curriculum.mix(docs, targets, size).groupBy(*join_keys)
    usage = usage.agg(
        F.sum(size).alias("taken"), F.collect_list("position").alias("positions")
    )
    source_key = F.xxhash64("source")
    lookup = targets.select(source_key.alias("key"), "source_size", "target")
    lookup, n_sources = stage_with_count(lookup, "targets")
    doc_usage = join_null_safe(docs, usage, join_keys, "left")
    return with_lookup_columns(
        doc_usage, source_key, lookup, lambda row: {"plan": row}, n_sources
    ).select(
        *("doc_id", "size", "plan.source_size", "plan.target"),
        F.zeroifnull("taken").alias("taken"),
        "source",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.95, and flag one per component to keep."""
    clustered = embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common lines dropped from each document, and hash the remaining text."""
    cleaned = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


COMMON_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS goes
    FROM keyed LEFT JOIN common USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition metrics for each document, and list its failed rules."""
    base_rules = F.lit(
        [threshold.measure for threshold in quality_rules.BASE_THRESHOLDS]
    )
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return the placement of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize(docs, tokenizer_file or default_tokenizer_file())
    return packing.place(pieces, digest=F.crc32).withColumnRenamed("ids", "ids_crc32")


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents, and return the padded token ids of each sequence."""
    docs = read_table(spark, data_dir, "documents")
    return packing.assemble_sequences(
        packing.pack_documents(docs, tokenizer_file or default_tokenizer_file())
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss mask and its attachments."""
    turns = read_table(spark, data_dir, "conversations")
    if "parts" not in turns.columns:
        turns = turns.withColumn(
            "parts", F.array(chat.build_content_part("text", text=F.col("text")))
        )
    return chat.format_conversations(turns)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards, and return each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    directory = sharding.build_directory(docs, max_bytes)
    written = sharding.write_shards(
        docs, directory, resolve_output_folder(spark, output_dir, "shards")
    )
    text = text_or_empty("text")
    doc_stats = written.select(
        "doc_id",
        "shard",
        F.octet_length(text).cast("bigint").alias("doc_bytes"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    shards = directory.shards.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    manifest = LookupJoin(doc_stats, ["shard"]).join(shards, size=directory.n_shards)
    return manifest.withColumn("max_bytes", F.lit(max_bytes).cast("bigint"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
