"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized as Parquet and
read back to avoid recomputing upstream stages. All stages but the last return the ``documents``
columns and pass extra columns through. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm import curriculum, jobs, language, line_dedup, minhash, packing
from ledgersift.llm.columns import count_words, text_or_empty, apply_preserving_columns
from ledgersift.session import build_session
from ledgersift.sources.folders import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language learned from the ``lang`` labels.

    Documents whose text is null or has no letters are dropped. Documents with a null ``lang`` are
    still classified, but if every label is null, no language is learned and all are dropped.
    """
    return language.filter_by_language(docs, language.fit(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Keep all rows; null text becomes empty."""
    cleaned = apply_preserving_columns(
        docs, line_dedup.drop_common_lines, "doc_id", "text"
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet per-source targets, and sort them for training.

    A document sampled twice yields two rows with the same id. Documents with no words are dropped.
    """
    word_count = count_words(text_or_empty("text"))

    def resample(df: DataFrame) -> DataFrame:
        return curriculum.mix(df, jobs.build_cyclic_targets(df, word_count), word_count)

    return apply_preserving_columns(docs, resample, "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the pieces into sequences, preserving the stored order of the mix.

    Returns one row per piece, with its ids. Use ``packing.assemble_sequences`` to concatenate the
    pieces into sequences.
    """
    stored_order = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return packing.pack_documents(
        docs, jobs.default_tokenizer_file(), order=stored_order
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes to a new directory under ``output_dir``, or to scratch space if it is unset.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = resolve_output_folder(spark, output_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
