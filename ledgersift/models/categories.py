"""Merchant category prediction from the words in a transaction's narration.

The model is a decision list: each word maps to its most frequent category, and the most reliable
word in a narration determines the prediction. It is stored as a table with one row per word, so
it has no limit on vocabulary size or number of categories, and its predictions are interpretable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import all_not_null
from ledgersift.operators.skew import LookupJoin
from ledgersift.schema import RECORD_KEY
from ledgersift.sources.folders import stage

# Maps to the most frequent category overall, the fallback for narrations with no known word.
_FALLBACK_TOKEN = ""

# Pseudocount of negative examples per word, which prevents overconfident rules for rare words.
_SMOOTHING_COUNT = 3


def build_examples(records_df: DataFrame) -> DataFrame:
    """Return the records that have a narration, with a normalised ``known_category``."""
    known_category = F.upper(F.trim("merchant_category")).alias("known_category")
    return records_df.filter(all_not_null("narration")).select(
        *RECORD_KEY, known_category, "narration"
    )


def learn_rules(examples_df: DataFrame) -> DataFrame:
    """Learn (``word``, ``category``, ``reliability``) rules from ``build_examples`` output."""
    counts_df = (
        examples_df.filter(all_not_null("known_category"))
        .distinct()
        .withColumn(
            "word", F.explode(F.array_append(_extract_words(), _FALLBACK_TOKEN))
        )
        .groupBy("word", F.col("known_category").alias("category"))
        .count()
    )
    rules_df = counts_df.groupBy("word").agg(
        F.max(F.struct("count", "category"))["category"].alias("category"),
        (F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)).alias("reliability"),
    )
    return stage(rules_df, "category_rules")


def predict(rules_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` for each distinct record in ``build_examples`` output."""
    words_df = examples_df.select(
        *RECORD_KEY, "known_category", F.explode_outer(_extract_words()).alias("word")
    )
    by_record = (
        LookupJoin(words_df, ["word"])
        .join(rules_df, "left")
        .groupBy(*RECORD_KEY, "known_category")
    )
    best_match_df = by_record.agg(
        F.max(F.struct("reliability", "category"))["category"].alias("best")
    )
    fallback = (
        rules_df.filter(F.col("word") == _FALLBACK_TOKEN)
        .agg(F.max("category"))
        .scalar()
    )
    return best_match_df.withColumn(
        "predicted_category", F.coalesce("best", fallback)
    ).drop("best")


def _extract_words() -> Column:
    """Extract distinct words in any script, skipping digits as they are mostly serial numbers."""
    words = F.regexp_extract_all(F.upper("narration"), F.lit(r"[\p{L}\p{M}]+"), 0)
    return F.array_distinct(words)
