"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed letter n-grams. Each second-stage SVM is trained
on just two related languages, so its weights focus on the few features that distinguish
them.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, chain
from sys import maxunicode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import named
from ledgersift.llm.columns import (
    text_or_empty,
    uniform_hash,
    unique_column_name,
    with_derived_columns,
)
from ledgersift.llm.sparse import SparseExample, collect_examples
from ledgersift.llm.svm import OneVsOneClassifier
from ledgersift.llm.tasks import prepare_workers

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILY_MEMBERS = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Malayic": "id ms",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
}
FAMILIES = {
    code: family for family, codes in FAMILY_MEMBERS.items() for code in codes.split()
}

# More labels than this are treated as an input error, since the SVM count grows quadratically.
MAX_LANGUAGES = 200

_FEATURE_BITS = 13
_N_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    between_families: OneVsOneClassifier
    within_family: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float, str]]:
        """Return each text's language, score (product of both stages' confidence) and family."""
        predictions = [(UNDETERMINED, 0.0, UNDETERMINED)] * len(texts)
        if not self.within_family:
            return predictions
        features = np.array([letter_features(text) for text in texts])
        family_ids, family_scores = self.between_families.decide(features)
        for family_id, family in enumerate(self.between_families.classes):
            rows = np.flatnonzero((family_ids == family_id) & features.any(axis=1))
            classifier = self.within_family[family]
            for row, class_id, score in zip(rows, *classifier.decide(features[rows])):
                predictions[row] = (
                    classifier.classes[class_id],
                    family_scores[row] * score,
                    family,
                )
        return predictions


def letter_features(text: str) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed letter n-grams over the whole text.

    Case is ignored and non-letter runs collapse to one space. A text with no letters yields zeros.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _build_letter_mask()[code_points]
    if not is_letter.any():
        return np.zeros(_N_FEATURES)
    follows_letter = np.concatenate([[True], is_letter[:-1]])
    code_points = np.where(is_letter, code_points, ord(" "))[is_letter | follows_letter]
    counts = np.zeros(_N_FEATURES)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        # Fibonacci hashing: the multiplier is 2**32 divided by the golden ratio.
        hashes = (hashes[:-1] + code_points[offset:]) * 0x9E3779B1
        counts += np.bincount(hashes >> (32 - _FEATURE_BITS), minlength=_N_FEATURES)
    return np.sqrt(counts / counts.sum())


def fit(
    labelled_docs: DataFrame,
    max_examples: int = 6000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on a deterministic sample of at most ``max_examples`` rows, balanced by language.

    Ids are used only for sampling. Rows with no label or no letters are ignored, and duplicates
    count once. Each example uses 3 to 48 KB of driver memory.
    """
    label = F.col("label")
    text = text_or_empty(text_col)
    rows = labelled_docs.select(
        named(label_col).cast("string").alias("label"),
        text.alias("text"),
        uniform_hash(named(id_col), text).alias("ticket"),
    ).filter(label.isNotNull())
    counts = dict(rows.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages.")
    rates = [
        F.when(label == code, max_examples / len(counts) / n)
        for code, n in counts.items()
    ]
    scaled_hash = F.col("ticket") / F.coalesce(*rates, F.lit(1.0))
    # Sort only the sampling keys, because the sampled texts can be arbitrarily large.
    sample_keys = (
        rows.filter(scaled_hash < 1)
        .select("label", "ticket")
        .distinct()
        .orderBy(scaled_hash)
    )
    sample = rows.join(
        F.broadcast(sample_keys.limit(max_examples)), ["label", "ticket"], "semi"
    )
    examples = collect_examples(
        sample.select("label", "text").distinct(), letter_features
    )

    by_family = _group_examples(examples, lambda code: families.get(code, code))
    within_family = {
        family: OneVsOneClassifier.fit(
            _group_examples(family_examples, str), _N_FEATURES, cost
        )
        for family, family_examples in by_family.items()
    }
    return LanguageModel(
        OneVsOneClassifier.fit(by_family, _N_FEATURES, cost), within_family
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_family``, predicted from the text alone.

    Null texts and texts with no letters get ``und`` with a score of 0, as do all texts if the model
    is empty. Exact ties resolve to the first language code. No shuffle is required.
    """
    fields = ("lang_pred", "score", "lang_family")
    prediction = _predict_language(docs, model, text_col)
    return with_derived_columns(
        docs, prediction, lambda result: {name: result[name] for name in fields}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows in ``languages`` (default: any but ``und``) that score at least ``min_score``."""

    def is_accepted(result: Column) -> Column:
        code = result["lang_pred"]
        is_allowed = (
            code != UNDETERMINED if languages is None else code.isin(*languages)
        )
        return is_allowed & (result["score"] >= min_score)

    flag_col = unique_column_name(docs, "accepted")
    prediction = _predict_language(docs, model, text_col)
    flagged = with_derived_columns(
        docs, prediction, lambda result: {flag_col: is_accepted(result)}
    )
    return flagged.filter(F.col(flag_col)).drop(flag_col)


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "lang_family": pa.string()}
    )

    @F.arrow_udf("lang_pred string, score double, lang_family string")
    def predict(texts: pa.Array) -> pa.Array:
        batches = batched((text.as_py() for text in texts), _TEXTS_PER_BATCH)
        return pa.array(
            chain.from_iterable(map(broadcast_model.value.predict, batches)),
            result_type,
        )

    return predict(text_or_empty(text_col))


def _group_examples(
    examples: Iterable[SparseExample], key_fn: Callable[[str], str]
) -> dict[str, list[SparseExample]]:
    groups = defaultdict(list)
    for example in examples:
        groups[key_fn(example.label)].append(example)
    return groups


@cache
def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(maxunicode + 1, dtype=np.uint32).view("U1"))
