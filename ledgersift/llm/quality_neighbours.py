"""Score text quality with k-nearest neighbours (k-NN) in a latent semantic space.

Each text is a bag of three kinds of terms: words, word shapes, and the gaps between repeated words
and trigrams. The space is a truncated SVD of the labelled documents' TF-IDF matrix. Their vectors
are broadcast, and every document is compared with all of them in an exact search.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import named
from ledgersift.llm.columns import text_or_empty, with_derived_columns
from ledgersift.llm.sparse import SparseExample, collect_examples, to_dense_matrix
from ledgersift.llm.tasks import prepare_workers

# The number of features each kind of term is hashed or binned into.
_WORD_SLOTS = 4096
_SHAPE_SLOTS = 512
_GAP_SLOTS = 32
_N_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS + 2 * _GAP_SLOTS

# Word shapes map uppercase to "A", digits to "0", and lowercase and non-ASCII bytes to "a".
_SHAPE_OF_BYTE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

_TEXTS_PER_BATCH = 256
_POWER_ITERATIONS, _SPARE_DIMENSIONS = 3, 16


@dataclass(frozen=True)
class KnnQualityModel:
    """Unit vectors of the labelled documents, and the projection into their latent space."""

    # IDF weights and the leading right singular vectors, combined into one matrix.
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: Sequence[str], n_neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        features = np.array([term_features(text) for text in texts])
        has_words = features.any(axis=1)
        if not len(self.labels):
            return has_words * 0.5
        similarities = _normalise_rows(features @ self.projection) @ self.vectors.T
        kth = len(self.labels) - min(n_neighbours, len(self.labels))
        min_similarity = np.partition(similarities, kth, axis=1)[:, [kth]].clip(min=0)
        rows, neighbours = np.nonzero(similarities >= min_similarity)
        weights = similarities[rows, neighbours]
        weight_sums = np.bincount(rows, weights, len(texts))
        label_sums = np.bincount(rows, weights * self.labels[neighbours], len(texts))
        return np.divide(
            label_sums,
            weight_sums,
            out=has_words * self.labels.mean(),
            where=weight_sums > 0,
        )


def term_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of each kind of term in the full text."""
    word_hashes = _hash_terms(text.lower().encode())
    if not len(word_hashes):
        return np.zeros(_N_FEATURES)
    char_types = np.frombuffer(text.encode().translate(_SHAPE_OF_BYTE), np.uint8)
    shape_hashes = _hash_terms(
        char_types[
            np.concatenate([[True], char_types[1:] != char_types[:-1]])
        ].tobytes()
    )
    trigram_hashes = (
        (word_hashes[:-2] << 30) ^ (word_hashes[1:-1] << 15) ^ word_hashes[2:]
    )
    histograms = (
        np.bincount(word_hashes % _WORD_SLOTS, minlength=_WORD_SLOTS),
        np.bincount(shape_hashes % _SHAPE_SLOTS, minlength=_SHAPE_SLOTS),
        _gap_histogram(word_hashes),
        _gap_histogram(trigram_hashes),
    )
    return np.sqrt(np.concatenate(histograms) / len(word_hashes))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    n_dimensions: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> KnnQualityModel:
    """Fit a model on a deterministic sample of at most ``max_examples`` ids from ``labels``.

    Sampling bounds the model size, which is 8 bytes per example per dimension. Null labels and
    labels outside [0, 1] are ignored, and multiple labels for one id are averaged. Texts with no
    words are skipped and examples are deduplicated. If an id has multiple texts, the first in sort
    order is used.
    """
    join_key = named(id_col).alias("id")
    label = named(label_col).cast("double")
    sampled_labels_df = (
        labels.filter(label.between(0, 1))
        .groupBy(join_key)
        .agg(F.avg(label).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled_df = docs.select(join_key, text_or_empty(text_col).alias("text")).join(
        F.broadcast(sampled_labels_df), "id"
    )
    sample_df = labelled_df.groupBy("id", "label").agg(F.min("text").alias("text"))
    examples = collect_examples(sample_df, term_features)
    if not examples:
        return KnnQualityModel(
            np.zeros((_N_FEATURES, 0)), np.zeros((0, 0)), np.zeros(0)
        )
    projection = _fit_svd_projection(examples, n_dimensions)
    vectors = np.concatenate(
        [_normalise_rows(batch @ projection) for batch in _iter_dense_batches(examples)]
    )
    return KnnQualityModel(
        projection, vectors, np.array([example.label for example in examples])
    )


def classify(
    docs: DataFrame,
    model: KnnQualityModel,
    n_neighbours: int = 9,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score depends only on the text. Neighbours tied with the k-th are included, and those with
    non-positive cosine similarity are ignored. A text that is null or has no words scores 0. Any
    other text with no eligible neighbours gets the mean label, or 0.5 if the model has no labels.
    No shuffle is required.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = batched((text.as_py() for text in texts), _TEXTS_PER_BATCH)
        scores = (broadcast_model.value.score(batch, n_neighbours) for batch in batches)
        return pa.array(chain.from_iterable(scores), pa.float64())

    return with_derived_columns(
        docs,
        score_texts(text_or_empty(text_col)),
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )


def _hash_terms(data: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, data.split()), np.int64)


def _gap_histogram(terms: np.ndarray) -> np.ndarray:
    """Bin terms by the bit length of the gap since their previous occurrence, or 0 if none."""
    order = np.argsort(terms, kind="stable")
    gaps = np.diff(order)[np.diff(terms[order]) == 0]
    counts = np.bincount(np.frexp(gaps)[1], minlength=_GAP_SLOTS)
    counts[0] = len(terms) - len(gaps)
    return counts


def _fit_svd_projection(
    examples: Sequence[SparseExample], n_dimensions: int
) -> np.ndarray:
    """Fit a randomised truncated SVD (Halko et al., 2011), one batch of rows at a time."""
    doc_frequencies = sum(
        (batch > 0).sum(axis=0) for batch in _iter_dense_batches(examples)
    )
    idf = (1 + np.log((1 + len(examples)) / (1 + doc_frequencies))).astype(np.float32)

    def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
        tfidf_batches = (
            _normalise_rows(batch * idf) for batch in _iter_dense_batches(examples)
        )
        return sum(batch.T @ (batch @ basis) for batch in tfidf_batches)

    shape = (_N_FEATURES, n_dimensions + _SPARE_DIMENSIONS)
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(multiply_by_covariance(basis)).Q
    eigenvectors = np.linalg.eigh(basis.T @ multiply_by_covariance(basis)).eigenvectors
    top_eigenvectors = eigenvectors[:, -min(n_dimensions, len(examples)) :]
    return (idf[:, None] * (basis @ top_eigenvectors)).astype(float)


def _iter_dense_batches(examples: Sequence[SparseExample]) -> Iterator[np.ndarray]:
    return (
        to_dense_matrix(batch, _N_FEATURES)
        for batch in batched(examples, _TEXTS_PER_BATCH)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
