"""Sparse feature vectors for collecting a bounded training sample to the driver."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.tasks import Batches, map_batches, slice_text_batches

_ENTRY_DTYPE = np.dtype([("place", np.uint16), ("value", np.float32)])


class SparseExample(NamedTuple):
    """A training example: its label and the indices and values of its non-zero features."""

    label: str | float
    places: np.ndarray
    values: np.ndarray


def collect_examples(
    sample_df: DataFrame, extract_features: Callable[[str], np.ndarray]
) -> list[SparseExample]:
    """Collect the distinct examples from a bounded DataFrame of ``label`` and ``text``.

    Features are extracted on the executors, so an example's size is bounded regardless of text
    length. Texts with no features are dropped. The result order is deterministic.
    """

    def encode_features(text: str) -> bytes:
        vector = extract_features(text)
        indices = np.flatnonzero(vector)
        return np.rec.fromarrays([indices, vector[indices]], _ENTRY_DTYPE).tobytes()

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            encoded = pa.array(
                map(encode_features, batch["text"].to_pylist()), pa.binary()
            )
            yield pa.record_batch({"entries": encoded, "label": batch["label"]})

    schema = (
        f"entries binary, label {sample_df.schema['label'].dataType.simpleString()}"
    )
    rows = map_batches(
        sample_df.select("label", "text"), encode_batches, schema
    ).collect()
    decoded = (
        (label, np.frombuffer(encoded, _ENTRY_DTYPE))
        for encoded, label in sorted(set(rows))
    )
    return [
        SparseExample(label, entries["place"], entries["value"])
        for label, entries in decoded
        if len(entries)
    ]


def to_dense_matrix(examples: Sequence[SparseExample], n_features: int) -> np.ndarray:
    """Convert sparse examples to a dense feature matrix with one row per example."""
    matrix = np.zeros((len(examples), n_features), np.float32)
    for row, example in zip(matrix, examples):
        row[example.places] = example.values
    return matrix
