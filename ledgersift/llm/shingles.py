"""Compute TF-IDF weighted word shingles for each distinct text, using exact document frequencies.

A corpus has about as many distinct shingles as words, so one row per shingle would be many times
its size. Instead, texts are partitioned into blocks. Each block sends its sorted shingles, one
array per hash range, to the task that aggregates that range, and receives only the counts, in the
same order. No ids are exchanged, and a shingle found in every text costs at most one entry per
block.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from ledgersift.llm.tasks import (
    Batches,
    map_batches,
    find_run_boundaries,
    slice_text_batches,
)
from ledgersift.session import TuningParameter, get_shuffle_partitions

# Target bytes of text per block. A task needs about ten times as much memory.
BLOCK_BYTES = TuningParameter("spark.ledgersift.shingleBlockBytes", 8 * 2**20)

# Fixed overhead of each text in a block, regardless of its length.
_BYTES_PER_TEXT = 100

_KEY_SCHEMA = "key struct<high: bigint, low: bigint>"
_DOC_FREQUENCY_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "range": pa.int32(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)


def hash_words(text: str) -> np.ndarray:
    """Return the hash of each lowercased word."""
    return np.fromiter(map(xxh32_intdigest, text.lower().encode().split()), np.uint32)


def count_shingles(
    hashed_texts: Iterable[np.ndarray], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct shingles and their counts for each text's word hashes.

    A text with fewer than ``width`` words produces a single shingle.
    """
    coefficients = (
        np.random.default_rng(0).integers(2**64, size=width, dtype=np.uint64) | 1
    )
    for words in hashed_texts:
        padded = (
            words if len(words) >= width else np.pad(words, (0, width - len(words)))
        )
        yield np.unique(
            np.correlate(padded.astype(np.uint64), coefficients), return_counts=True
        )


def inverse_frequency(
    frequencies: np.ndarray, n_texts: int, floor: float
) -> np.ndarray:
    """Return the log IDF, scaled from 1 for a shingle in one text to ``floor`` for one in all."""
    return 1 - (1 - floor) * np.log(frequencies) / np.log(max(n_texts, 2))


def compute_weighted_shingles(
    texts_df: DataFrame,
    n_texts: int,
    n_bytes: int,
    width: int,
    idf_floor: float,
    min_shared: float,
) -> DataFrame:
    """Compute ``shingles`` and ``weights`` for each distinct row of ``key`` and ``text``.

    Keys are fingerprints; ``n_texts`` and ``n_bytes`` are the count and size of the distinct texts.
    Shingles and weights are uint64 and float32 arrays serialised as bytes. ``total`` is the sum of
    a text's weights, ``shared`` is the sum for shingles that also occur in other texts, and
    ``rarity`` is the mean IDF of all its shingles. Texts with ``shared / total`` below
    ``min_shared`` are dropped.
    """
    spark = texts_df.sparkSession
    n_full_blocks = (n_bytes + n_texts * _BYTES_PER_TEXT) // BLOCK_BYTES.of(spark)
    n_blocks = max(n_full_blocks + 1, get_shuffle_partitions(spark))

    def repartition_by_id(df: DataFrame, partition_col: str) -> DataFrame:
        return df.repartitionById(n_blocks, partition_col)

    grouped_blocks = (
        map_batches(
            texts_df.select("key", "text"),
            _hash_distinct_texts,
            f"{_KEY_SCHEMA}, words binary",
        )
        .withColumn("block", F.pmod("key.high", F.lit(n_blocks)).cast("int"))
        .transform(repartition_by_id, "block")
        .dropDuplicates(["block", "key"])
        .groupBy("block")
    )
    doc_frequencies_df = (
        grouped_blocks.applyInArrow(
            lambda block: _count_doc_frequencies(block, width, n_ranges=n_blocks),
            "block int, range int, shingles binary, counts binary",
        )
        .transform(repartition_by_id, "range")
        .groupBy("range")
        .applyInArrow(_merge_doc_frequencies, "block int, range int, counts binary")
        .transform(repartition_by_id, "block")
    )
    idf = partial(inverse_frequency, n_texts=n_texts, floor=idf_floor)
    return grouped_blocks.cogroup(doc_frequencies_df.groupBy("block")).applyInArrow(
        lambda block, doc_frequencies: _compute_block_weights(
            block, doc_frequencies, width, idf, min_shared
        ),
        f"{_KEY_SCHEMA}, shingles binary, weights binary, total double, shared double, rarity double",
    )


def _hash_distinct_texts(batches: Batches) -> Batches:
    """Hash the words of each text, deduplicating by key within the partition."""
    seen_keys = set()
    for batch in slice_text_batches(batches):
        indices = []
        for index, key in enumerate(
            zip(*(field.to_pylist() for field in batch["key"].flatten()))
        ):
            if key not in seen_keys:
                seen_keys.add(key)
                indices.append(index)
        new_rows = batch.take(pa.array(indices, pa.int64()))
        word_hashes = [
            hash_words(text).tobytes() for text in new_rows["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"key": new_rows["key"], "words": pa.array(word_hashes, pa.binary())}
        )


def _count_doc_frequencies(block: pa.Table, width: int, n_ranges: int) -> pa.Table:
    """Return a block's shingles and their local document frequencies, one row per hash range."""
    all_shingles = np.concatenate(
        [shingles for shingles, _ in _count_block_shingles(block, width)]
    )
    distinct_shingles, counts = np.unique(all_shingles, return_counts=True)
    range_ids = (distinct_shingles >> 32) * n_ranges >> 32
    block_id = block["block"][0].as_py()
    rows = [
        (
            block_id,
            int(range_ids[a]),
            _encode_byte_planes(distinct_shingles[a:b]),
            _encode_byte_planes(counts[a:b]),
        )
        for a, b in pairwise(find_run_boundaries(range_ids))
    ]
    return pa.table(list(map(list, zip(*rows))), _DOC_FREQUENCY_SCHEMA)


def _merge_doc_frequencies(tallies: pa.Table) -> pa.Table:
    """Replace each block's partial counts for one hash range with the totals across all blocks."""
    shingles = list(map(_decode_byte_planes, tallies["shingles"].to_pylist()))
    _, inverse_indices = np.unique(np.concatenate(shingles), return_inverse=True)
    totals = np.bincount(inverse_indices, _decode_counts(tallies)).astype(np.uint64)[
        inverse_indices
    ]
    encoded_totals = pa.array(
        map(_encode_byte_planes, _split_like(totals, shingles)), pa.binary()
    )
    return tallies.select(["block", "range"]).append_column("counts", encoded_totals)


def _compute_block_weights(
    block: pa.Table,
    doc_frequencies: pa.Table,
    width: int,
    idf: partial,
    min_shared: float,
) -> pa.Table:
    shingles, counts = zip(*_count_block_shingles(block, width))
    _, inverse_indices = np.unique(np.concatenate(shingles), return_inverse=True)
    frequencies = _decode_counts(doc_frequencies.sort_by("range"))[inverse_indices]
    weights = (np.concatenate(counts) * idf(frequencies)).astype(np.float32)
    text_indices = np.repeat(np.arange(len(shingles)), list(map(len, shingles)))
    total, shared = (
        np.bincount(text_indices, w) for w in (weights, weights * (frequencies > 1))
    )
    mean_idf = total / np.bincount(text_indices, np.concatenate(counts))
    selected, weights = np.flatnonzero(shared / total >= min_shared), _split_like(
        weights, shingles
    )
    return pa.table(
        {
            "key": block["key"].take(selected),
            "shingles": pa.array(
                [shingles[index].tobytes() for index in selected], pa.binary()
            ),
            "weights": pa.array(
                [weights[index].tobytes() for index in selected], pa.binary()
            ),
            "total": total[selected],
            "shared": shared[selected],
            "rarity": mean_idf[selected],
        }
    )


def _count_block_shingles(
    block: pa.Table, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return count_shingles(
        (np.frombuffer(w, np.uint32) for w in block["words"].to_pylist()), width
    )


def _decode_counts(tallies: pa.Table) -> np.ndarray:
    return np.concatenate(
        list(map(_decode_byte_planes, tallies["counts"].to_pylist()))
    ).astype(float)


def _split_like(values: np.ndarray, arrays: Iterable[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum(list(map(len, arrays)))[:-1])


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Serialise 64-bit values grouped by byte position, which improves compression."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.ravel().view(np.uint64)
