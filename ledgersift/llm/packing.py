"""Pack tokenised documents into fixed-length sequences with little padding.

Documents are first split only where they exceed the context window, giving full sequences and one
shorter piece. ``packing_plan`` builds packing patterns from the length histogram of those pieces.
The patterns are expanded into slots, and the n-th piece of each length fills its n-th slot.

Some corpora have no efficient plan, for example when every text is just over half a window. In that
case, the pieces of underfilled sequences are concatenated and split at window boundaries instead.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.columns import named
from ledgersift.llm.columns import text_or_empty
from ledgersift.llm.numbering import numbered, with_exclusive_prefix_sum
from ledgersift.llm.packing_plan import Pattern, plan_patterns
from ledgersift.llm.tasks import Batches, map_batches, stage_large, slice_text_batches
from ledgersift.llm.tokens import ID_TYPE, worker_encoder
from ledgersift.operators.skew import join_lookup
from ledgersift.session import get_shuffle_partitions
from ledgersift.sources.folders import stage, stage_with_metrics

# Each pattern's sequences are expanded in runs of this size, to spread the work across tasks.
_SEQUENCES_PER_RUN = 1000

# The piece metadata stored in each sequence entry, in sort key order.
_ENTRY_FIELDS = ("rank", "start", "length", "piece")


@dataclass(frozen=True)
class PackingSettings:
    """Settings for the sequence format and the size of the least-squares packing problem."""

    # Maximum tokens per sequence, and the end-of-document token id.
    window: int = 2048
    end_id: int = 1
    # Maximum pieces per fitted pattern.
    depth: int = 3
    # Lengths are rounded up to one of this many size classes. With a window of 2048, this wastes
    # 3.5 tokens per document but reduces the number of patterns from 350,000 to 5,590.
    max_classes: int = 256
    # Maximum padding fraction across all sequences, excluding one. Pieces are split in two to stay
    # within the limit, so a value of 1 never splits a document that fits in a window.
    max_padding: float = 0.02

    @property
    def n_classes(self) -> int:
        """The number of size classes, which is also the class of a full-window piece."""
        return min(self.max_classes, self.window)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    settings: PackingSettings = PackingSettings(),
    order: Sequence[Column] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its position in a sequence.

    The columns are ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` (from 0) and ``offset`` in the sequence.
    ``tokenizer_file`` is read once and broadcast to the executors.

    Sequences are ordered by ``order``, then document id: each pattern is spread evenly over the
    corpus, and sequences are numbered by their earliest piece. Curriculum order is therefore
    preserved to the extent that the length distribution is stable.

    A null or empty text yields only the end token. Every row is packed, even with a null or
    duplicate id. Special tokens in the text are encoded as their ids. Other columns are ignored.
    """
    return place(
        tokenize(docs, tokenizer_file, settings, order, id_col, text_col), settings
    )


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    settings: PackingSettings = PackingSettings(),
    order: Sequence[Column] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents into staged pieces, each with a ``piece`` id and a ``rank`` sort key."""
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    doc_id = named(id_col)
    sort_keys = (
        key.alias(f"key_{n}")
        for n, key in enumerate([*order, doc_id, F.xxhash64(text)])
    )
    texts = docs.select(
        doc_id.alias("doc_id"), F.struct(*sort_keys).alias("rank"), text.alias("text")
    )
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    pieces = map_batches(
        texts,
        partial(_cut, definition=definition, settings=settings),
        f"{passthrough_schema}, start bigint, length bigint, ids binary, doc_tokens bigint",
    )
    pieces, _ = stage_large(
        pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    return pieces


def place(
    pieces: DataFrame,
    settings: PackingSettings = PackingSettings(),
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Assign pieces to sequences. If given, ``digest`` replaces ``ids`` before the shuffle."""
    n_tokens = F.aggregate(
        "entries.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    sequences, totals = stage_with_metrics(
        _assign_to_sequences(pieces, settings).withColumn("n_tokens", n_tokens),
        "sequences",
        sequences=F.count("*"),
        pieces=F.zeroifnull(F.sum(F.size("entries"))),
        tokens=F.zeroifnull(F.sum("n_tokens")),
    )
    min_tokens = (1 - settings.max_padding) * settings.window
    if totals["tokens"] < min_tokens * (totals["sequences"] - 1):
        is_underfilled = F.col("n_tokens") < min_tokens
        repacked, splits = _concatenate_and_chunk(
            sequences.filter(is_underfilled), settings.window
        )
        sequences = (
            sequences.filter(~is_underfilled).select("entries").unionByName(repacked)
        )
        pieces = _split_pieces(
            join_lookup(pieces, splits, ["piece"], "left", totals["pieces"])
        )
    if digest:
        pieces = pieces.withColumn("ids", digest(F.col("ids")))
    placed = pieces.join(
        _compute_placements(sequences.select("entries")), ["piece", "start"]
    )
    return placed.select(*pieces.drop("piece", "rank").columns, "sequence_id", "offset")


def assemble_sequences(
    pieces: DataFrame, window: int = PackingSettings.window, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, padded ``ids``, ``doc_ids`` and ``lengths``.

    The lengths give the document boundaries for attention masking. A sequence is padded to
    ``window`` unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    n_tokens = F.sum("length")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), (padded_length * ID_TYPE.itemsize).alias("n_bytes"))
        .select(
            "sequence_id",
            F.rpad(token_ids, F.col("n_bytes"), padding).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _cut(batches: Batches, definition: Broadcast, settings: PackingSettings) -> Batches:
    encoder = worker_encoder(definition.value)
    itemsize = ID_TYPE.itemsize
    end_token = np.array(settings.end_id, ID_TYPE).tobytes()
    for batch in slice_text_batches(batches):
        pieces = []
        for row, encoded in enumerate(
            encoder.encode(batch["text"].cast(pa.binary()).to_pylist())
        ):
            ids = encoded + end_token
            for start in range(0, len(ids), settings.window * itemsize):
                piece = ids[start : start + settings.window * itemsize]
                pieces.append(
                    (
                        row,
                        start // itemsize,
                        len(piece) // itemsize,
                        piece,
                        len(ids) // itemsize,
                    )
                )
        row_indices, *columns = map(pa.array, zip(*pieces))
        passthrough = batch.drop_columns(["text"]).take(row_indices)
        names = [*passthrough.column_names, "start", "length", "ids", "doc_tokens"]
        yield pa.record_batch([*passthrough.columns, *columns], names)


def _assign_to_sequences(pieces: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return the ``entries`` of each planned sequence, without shuffling token ids."""
    size_class = F.ceil(F.col("length") * settings.n_classes / settings.window)
    entries = pieces.select(
        size_class.alias("size_class"), F.struct(*_ENTRY_FIELDS).alias("entry")
    )
    fills_window = F.col("size_class") == settings.n_classes
    short_entries = entries.filter(~fills_window)
    histogram = np.zeros(settings.n_classes + 1, np.int64)
    for class_index, n_pieces in short_entries.groupBy("size_class").count().collect():
        histogram[class_index] = n_pieces
    slots = _expand_plan_slots(
        pieces.sparkSession, plan_patterns(histogram, settings.depth)
    )

    # Each size class has as many slots as pieces, so the global row number works as the join key.
    slots = numbered(slots, "number", "size_class", "progress", "pattern")
    assigned = numbered(short_entries, "number", "size_class", "entry").join(
        slots, "number"
    )
    full_sequences = entries.filter(fills_window).select(
        F.array("entry").alias("entries")
    )
    return _collect_entries(assigned, "pattern", "copy").unionByName(full_sequences)


def _concatenate_and_chunk(
    sequences: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pieces repacked into full sequences, and the split points (``piece``, ``head``)."""
    entries = sequences.select(F.inline("entries"))
    positioned = with_exclusive_prefix_sum(
        entries, "before", F.col("length"), *_ENTRY_FIELDS
    )
    positioned = stage(
        positioned.withColumn("head", window - F.col("before") % window), "laid"
    )
    parts = _split_pieces(
        positioned.withColumn("origin", F.col("before") - F.col("start"))
    ).select(
        F.struct(*_ENTRY_FIELDS).alias("entry"),
        F.expr(f"(origin + start) div {window}").alias("number"),
    )
    splits = positioned.filter(F.col("head") < F.col("length")).select("piece", "head")
    return _collect_entries(parts, "number"), splits


def _split_pieces(pieces: DataFrame) -> DataFrame:
    """Split each piece longer than ``head`` at that offset, slicing ``ids`` too if present."""
    length, offset = F.col("length"), F.col("skip")
    head, zero = F.least("head", length), F.lit(0)
    offsets = F.when(head < length, F.array(zero, head)).otherwise(F.array(zero))
    part_length = F.when(offset == 0, head).otherwise(length - offset)
    updates = {"start": F.col("start") + offset, "length": part_length}
    if "ids" in pieces.columns:
        updates["ids"] = F.substring(
            "ids", offset * ID_TYPE.itemsize + 1, part_length * ID_TYPE.itemsize
        )
    return (
        pieces.withColumn("skip", F.explode(offsets))
        .withColumns(updates)
        .drop("head", "skip")
    )


def _collect_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_list("entry")).alias("entries")
    return entries.groupBy(*group_cols).agg(sorted_entries).select("entries")


def _compute_placements(sequences: DataFrame) -> DataFrame:
    """Compute each entry's ``sequence_id`` and ``offset``, keyed by ``piece`` and ``start``."""
    offsets = F.aggregate(
        "entries.length",
        F.array(F.lit(0)).cast("array<bigint>"),
        lambda acc, length: F.array_append(acc, F.element_at(acc, -1) + length),
    )
    return (
        numbered(sequences, "sequence_id", "entries")
        .withColumn("offsets", offsets)
        .select(
            "sequence_id", "offsets", F.posexplode("entries").alias("slot", "entry")
        )
        .withColumn("offset", F.get("offsets", "slot"))
        .select("entry.piece", "entry.start", "sequence_id", "offset")
    )


def _expand_plan_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Return one row per slot of each pattern copy. ``progress`` spaces copies from 0 to 1."""
    size_classes = pa.array(list(plan), pa.list_(pa.int64()))
    counts = pa.array(list(plan.values()), pa.int64())
    table = pa.table(
        {"pattern": np.arange(len(plan)), "size_classes": size_classes, "times": counts}
    )
    run_start = F.col("first")
    last_copy = F.col("times") - 1
    run_starts = F.sequence(F.lit(0), last_copy, F.lit(_SEQUENCES_PER_RUN))
    copies = F.sequence(
        run_start, F.least(run_start + _SEQUENCES_PER_RUN - 1, last_copy)
    )
    return (
        spark.createDataFrame(table)
        .withColumn("first", F.explode(run_starts))
        .repartition(get_shuffle_partitions(spark), "pattern", "first")
        .withColumn("copy", F.explode(copies))
        .withColumn("progress", (F.col("copy") + 0.5) / F.col("times"))
        .select(
            "pattern", "copy", "progress", F.explode("size_classes").alias("size_class")
        )
    )
