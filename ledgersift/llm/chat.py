"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` followed by a newline. The
content is the turn's parts joined by newlines, with text inlined and each attachment replaced by a
placeholder such as ``<|image|>``. Every special token begins with ``<|``, which is escaped in all
roles and text, so a message cannot terminate its own turn or impersonate another role.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.columns import holds
from ledgersift.llm.columns import bind_once

# Special tokens that delimit a turn.
TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"

PART_TYPES = ("text", "image", "audio", "document")

# The fields of a content part. Those that do not apply to its type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}
PART_SCHEMA = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in PART_FIELDS.items())}>"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part as text and estimates its token count.

    The rates describe the model's encoders. Override a ``visit_`` method to customise the estimate.
    """

    bytes_per_text_token: float = 4
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 1024
    # Fallback for an attachment whose size is missing or not positive.
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of ``type``, ``body`` and ``n_tokens``. A null type defaults to text."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        cases = [
            F.when(part_type == name, getattr(self, f"visit_{name}")(part))
            for name in PART_TYPES
        ]
        return F.coalesce(*cases, self.visit_unknown(part))

    def visit_text(self, part: Column) -> Column:
        """Escape the text and estimate its token count from its byte length."""
        body = escape(F.coalesce(part["text"], F.lit("")))
        return _build_rendered_part(
            "text", body, F.ceil(F.octet_length(body) / self.bytes_per_text_token)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image, counting one token per square patch, including partial patches."""
        patch_cols, patch_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.attachment("image", F.when(patch_cols > 0, patch_cols * patch_rows))

    def visit_audio(self, part: Column) -> Column:
        """Render audio with a token count proportional to its duration."""
        n_tokens = part["milliseconds"].cast("double") * self.tokens_per_second / 1000
        return self.attachment("audio", F.ceil(n_tokens))

    def visit_document(self, part: Column) -> Column:
        """Render a document with a token count proportional to its page count."""
        return self.attachment(
            "document", part["pages"].cast("bigint") * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """Render an unrecognised part as a placeholder, so its position and URI are preserved."""
        return self.attachment("unknown", F.lit(self.default_tokens))

    def attachment(self, part_type: str, n_tokens: Column) -> Column:
        """Render an attachment placeholder, using ``default_tokens`` unless the count is positive."""
        token_count = F.when(n_tokens > 0, n_tokens).otherwise(self.default_tokens)
        return _build_rendered_part(part_type, F.lit(f"<|{part_type}|>"), token_count)


def build_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part of the given type from a subset of ``PART_FIELDS``."""
    values = {"type": part_type, **fields}
    return F.struct(
        *(F.lit(values.get(n)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that is followed by zero or more backslashes and ``|``."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as one row per conversation.

    The result has ``conv_id``, ``segment``, ``n_turns``, the ``formatted`` text, and:

    - ``loss_spans``: ``start`` and ``length`` of each text part whose role is in ``loss_roles``;
    - ``attachments``: ``turn``, ``type``, ``uri``, ``start`` and ``n_tokens`` of each placeholder;
    - ``expanded_tokens``: the total token count of all parts after placeholders are expanded.

    Offsets are zero-based UTF-8 byte offsets, so extracting a span is linear in the span's length.

    Each output row must fit in one task. For unbounded conversations, set ``segment_turns`` to split
    them by turn number into segments that are formatted by separate tasks. Concatenating the
    segments in order gives the full text. If it is not set, ``segment`` is 0.

    Turns with a null turn number sort last, and go to the null segment when segmenting. Ties are
    broken by role and parts, and duplicate rows are kept as separate turns. A null role, text, part
    or parts array is treated as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    segment = (
        F.floor(F.col("turn") / segment_turns)
        if segment_turns
        else F.lit(0).cast("bigint")
    )
    segment_window = Window.partitionBy("conv_id", "segment")
    turn_window = segment_window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
    parts = (
        turns.select("conv_id", segment.alias("segment"), "turn", "role", "parts")
        .withColumn("turn_place", F.row_number().over(turn_window))
        .withColumn("n_parts", F.array_size("parts"))
        .select("*", F.posexplode_outer("parts").alias("part_place", "part"))
    )
    role = escape(F.coalesce("role", F.lit("")))
    header = F.concat(F.lit(TURN_START), role, F.lit(ROLE_END))
    prefix = F.when(F.col("part_place") > 0, "\n").otherwise(header)
    suffix = F.when(F.col("part_place") < F.col("n_parts") - 1, "").otherwise(TURN_END)
    rendered_parts = parts.withColumns(
        {"flat": visitor.visit(F.col("part")), "before": prefix}
    ).select(
        *("conv_id", "segment", "turn", "turn_place", "part_place"),
        *("flat.type", "flat.n_tokens", "part.uri"),
        holds(F.col("role").isin(*loss_roles)).alias("is_learned"),
        F.concat("before", "flat.body", suffix).alias("piece"),
        F.octet_length("before").alias("indent"),
        F.octet_length("flat.body").alias("length"),
    )
    offset_window = segment_window.orderBy("turn_place", "part_place")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.zeroifnull(F.sum(F.octet_length("piece")).over(offset_window)) + F.col(
        "indent"
    )
    is_text = F.col("type") == "text"
    return (
        rendered_parts.withColumn("start", start.cast("int"))
        .groupBy("conv_id", "segment")
        .agg(
            F.max("turn_place").cast("bigint").alias("n_turns"),
            F.concat_ws("", _collect_sorted(F.lit(True), "piece")["piece"]).alias(
                "formatted"
            ),
            _collect_sorted(is_text & F.col("is_learned"), "length").alias(
                "loss_spans"
            ),
            _collect_sorted(~is_text, "turn", "type", "uri", "n_tokens").alias(
                "attachments"
            ),
            F.sum("n_tokens").alias("expanded_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``content``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1)
        )
        content = F.substring_index(turn, ROLE_END, -1)
        return F.struct(
            unescape(role).alias("role"), unescape(content).alias("content")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                F.substring(text_bytes, span["start"] + 1, span["length"]).cast(
                    "string"
                )
            )

        return F.transform(loss_spans, extract_span)

    return bind_once(formatted.cast("binary"), extract_spans)


def compute_audit_digests(conversations: DataFrame) -> DataFrame:
    """Compute audit digests of formatted conversations as a trainer would parse them.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the text of all loss spans, joined without a separator.
    """
    formatted = F.col("formatted")
    parsed = conversations.withColumns(
        {
            "turns": parse_turns(formatted),
            "learned": F.concat_ws(
                "", extract_loss_texts(formatted, F.col("loss_spans"))
            ),
        }
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["content"], newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        F.size("attachments").cast("bigint").alias("n_attachments"),
        "expanded_tokens",
    )


def _build_rendered_part(part_type: str, body: Column, n_tokens: Column) -> Column:
    token_count = n_tokens.cast("bigint").alias("n_tokens")
    return F.struct(F.lit(part_type).alias("type"), body.alias("body"), token_count)


def _collect_sorted(condition: Column, *fields: str) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.struct("start", *fields))))
