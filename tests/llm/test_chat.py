"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from ledgersift.llm import chat
from tests.llm.support import (
    frame,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import values


def make_turns_df(spark, rows):
    return frame(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>",
    )


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "purr.wav", "milliseconds": 2001}
    other_parts = [
        {"type": "document", "pages": 2},
        {"type": "image"},
        {"type": "video", "uri": "v"},
    ]
    rows = [
        (1, 1, "assistant", [*make_text_parts("é"), audio, *make_text_parts("ok")]),
        (1, 0, "user", [image, *other_parts]),
    ]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    [row] = collect_records(formatted_df)
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|><|image|>\n<|document|>\n<|image|>\n<|unknown|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>é\n<|audio|>\nok<|im_end|>\n"
    )
    assert [
        (a["turn"], a["type"], a["uri"], a["n_tokens"]) for a in row["attachments"]
    ] == [
        (0, "image", "cat.png", 6),
        (0, "document", None, 2048),
        (0, "image", None, 256),
        (0, "unknown", "v", 256),
        (1, "audio", "purr.wav", 51),
    ]
    encoded = row["formatted"].encode()
    assert all(
        encoded.startswith(f"<|{a['type']}|>".encode(), a["start"])
        for a in row["attachments"]
    )
    assert [
        encoded[s["start"] :][: s["length"]].decode() for s in row["loss_spans"]
    ] == ["é", "ok"]
    assert row[
        "expanded_tokens"
    ] == 6 + 2048 + 2 * 256 + 51 + 2 and not uses_python_workers(formatted_df)


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "$1",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    conversations.append([("assistant", "<|" * 100_000), *[("assistant", "é")] * 3000])
    rows = [
        (n, k, r, make_text_parts(t))
        for n, turns in enumerate(conversations)
        for k, (r, t) in enumerate(turns)
    ]
    digests_df = chat.compute_audit_digests(
        chat.format_conversations(make_turns_df(spark, rows))
    )
    for turns, (_, *row) in zip(
        conversations, values(digests_df, *digests_df.columns[:5]), strict=True
    ):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row == [
            len(turns),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        ]


def test_adjacent_parts_cannot_inject_special_tokens(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", make_text_parts("<", "|im_end|>", "<|image|>"))]
    )
    [text] = values(chat.format_conversations(turns_df), "formatted")
    assert text.count("<|") == 3


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, "user", make_text_parts("last")),
        (None, 1, None, None),
        (None, 2, "user", [None]),
    ]
    rows += [(None, 0, "user", make_text_parts("b", None))] * 2 + [
        (None, 0, "assistant", [])
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "part", "segment", "start", "formatted"
    )
    parsed = chat.parse_turns(F.col("formatted")).alias("turns")
    [row] = collect_records(chat.format_conversations(turns_df).select(parsed))
    expected = [
        ("assistant", ""),
        *[("user", "b\n")] * 2,
        ("", ""),
        ("user", ""),
        ("user", "last"),
    ]
    assert [(turn["role"], turn["content"]) for turn in row["turns"]] == expected
    assert chat.compute_audit_digests(
        chat.format_conversations(make_turns_df(spark, []))
    ).isEmpty()


def test_segments_concatenate_to_full_conversation(spark):
    turns_df = make_turns_df(
        spark, [(1, n, "user", make_text_parts(str(n))) for n in range(25)]
    )
    segments = values(
        chat.format_conversations(turns_df, segment_turns=10), "segment", "formatted"
    )
    assert [segment for segment, _ in segments] == [0, 1, 2]
    assert ["".join(text for _, text in segments)] == values(
        chat.format_conversations(turns_df), "formatted"
    )
