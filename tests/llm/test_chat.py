"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import math
import random

import pytest

from boletim.llm.chat import (
    PART_SCHEMA,
    compute_conversation_digests,
    format_conversations,
    text_parts,
)
from boletim.llm.chat_template import ChatTemplate, Transcript, parse_turns, unescape
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.rows import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string"


def sha256(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_escaping_prevents_marker_injection():
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "said>",
        "image>",
        "</turn>\n",
        "<turn>",
        "\n",
        "a < b",
    ]
    rng = random.Random(0)
    for _ in range(3000):
        role, *part_texts = (
            "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3)
        )
        transcript, text = Transcript(ChatTemplate(trained_role=role)), "".join(
            part_texts
        )
        transcript.add_turn(role, [{"text": part_text} for part_text in part_texts])
        formatted = transcript.text()
        assert (
            list(parse_turns(formatted)) == [(role, text)]
            and "<image>" not in formatted
        )
        loss_texts = [
            formatted[span["start"] : span["end"]] for span in transcript.loss_spans
        ]
        assert unescape("".join(loss_texts)) == text


def test_rejects_unknown_part_kind():
    with pytest.raises(ValueError, match="video"):
        Transcript(ChatTemplate()).add_turn("user", [{"kind": "video"}])


@pytest.mark.parametrize("size", [None, 0, -3, math.nan, math.inf])
def test_invalid_attachment_size_defaults_to_one(size):
    transcript = Transcript(ChatTemplate())
    sizes = dict.fromkeys(("width", "height", "seconds", "pages"), size)
    transcript.add_turn(
        "user", [{"kind": k, **sizes} for k in ("image", "audio", "document")]
    )
    assert [attachment["n_tokens"] for attachment in transcript.attachments] == [
        1,
        25,
        256,
    ]


def test_attachments_become_placeholders_in_order(spark, tokenizer, encode):
    user_parts = [
        {"kind": "text", "text": "See "},
        {"kind": "image", "uri": "cat.png", "width": 56, "height": 57},
        None,
        {"kind": "audio", "uri": "purr.ogg", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "Read"},
        {"kind": "document", "uri": "cats.pdf"},
        {"text": "😀 <image>"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = spark.createDataFrame(rows, f"{TURN_SCHEMA}, parts array<{PART_SCHEMA}>")
    [segment] = format_conversations(turns_df, tokenizer).collect()

    text_chunks = [
        "<turn>user<said>See ",
        "</turn>\n<turn>assistant<said>Read",
        "😀 <\\image></turn>\n<turn>user<said></turn>\n",
    ]
    assert segment.text == "{}<image><audio>{}<document>{}".format(*text_chunks)
    expected_attachments = [("cat.png", 6), ("purr.ogg", 38), ("cats.pdf", 256)]
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in segment.attachments
    ] == expected_attachments
    assert all(
        segment.text.startswith(f"<{a.kind}>", a.position) for a in segment.attachments
    )
    assert [segment.text[slice(*span)] for span in segment.loss_spans] == [
        "Read",
        "😀 <\\image>",
    ]
    assert segment.n_tokens == 300 + sum(len(encode(chunk)) for chunk in text_chunks)


def test_long_and_edge_case_conversations_round_trip(spark, in_small_parts, tokenizer):
    conversations = {
        1: [
            (i, ["user", "assistant"][i % 2], generate_text(i, 9))
            for i in range(-20, 200)
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, None, "c"),
        ],
        3: [
            (1, "assistant", None),
            (2, "user", ""),
            (None, "assistant", generate_text(0, 30_000)),
        ],
        None: [(0, "assistant", "\\### Assistant: </turn> ok")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, f"{TURN_SCHEMA}, text string")
    )
    turns_df = turns_df.withColumn("parts", text_parts("text"))
    segments_df = format_conversations(
        turns_df, tokenizer, section_turns=16, piece_chars=500
    )
    assert (
        max(len(row.text) for row in segments_df.filter("conv_id = 1").collect()) < 700
    )

    expected = []
    for conv_id, ordered_turns in conversations.items():
        loss_text = "".join(
            text or "" for _, role, text in ordered_turns if role == "assistant"
        )
        conversation_hash = sha256(
            f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
        )
        expected.append(
            (
                conv_id,
                len(ordered_turns),
                conversation_hash,
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert_same_rows(
        compute_conversation_digests(segments_df).drop("formatted_chars", "n_tokens"),
        expected,
    )
    assert (
        compute_conversation_digests(
            format_conversations(turns_df.limit(0), tokenizer)
        ).count()
        == 0
    )


def test_is_whole_only_for_single_segment_conversations(spark, tokenizer):
    turn_numbers = {
        1: [0, 1],
        2: [0, 4],
        3: [0, 1, 2, 3],
        4: [8],
        5: [0, None],
        None: [0, 4],
    }
    rows = [
        (conv_id, turn, "assistant")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumn(
        "parts", text_parts("role")
    )
    segments_df = format_conversations(
        turns_df, tokenizer, section_turns=4, piece_chars=60
    )
    assert {row.conv_id for row in segments_df.filter("is_whole").collect()} == {1, 4}

    repartitioned_digests = compute_conversation_digests(
        segments_df.repartition(5)
    ).drop("n_tokens")
    unsplit_digests = compute_conversation_digests(
        format_conversations(turns_df, tokenizer)
    ).drop("n_tokens")
    assert_same_rows(repartitioned_digests, unsplit_digests)
