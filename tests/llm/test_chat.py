"""Round-trip tests for conversation formatting. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from starledger.llm import chat
from starledger.runtime import create_literal_df
from tests.helpers import NO_BROADCAST, session_settings
from tests.llm import corpus


def create_turns_df(spark, rows):
    schema = f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}"
    return create_literal_df(spark, rows, schema)


def make_text_blocks(*texts):
    return [{"type": "text", "text": text} for text in texts]


def parse_formatted_chats(formatted_df):
    return formatted_df.withColumns(
        {
            "turns": chat.parse_turns("formatted"),
            "trained": chat.extract_loss_text("formatted", "loss_spans"),
        }
    ).orderBy("conv_id", "segment", "section")


def test_attachments_become_ordered_placeholders_excluded_from_loss(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "cats.pdf", "pages": 2}
    rows = [
        (
            1,
            1,
            "assistant",
            [
                *make_text_blocks("A 😀"),
                {"type": "image"},
                *make_text_blocks("<image/>"),
            ],
        ),
        (1, 0, "user", [image, *make_text_blocks("What?"), audio, document]),
    ]
    (row,) = parse_formatted_chats(
        chat.format_conversations(create_turns_df(spark, rows))
    ).collect()
    assert row.formatted == (
        "<turn>user<body><image/>What?<audio/><document/></turn>\n"
        "<turn>assistant<body>A 😀<image/>&lt;image/></turn>\n"
    )
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ] == [
        ("cat.png", 3),
        ("purr.wav", 38),
        ("cats.pdf", 512),
        (None, 1),
    ]
    assert all(
        row.formatted.startswith(f"<{x.type}/>", x.offset) for x in row.attachments
    )
    assert (row.attachment_tokens, row.trained) == (554, "A 😀<image/>")


def test_control_strings_round_trip_in_roles_texts_and_across_parts(spark):
    rng = random.Random(1)
    fragments = [*"</>&;😀\\", "turn", "tu", "rn>", "<body>", "</turn>\n", "lt", "amp"]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = [
        [
            (
                rng.choice(["assistant", make_text()]),
                [make_text(), make_text(), make_text()],
            )
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn, role, make_text_blocks(*texts))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, texts) in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = parse_formatted_chats(
        chat.format_conversations(create_turns_df(spark, rows))
    ).collect()
    for row, turns in zip(actual, conversations, strict=True):
        expected = [(role, "".join(texts)) for role, texts in turns]
        assert list(map(tuple, row.turns)) == expected
        assert row.trained == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_ordinary_brackets_and_ampersands_are_not_escaped(spark):
    text = "if a < b && c <div> R&D."
    assert spark.range(1).select(chat.escape(F.lit(text))).first()[0] == text


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 2, "assistant", make_text_blocks(long_text)),
        (None, 1, "user", make_text_blocks("b")),
        (None, 1, "user", make_text_blocks("a")),
        (None, 1, "user", make_text_blocks("a")),
        (None, None, None, None),
        (
            None,
            0,
            "assistant",
            [None, {"type": "video", "text": "v"}, *make_text_blocks(None)],
        ),
    ]
    turns_df = corpus.with_conflicting_columns(
        create_turns_df(spark, rows), "segment", "number", "text"
    )
    (row,) = parse_formatted_chats(chat.format_conversations(turns_df)).collect()
    assert [turn.role for turn in row.turns] == [
        "",
        "assistant",
        *["user"] * 3,
        "assistant",
    ]
    assert [turn.text for turn in row.turns] == ["", "v", "a", "a", "b", long_text]
    assert row.trained == "v" + long_text
    assert chat.format_conversations(turns_df.limit(0)).collect() == []


def test_segments_concatenate_to_full_conversation(spark):
    turns_df = spark.range(25).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role"
    )
    turns_df = turns_df.withColumn(
        "parts", chat.text_parts(turns_df.turn.cast("string"))
    )
    segments = parse_formatted_chats(
        chat.format_conversations(turns_df, turns_per_segment=10)
    ).collect()
    assert [len(row.turns) for row in segments] == [10, 10, 5]
    full_conversation = chat.format_conversations(turns_df).first()
    assert "".join(row.formatted for row in segments) == full_conversation.formatted


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_splits_duplicate_rows_and_tied_turn_numbers_into_sections(spark, settings):
    conversations = {
        None: [(turn, "user", f"q{i:02}") for turn in (0, 1) for i in range(20)],
        1: [(0, "user", "hi"), *[(1, "assistant", "again")] * 33, (2, "user", "stop")],
        2: [(None, "assistant", f"a{i:02}") for i in range(11)] + [(300, "user", "z")],
        3: [(0, "user", "just fits")] * 10,
    }
    rows = [
        (conv_id, turn, role, make_text_blocks(text))
        for conv_id, turns in conversations.items()
        for turn, role, text in turns
    ]
    random.Random(1).shuffle(rows)
    turns_df = corpus.with_conflicting_columns(
        create_turns_df(spark, rows), "section", "place", "count"
    )
    with session_settings(spark, settings):
        actual = parse_formatted_chats(
            chat.format_conversations(turns_df, rows_per_section=10)
        ).collect()
    assert [
        (row.conv_id, row.section, row.n_sections, len(row.turns)) for row in actual
    ] == [
        *[(None, section, 4, 10) for section in range(4)],
        *[(1, section, 4, size) for section, size in enumerate([10, 10, 10, 5])],
        *[(2, 0, 2, 10), (2, 1, 2, 1), (2, 0, 1, 1), (3, 0, 1, 10)],
    ]
    expected = [
        (role, text) for turns in conversations.values() for _, role, text in turns
    ]
    assert [tuple(turn) for row in actual for turn in row.turns] == expected
