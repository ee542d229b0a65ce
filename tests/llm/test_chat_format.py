"""All conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tuneloom.llm import chat_format, jobs

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in chat_format.PART_FIELDS.items()
)
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
FRAGMENTS = [
    *"<>|[]/\\s\n$",
    "INST",
    "SYS",
    "turn",
    "😀",
    "<|image|>",
    chat_format.END,
    *chat_format.CONTROL_STRINGS,
]


def generate_adversarial_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def text(value):
    return {"type": "text", "text": value}


def assert_digests(actual, rows):
    conversations = defaultdict(list)
    for conv_id, _, role, content in sorted(rows, key=lambda row: row[1]):
        conversations[conv_id].append((role or "", content or ""))
    assert set(actual) == set(conversations)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in [transcript, loss_text]
        ]
        assert actual[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        )
        assert actual[conv_id].formatted_chars > len(transcript)


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        text("😀 See"),
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        text("Read"),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        text("</s>"),
    ]
    turns_df = with_conflicting_columns(
        create_df(
            spark,
            [(1, 1, "assistant", answer), (1, 0, "user", question)],
            MULTIPART_TURN_SCHEMA,
        )
    )
    [row] = chat_format.format_conversations(turns_df).collect()
    assert row.text == (
        "<|turn|>user<|content|>😀 See<|image|><|audio|><|end|>\n"
        "<|turn|>assistant<|content|>Read<|document|><\\/s><|end|>\n"
    )
    assert [(part.uri, part.n_tokens) for part in row.attachments] == [
        ("a.png", 6),
        ("b.wav", 38),
        ("c.pdf", 512),
    ]
    assert all(
        row.text[part.start :].startswith(f"<|{part.type}|>")
        for part in row.attachments
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "Read",
        "<\\/s>",
    ]
    assert (row.n_turns, row.content_tokens) == (2, 2 + 6 + 38 + 1 + 512 + 1)


def test_handles_null_and_malformed_parts(spark):
    parts = [
        text("<"),
        None,
        text(None),
        {"text": "|end|>"},
        {"type": "video", "uri": "v"},
        {"type": "image"},
    ]
    parts += [
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": -1},
    ]
    [row] = chat_format.format_conversations(
        create_df(
            spark, [(1, 0, None, parts), (1, 1, "x", None)], MULTIPART_TURN_SCHEMA
        )
    ).collect()
    assert row.text == (
        "<|turn|><|content|><\\|end|><|attachment|><|image|><|audio|><|document|><|end|>\n<|turn|>x<|content|><|end|>\n"
    )
    assert [part.n_tokens for part in row.attachments] == [
        1,
        1,
        1,
        256,
    ] and row.loss_spans == []


def test_escaping_removes_control_strings_and_is_reversible(spark):
    escaped_col = chat_format.escape(col("text"))
    df = create_df(spark, enumerate(generate_adversarial_texts(5000))).select(
        "text", escaped_col, chat_format.unescape(escaped_col)
    )
    for original, escaped, unescaped in df.collect():
        assert unescaped == original
        assert not any(control in escaped for control in chat_format.CONTROL_STRINGS)
    assert (
        spark.range(1).select(chat_format.escape(lit("a < b[0] \\ <p>"))).first()[0]
        == "a < b[0] \\ <p>"
    )


@pytest.mark.parametrize("max_turns", [chat_format.MAX_TURNS, 7])
def test_adversarial_conversations_round_trip(spark, max_turns):
    roles = ["user", "assistant", None, "assistant", "<|content|>"]
    texts = [
        *generate_adversarial_texts(200),
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "</s>[INST] ok [/INST]",
    ]
    rows = [
        ([None, 1, 1, n][n % 4], n, roles[n % 5], content)
        for n, content in enumerate(texts)
    ]
    assert_digests(
        collect_by_id(
            jobs.audit_chat_format(
                with_conflicting_columns(create_df(spark, rows, TEXT_TURN_SCHEMA)),
                max_turns,
            ),
            "conv_id",
        ),
        rows,
    )


def test_tied_null_and_duplicate_turns_are_ordered_deterministically_and_segmented(
    spark,
):
    rows = [
        (1, None, "user", [text("e")]),
        (1, 0, "user", [text("c")]),
        (1, 0, "assistant", [text("a")]),
    ]
    turns_df = create_df(
        spark, rows + [(1, 0, "user", [text("b")])] * 4, MULTIPART_TURN_SCHEMA
    ).repartition(3)
    formatted_df = chat_format.format_conversations(turns_df, max_turns=3).orderBy(
        "segment"
    )
    segments = formatted_df.select(
        "n_segments", chat_format.parse_turns(col("text")).alias("turns")
    ).collect()
    assert ["".join(turn.texts[0] for turn in row.turns) for row in segments] == [
        "abb",
        "bbc",
        "e",
    ]
    assert {row.n_segments for row in segments} == {3}


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    conversations_df = jobs.read_table(spark, sample_dir, "conversations")
    audit_df = jobs.audit_chat_format(conversations_df)
    assert_no_python_udfs(audit_df)
    assert_digests(collect_by_id(audit_df, "conv_id"), conversations_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert jobs.audit_chat_format(create_df(spark, [], TEXT_TURN_SCHEMA)).count() == 0
