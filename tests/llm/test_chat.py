"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from gustline.llm import chat
from tests.llm import corpus
from tests.llm.corpus import make_documents

SCHEMA = "conv_id long, turn long, role string, text string"


def make_messages(*contents: str) -> list[dict]:
    return [
        {"role": ("user", "assistant")[n % 2], "content": c}
        for n, c in enumerate(contents)
    ]


def extract_span_texts(template, conversation) -> tuple[bool, list[str], list[str]]:
    text, rewrites_history, spans = chat.locate_turns(template, conversation)
    assert (
        text
        == template(conversation)
        == "".join(text[span[0] : span[1]] for span in spans)
    )
    return (
        rewrites_history,
        [text[s[0] : s[1]] for s in spans],
        [text[s[2] : s[3]] for s in spans],
    )


def instruction_template(turns) -> str:
    role_formats = {"user": "[INST] {} [/INST]", "assistant": " {}</s>"}
    return "<s>" + "".join(
        role_formats[turn["role"]].format(turn["content"].strip()) for turn in turns
    )


def test_locates_turns_when_content_resembles_markup():
    assert extract_span_texts(
        instruction_template, make_messages("INST", " s> ", "")
    ) == (
        False,
        ["<s>[INST] INST [/INST]", " s></s>", "[INST]  [/INST]"],
        ["INST", "s>", ""],
    )


def test_detects_history_rewrite_and_locates_turns_when_reasoning_is_stripped():
    def strip_reasoning_template(turns):
        history = [
            {**turn, "content": turn["content"].split("</think>")[-1]}
            for turn in turns[:-1]
        ]
        return instruction_template([*history, turns[-1]])

    rewrites_history, _, contents = extract_span_texts(
        strip_reasoning_template, make_messages("a", "hm</think>b", "c", "so</think>d")
    )
    assert (rewrites_history, contents) == (True, ["a", "b", "c", "so</think>d"])
    assert not extract_span_texts(
        strip_reasoning_template, make_messages("a", "b", "c")
    )[0]


def test_turns_omitted_by_template_have_empty_spans():
    result = extract_span_texts(
        lambda turns: instruction_template(turns[-2:]),
        make_messages("a", "b", "c", "d"),
    )
    assert (result[0], result[2]) == (True, ["", "", "c", "d"])


def test_adversarial_text_round_trips_without_injecting_turns(spark):
    rng = random.Random(0)
    fragments = [
        *chat.TAGGED_ESCAPER.controls,
        *"<|>&\n😀$\\",
        "&#60;",
        "&#38;",
        chr(0xFDD0),
        chr(0xFDD1),
    ]

    def make_adversarial_text(fragment_limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    roles = ["assistant" if n % 2 else make_adversarial_text(3) for n in range(600)]
    rows = [
        (n // 6, n % 6, role, make_adversarial_text(9)) for n, role in enumerate(roles)
    ]
    formatted = chat.format_chats(
        make_documents(spark, rng.sample(rows, len(rows)), SCHEMA)
    )
    loss_texts_col = chat.extract_loss_texts(F.col("text"), F.col("spans"))
    results = formatted.select(
        "conv_id", "text", chat.parse_tagged("text"), loss_texts_col
    ).collect()
    assert len(results) == 100
    for conv_id, text, turns, loss_texts in results:
        expected = [row[2:] for row in rows if row[0] == conv_id]
        assert list(map(tuple, turns)) == expected
        assert loss_texts == [
            content for role, content in expected if role == "assistant"
        ]
        assert (text.count("</s>"), text.count("<s>"), text.count("[INST]")) == (
            6,
            1,
            0,
        )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    conversation = make_messages(*(f"text {n}" for n in range(22)), "x" * 200_000)
    rows = [
        (None, n**5, turn["role"], turn["content"])
        for n, turn in enumerate(conversation)
    ]
    rows += [(1, 0, "user", "again")] * 9
    parts = (
        chat.format_chats(make_documents(spark, rows, SCHEMA), part_turns=4)
        .orderBy("part")
        .collect()
    )
    for conv_id, turns in ((None, conversation), (1, make_messages("again") * 9)):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.n_parts for part in conv_parts] == [len(conv_parts)] * -(
            -len(turns) // 4
        )
        assert "".join(part.text for part in conv_parts) == chat.tagged_template(turns)
        contents = [
            p.text[s.content_start : s.content_end] for p in conv_parts for s in p.spans
        ]
        assert contents == [turn["content"] for turn in turns]


def test_handles_nulls_ties_and_history_rewriting_template(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "y"),
        (1, 0, "b", "x"),
        (1, 0, None, None),
    ]
    turns = corpus.with_clashing_columns(make_documents(spark, rows, SCHEMA))

    def count_prefix_template(messages):
        return f"{len(messages)}:" + ",".join(turn["content"] for turn in messages)

    (row,) = chat.format_chats(turns, count_prefix_template, loss_roles=["b"]).collect()
    assert (row.text, row.rewrites_history) == ("4:,x,y,last", True)
    assert [
        row.text[s.content_start : s.content_end] for s in row.spans if s.in_loss
    ] == ["x", "y"]
    assert chat.format_chats(make_documents(spark, [], SCHEMA)).collect() == []
