"""Render conversations with any chat template and locate each turn in the output.

The template is treated as a black box that maps messages to text. It is applied to successively
longer prefixes of a conversation, and the text appended at each step is the new turn's span. If an
output does not start with the previous one, the template rewrites history (for example, by dropping
earlier reasoning). This is flagged, and the turns are located in the final output instead.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gustline.llm.frames import join_columns, with_row_index, expand_struct
from gustline.llm.text import null_to_empty
from gustline.operators.skew import SizeAwareLookup
from gustline.session import configure

# A message has the keys `role` and `content`.
Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

_RENDERED_SCHEMA = (
    "text string, rewrites_history boolean, spans array<struct<"
    "start: int, end: int, content_start: int, content_end: int, in_loss: boolean>>"
)
# Placeholder used to find where the template inserts content. Made of Unicode noncharacters.
_CONTENT_SENTINEL = f"{chr(0xFDD0)}{chr(0xFDD1)}"
# Number of preceding turns used as context when rendering later parts of a long conversation.
_CONTEXT_TURNS = 2


@dataclass(frozen=True)
class ControlTokenEscaper:
    """Escapes control tokens in text by encoding their first character as `&#code;`."""

    controls: tuple[str, ...]

    def __post_init__(self):
        if any(re.search(r"[&;]|^#?\d*$", token) for token in self.controls):
            raise ValueError("a control string must not overlap an escape sequence")

    def escape(self, text: Column) -> Column:
        for token in ("&", *self.controls):
            pattern = rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)"
            text = F.regexp_replace(text, pattern, f"&#{ord(token[0])};")
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in dict.fromkeys(token[0] for token in (*self.controls, "&")):
            text = F.replace(text, F.lit(f"&#{ord(first_char)};"), F.lit(first_char))
        return text


def tagged_template(messages: Sequence[Message]) -> str:
    """Render messages in the default chat format, which supports arbitrary roles."""
    return "<s>" + "".join(
        f"<|{turn['role']}|>\n{turn['content']}</s>\n" for turn in messages
    )


# Escapes the control tokens of the default format and the common `[INST]` instruction format.
TAGGED_ESCAPER = ControlTokenEscaper(("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"))


def parse_tagged(text: Column | str) -> Column:
    """Parse text in the default format into the unescaped `role` and `content` of each turn."""

    def extract_field(group: int, name: str) -> Column:
        matches = F.regexp_extract_all(
            text, F.lit(r"(?s)<\|(.*?)\|>\n(.*?)</s>\n"), group
        )
        return F.transform(matches, lambda value: TAGGED_ESCAPER.unescape(value)).alias(
            name
        )

    return F.arrays_zip(extract_field(1, "role"), extract_field(2, "content"))


def _common_prefix_length(text: str, other: str) -> int:
    return len(other) if text.startswith(other) else len(commonprefix([text, other]))


def _find_content_span(
    template: Template, messages: list[Message], index: int, text: str
) -> tuple[int, int] | None:
    """Return the content span of `messages[index]` in the rendered `text`, or None if omitted."""
    sentinel = _CONTENT_SENTINEL
    while sentinel in text:
        sentinel = f"{sentinel[0]}0{sentinel[1:]}"
    patched = [
        *messages[:index],
        {**messages[index], "content": sentinel},
        *messages[index + 1 :],
    ]
    prefix, found, suffix = template(patched).partition(sentinel)
    if not found:
        return None
    start = _common_prefix_length(text, prefix)
    return start, len(text) - _common_prefix_length(text[start:][::-1], suffix[::-1])


def locate_turns(
    template: Template, messages: list[Message]
) -> tuple[str, bool, list[tuple]]:
    """Return the rendered text, whether history was rewritten, and the turn and content spans.

    Turn spans cover the text without gaps or overlaps. If history was rewritten, each turn except
    the last ends where its content ends.
    """
    text, ends, content_spans, rewritten = "", [], [], False
    for i in range(len(messages)):
        previous_text, text = text, template(messages[: i + 1])
        if rewritten := not text.startswith(previous_text):
            break
        ends.append(len(text))
        content_spans.append(_find_content_span(template, messages[: i + 1], i, text))
    if rewritten:
        text = template(messages)
        content_spans = [
            _find_content_span(template, messages, i, text)
            for i in range(len(messages))
        ]
        ends = [
            *accumulate((span[1] if span else 0 for span in content_spans[:-1]), max),
            len(text),
        ]
    turns = zip([0, *ends], ends, content_spans)
    return (
        text,
        rewritten,
        [(start, end, *(span or (end, end))) for start, end, span in turns],
    )


def _make_renderer(template: Template):
    return_type = DataType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    def render(turns: list[dict]) -> tuple:
        messages = [
            {"role": turn["role"], "content": turn["content"]} for turn in turns
        ]
        text, rewritten, spans = locate_turns(template, messages)
        output_turns = [
            (span, turn) for span, turn in zip(spans, turns) if not turn["is_context"]
        ]
        offset = output_turns[0][0][0]
        spans = [
            (*(max(pos - offset, 0) for pos in span), turn["in_loss"])
            for span, turn in output_turns
        ]
        return text[offset:], rewritten, spans

    @F.arrow_udf(return_type)
    def render_parts(parts: pa.Array) -> pa.Array:
        return pa.array(
            [render(turns.values.to_pylist()) for turns in parts], arrow_type
        )

    return render_parts


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn to a `part`, copying each part's last turns into the next as context."""
    sort_cols = [
        F.col(name) for name in ("conv_id", "unnumbered", "turn", "role", "content")
    ]
    turns = with_row_index(turns, "number", *sort_cols)
    agg_exprs = F.min("number").alias("first"), F.count("*").alias("n_turns")
    turns = join_columns(
        turns, F.col("key"), turns.groupBy("key").agg(*agg_exprs), sparse=True
    )
    primary_part = F.expr(f"(number - first) DIV {part_turns}")
    last_part = F.expr(
        f"least(number - first + {_CONTEXT_TURNS}, n_turns - 1) DIV {part_turns}"
    )
    turns = turns.withColumn("part", F.explode(F.sequence(primary_part, last_part)))
    n_parts = F.ceil(F.col("n_turns") / part_turns)
    return turns.withColumns(
        {"n_parts": n_parts, "is_context": F.col("part") != primary_part}
    )


def format_chats(
    conversations: DataFrame,
    template: Template = tagged_template,
    escaper: ControlTokenEscaper = TAGGED_ESCAPER,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
) -> DataFrame:
    """Render conversations from `conv_id`, `turn`, `role` and `text` rows, escaping role and text.

    Returns `conv_id`, `part`, `n_parts`, `text`, `rewrites_history` and `spans`. Each span holds
    the start and exclusive end offsets of a turn and its content, in code points, and an `in_loss`
    flag for the loss mask. Conversations longer than `part_turns` turns are split into parts that
    can be rendered in parallel. Concatenating the parts reproduces the full text as long as the
    template looks back at most two turns.

    A null role or text is treated as an empty string. Rows with a null `conv_id` form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept as separate turns.
    """
    if part_turns < _CONTEXT_TURNS or part_turns % 2:
        raise ValueError(
            "part_turns must be even, so that alternating roles stay in step"
        )
    configure(conversations.sparkSession)
    turns = conversations.select(
        F.struct("conv_id").alias("key"),
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("content"),
    )
    long_chats = turns.groupBy("key").count().where(F.col("count") > part_turns)
    long_chats = SizeAwareLookup(long_chats.select("key"), ["key"])
    single_part_cols = {
        "part": F.lit(0),
        "n_parts": F.lit(1),
        "is_context": F.lit(False),
    }
    render_udf = _make_renderer(template)

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            escaper.escape(turn["role"]).alias("role"),
            escaper.escape(turn["content"]).alias("content"),
            turn["role"].isin(*loss_roles).alias("in_loss"),
            turn["is_context"].alias("is_context"),
        )

    def render_turns(df: DataFrame) -> DataFrame:
        turn = F.struct(
            "unnumbered", "turn", "role", "content", ~F.col("is_context"), "is_context"
        )
        parts = df.groupBy("conv_id", "part", "n_parts")
        parts = parts.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        parts = expand_struct(
            parts, F.struct(F.transform("turns", escape_turn).alias("turns"))
        )
        return expand_struct(parts, render_udf("turns")).drop("turns")

    return render_turns(
        long_chats.join(turns, "anti").withColumns(single_part_cols)
    ).unionByName(
        render_turns(_split_into_parts(long_chats.join(turns, "semi"), part_turns))
    )


def extract_loss_texts(
    text: Column, spans: Column, escaper: ControlTokenEscaper = TAGGED_ESCAPER
) -> Column:
    """Return the unescaped content of each `in_loss` span of a `format_chats` row, in order."""

    def extract_content(span: Column) -> Column:
        length = span["content_end"] - span["content_start"]
        return escaper.unescape(F.substring(text, span["content_start"] + 1, length))

    return F.transform(F.filter(spans, lambda span: span["in_loss"]), extract_content)
