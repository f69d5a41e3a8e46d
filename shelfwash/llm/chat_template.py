"""Render chat turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline.
Control strings in a role or text are escaped by replacing their first character with a numeric
HTML entity, so `</s>` becomes `&#60;/s>`. `&#` is also escaped, which makes escaping reversible.
A conversation is the concatenation of its rendered turns, so a long one can be rendered in parts.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    get,
    lit,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.expressions import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# The entity prefix, which must be escaped first, followed by the control tokens or token prefixes
# of this and other common chat templates.
CONTROL_STRINGS = (
    "&#",
    "<|",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
_ROLE_CONTROL_STRINGS = (*CONTROL_STRINGS, "\n")


def escape(text: Column, control_strings: Sequence[str] = CONTROL_STRINGS) -> Column:
    """Escape control strings in the text. Null is treated as an empty string."""
    text = text_or_empty(text)
    for control in control_strings:
        text = replace(
            text, lit(control), lit(_to_html_entity(control[0]) + control[1:])
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    for character in reversed(
        dict.fromkeys(control[0] for control in _ROLE_CONTROL_STRINGS)
    ):
        text = replace(text, lit(_to_html_entity(character)), lit(character))
    return text


def render_chat(turns: Column) -> Column:
    """Render turns as a struct of `text` and `loss_mask`, or return null if `turns` is null.

    The mask lists the 0-based `start` and the `length` of each assistant text, in code points. An
    empty array yields an empty text and mask, and an empty assistant text a zero-length span.
    """

    def build_segment(turn: Column) -> Column:
        header = concat(
            lit(TURN_START), escape(turn["role"], _ROLE_CONTROL_STRINGS), lit("\n")
        )
        return turn.withField("head", header).withField("body", escape(turn["text"]))

    def accumulate_mask(acc: Column, segment: Column) -> Column:
        start = acc["end"] + F.length(segment["head"])
        length = F.length(segment["body"])
        span = struct(start.alias("start"), length.alias("length"))
        mask = when(segment["role"] == TRAINED_ROLE, array_append(acc["mask"], span))
        end = start + length + len(TURN_END)
        return struct(end.alias("end"), mask.otherwise(acc["mask"]).alias("mask"))

    def render_segments(segments: Column) -> Column:
        texts = transform(
            segments,
            lambda segment: concat(segment["head"], segment["body"], lit(TURN_END)),
        )
        empty_mask = array().cast("array<struct<start: int, length: int>>")
        mask_state = aggregate(
            segments,
            struct(lit(0).alias("end"), empty_mask.alias("mask")),
            accumulate_mask,
        )
        rendered = struct(
            array_join(texts, "").alias("text"), mask_state["mask"].alias("loss_mask")
        )
        return when(segments.isNotNull(), rendered)

    return let(transform(turns, build_segment), render_segments)


def parse(text: Column) -> Column:
    """Parse rendered chat text into an array of turns."""

    def parse_turn(header_and_body: Column) -> Column:
        role = substr(header_and_body[0], lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(get(header_and_body, 1)).alias("text"),
        )

    segments = array_remove(split(text, rf"\Q{TURN_END}\E"), "")
    return transform(
        transform(segments, lambda segment: split(segment, "\n", 2)), parse_turn
    )


def extract_masked_text(text: Column, loss_mask: Column) -> Column:
    """Unescape the spans covered by the loss mask and concatenate them without a separator."""
    spans = transform(
        loss_mask, lambda span: text.substr(span["start"] + 1, span["length"])
    )
    return array_join(transform(spans, lambda span: unescape(span)), "")


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"
