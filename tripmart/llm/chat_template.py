"""Render canonical turns as ChatML text with a loss mask, and parse that text back into turns.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Roles are percent-encoded.
In the text, ``<|`` is escaped as ``<\\|``, and any existing run of backslashes between the two characters gets one
more. This prevents control token injection, leaves all other text unchanged, and is reversible.
"""

import re
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.chat_layouts import LAYOUTS, Layouts, to_canonical_turns
from tripmart.llm.columns import evaluate_once, expand_struct

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CONTROL_TOKEN_PATTERN = re.compile(r"<(?=\\*\|)")
_CHUNK_CHARACTERS = 4096


def format_chats(
    records: DataFrame, layouts: Layouts = LAYOUTS, target_role: str = "assistant"
) -> DataFrame:
    """Add the ``to_canonical_turns`` columns, the ``formatted`` text and its ``loss_mask``.

    The mask lists the half-open [start, end) spans of the ``target_role`` texts, in code points. Both columns are null
    for records that match no layout and so have no turns. Text is never truncated and no shuffle is needed. Duplicate
    rows give identical results and empty input gives empty output.
    """
    return format_turns(to_canonical_turns(records, layouts), target_role)


def format_turns(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Like ``format_chats``, but for rows that already have canonical ``turns``."""

    def render_chat(turns: list[dict] | None) -> tuple:
        if turns is None:
            return None, None
        parts, mask, offset = [], [], 0
        for turn in turns:
            header = f"{TURN_START}{quote(turn['role'], safe='')}\n"
            body = _CONTROL_TOKEN_PATTERN.sub(r"<\\", turn["text"])
            if turn["role"] == target_role:
                mask.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(header + body + TURN_END)
            offset += len(parts[-1])
        return "".join(parts), mask

    @F.arrow_udf("formatted string, loss_mask array<struct<start int, end int>>")
    def render_chats(chats: pa.Array) -> pa.Array:
        mask_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        result_type = pa.struct({"formatted": pa.string(), "loss_mask": mask_type})
        return pa.array([render_chat(turns.as_py()) for turns in chats], result_type)

    return expand_struct(
        conversations, render_chats("turns"), ["formatted", "loss_mask"]
    )


def parse_formatted_chat(formatted: Column) -> Column:
    """Parse ChatML text back into an array of (role, text) structs."""

    def parse_turn(block: Column) -> Column:
        fields = F.split(F.substr(block, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(fields[0]).alias("role"), _unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator.

    Spark locates a code point by scanning from the start of the string, so spans are extracted from short chunks.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (
            F.floor(span[bound] / _CHUNK_CHARACTERS) for bound in ("start", "end")
        )
        chunk_text = F.array_join(
            F.transform(
                F.sequence(first, last), lambda i: F.get(chunks, i.cast("int"))
            ),
            "",
        )
        return _unescape(
            F.substr(
                chunk_text,
                span["start"] % _CHUNK_CHARACTERS + 1,
                span["end"] - span["start"],
            )
        )

    chunked = F.regexp_extract_all(
        formatted, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0
    )
    return evaluate_once(
        chunked,
        lambda chunks: F.array_join(
            F.transform(loss_mask, lambda span: extract_span(chunks, span)), ""
        ),
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")
