"""Normalize conversations from different JSON layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths. The fingerprint selects a layout, which declares
the paths of the roles and texts. Supporting a new dataset only requires declaring its layout.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.columns import whole_text, expand_struct

TURNS_TYPE = "array<struct<role string, text string>>"
# Aliases for the canonical roles. Unlisted roles pass through unchanged.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}
BLOCK_TURNS = 4096
PART_BYTES = 2 << 20

# Approximate delimiter overhead per turn, so empty turns also count toward the part size.
_BYTES_PER_TURN = 24
_LAST_BLOCK = (1 << 63) - 1


class TurnSpec(NamedTuple):
    """A turn with a fixed role and text concatenated from ``paths``. Optional turns are skipped if missing or empty."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def all_paths(self) -> set[str]:
        return set(self.paths)

    def read(self, record: Any) -> list[tuple[str, str]]:
        text = "\n\n".join(
            filter(None, (_get_text_at_path(record, path) for path in self.paths))
        )
        return [] if self.optional and not text else [(self.role, text)]


class TurnListSpec(NamedTuple):
    """A list with one turn per element. The ``role`` and ``text`` paths are relative to each element."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = {}

    def required_paths(self) -> set[str]:
        return {f"{self.path}.{self.role}", f"{self.path}.{self.text}"}

    def all_paths(self) -> set[str]:
        return self.required_paths()

    def read(self, record: Any) -> list[tuple[str, str]]:
        turns = [
            (_get_text_at_path(item, self.role), _get_text_at_path(item, self.text))
            for item in _get_values_at_path(record, self.path)
        ]
        return [(self.role_names.get(role, role), text) for role, text in turns]


Layouts = Mapping[str, Sequence[TurnSpec | TurnListSpec]]

_SYSTEM = TurnSpec("system", ("system",), optional=True)
# Path syntax: a dot selects a nested field and [] selects every element of a list.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM, TurnListSpec("messages[]", "role", "content")),
    "message_parts": (_SYSTEM, TurnListSpec("messages[]", "role", "content[].text")),
    "speakers": (
        _SYSTEM,
        TurnListSpec("conversations[]", "from", "value", ROLE_ALIASES),
    ),
    "instruction": (
        _SYSTEM,
        TurnSpec("user", ("instruction", "input")),
        TurnSpec("assistant", ("output",)),
    ),
    "instruction_context": (
        _SYSTEM,
        TurnSpec("user", ("instruction", "context")),
        TurnSpec("assistant", ("response",)),
    ),
    "prompt": (
        _SYSTEM,
        TurnSpec("user", ("prompt",)),
        TurnSpec("assistant", ("completion",)),
    ),
    "question": (
        _SYSTEM,
        TurnSpec("user", ("question", "context")),
        TurnSpec("assistant", ("answer",)),
    ),
}


def to_canonical_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add ``schema_fingerprint``, ``layout`` and ``turns`` (role, text) columns.

    Fields that no layout declares are treated as metadata and excluded from the fingerprint. Null roles and texts
    become empty strings. Null, malformed and unmatched records are kept with null layout and turns. Their fingerprint
    covers all their paths, so counting by fingerprint shows which layouts to declare next. Rows are processed
    independently: duplicates give identical results and empty input gives empty output. Raises ``ValueError`` if two
    layouts match the same set of paths.
    """
    layout_index = _build_layout_index(layouts)
    declared_paths = {
        path
        for specs in layouts.values()
        for spec in specs
        for path in spec.all_paths()
    }

    def parse_record(text: str) -> tuple[str, str | None, list[tuple[str, str]] | None]:
        try:
            record = json.loads(text)
            paths = set(iter_field_paths(record))
        except (ValueError, RecursionError):
            return compute_schema_fingerprint([]), None, None
        fingerprint = compute_schema_fingerprint(paths & declared_paths)
        if layout := layout_index.get(fingerprint):
            return (
                fingerprint,
                layout,
                [turn for spec in layouts[layout] for turn in spec.read(record)],
            )
        return compute_schema_fingerprint(paths), None, None

    @F.arrow_udf(f"schema_fingerprint string, layout string, turns {TURNS_TYPE}")
    def parse_records(texts: pa.Array) -> pa.Array:
        turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
        fields = {
            "schema_fingerprint": pa.string(),
            "layout": pa.string(),
            "turns": turns_type,
        }
        return pa.array(
            [parse_record(text.as_py()) for text in texts], pa.struct(fields)
        )

    return expand_struct(
        records,
        parse_records(whole_text("record")),
        ["schema_fingerprint", "layout", "turns"],
    )


def group_turns(
    df: DataFrame, block_turns: int = BLOCK_TURNS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Aggregate turn-level rows (conv_id, turn, role, text) into rows of conv_id, ``part`` and ``turns``.

    A typical conversation fits in one part. Very long ones are distributed across tasks in blocks of ``block_turns``
    turn numbers, and each block is split at turn boundaries into parts of about ``part_bytes``. No turn is dropped or
    split, so concatenating the formatted parts in ``part`` order gives the full formatted conversation.

    Null turn numbers sort last, and ties are broken by role and text. Duplicate rows are kept. Null roles and texts
    become empty strings, and rows with a null conv_id form one conversation.
    """
    if min(block_turns, part_bytes) < 1:
        raise ValueError(
            "A block needs at least one turn and a part at least one byte."
        )
    block = F.expr(f"coalesce(turn div {block_turns}, {_LAST_BLOCK})").alias("block")
    turns = df.select(
        "conv_id",
        block,
        "turn",
        *(whole_text(name).alias(name) for name in ("role", "text")),
    )
    window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    size = F.octet_length("role") + F.octet_length("text") + _BYTES_PER_TURN
    with_offsets = turns.withColumn(
        "start",
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size,
    )

    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "role", "text")))
    return (
        with_offsets.groupBy(
            "conv_id", "block", F.expr(f"start div {part_bytes}").alias("piece")
        )
        .agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("start")).alias(
                "turns"
            )
        )
        .select("conv_id", F.struct("block", "piece").alias("part"), "turns")
    )


def iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Yield the path of every scalar or null in a parsed record."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{path}[]")
    else:
        yield path


def compute_schema_fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of a set of field paths."""
    return hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:16]


def _build_layout_index(layouts: Layouts) -> dict[str, str]:
    """Map fingerprints to layout names, covering every combination of optional fields."""
    index = {}
    for name, specs in layouts.items():
        required = {path for spec in specs for path in spec.required_paths()}
        optional = {path for spec in specs for path in spec.all_paths()} - required
        for present in (
            subset
            for count in range(len(optional) + 1)
            for subset in combinations(optional, count)
        ):
            if (
                existing := index.setdefault(
                    compute_schema_fingerprint(required.union(present)), name
                )
            ) != name:
                raise ValueError(
                    f"The layouts {existing} and {name} cannot be told apart by their fields."
                )
    return index


def _get_values_at_path(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _get_text_at_path(record: Any, path: str) -> str:
    """Concatenate the values at ``path`` into a string. Lone surrogates, which JSON allows, become question marks."""
    values = (value for value in _get_values_at_path(record, path) if value is not None)
    text = "".join(
        value if isinstance(value, str) else json.dumps(value) for value in values
    )
    return text.encode(errors="replace").decode()
