"""Helpers for rendering Python values as SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import datetime

Constant = str | int | float | datetime | None


def literal(value: Constant) -> str:
    """Render a value as a SQL literal. Floats become ``DOUBLE`` and datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain spaces, dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def lookup(key: str, mapping: Mapping[Constant, Constant]) -> str:
    """Look up ``key`` in a small map literal, returning null if it is missing."""
    if not mapping:
        return "NULL"
    entries = ", ".join(
        f"{literal(map_key)}, {literal(value)}" for map_key, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})"


def is_in(value: str, allowed: Iterable[Constant]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``allowed`` is empty."""
    constants = ", ".join(map(literal, allowed))
    return f"({value} IN ({constants}))" if constants else "false"
