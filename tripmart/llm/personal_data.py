"""Detect PII (email addresses, IPv4 addresses, card numbers and phone numbers) in text, in linear time."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column

ENTITY_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(
    rf"{_LOCAL_PART_PATTERN}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
# The lookbehinds prevent retries inside a run that already failed to match; long runs would otherwise be quadratic.
_NEXT_EMAIL_PATTERN = re.compile(rf"(?<!{_LOCAL_PART_PATTERN}){_EMAIL_PATTERN.pattern}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def may_contain_entities(text: Column) -> Column:
    """Build a cheap prefilter that is true for every text in which ``find_entities`` finds a match."""
    number_pattern = r"[0-9](?:\.[0-9]++\.[0-9]++\.[0-9]|(?:[ -]?[0-9]){12})"
    return text.contains("@") | text.contains("+") | text.rlike(number_pattern)


def find_entities(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by kind and start. Kinds may overlap."""
    matches_by_kind = (
        _find_emails(text),
        (
            match
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(ENTITY_KINDS, matches_by_kind)
        for match in matches
    ]


def canonicalize_entity(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key, lowercasing addresses and reducing card and phone numbers to digits."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL_PATTERN.match(text, position) or _NEXT_EMAIL_PATTERN.search(
        text, position
    ):
        yield match
        position = match.end()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


def _is_valid_card_number(digits: str) -> bool:
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )
