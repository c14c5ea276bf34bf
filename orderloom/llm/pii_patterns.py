"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The optional domain and the lookbehind keep both searches linear on long non-matching input.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text range with offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start, then kind."""
    email_candidates = _EMAIL.finditer(text) if "@" in text else ()
    matches_by_kind = (
        (match for match in email_candidates if match[1]),
        (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (match for match in _CARD.finditer(text) if _is_card(digits_of(match[0]))),
        (
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(digits_of(match[0])) <= 15
        ),
    )
    spans = [
        Span(kind, *m.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for m in matches
    ]
    return sorted(spans, key=lambda span: span.start)


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card(digits: str) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
