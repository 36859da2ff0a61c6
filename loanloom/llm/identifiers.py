"""Detect direct identifiers (PII and secrets) in text for sanitisation. Every scan runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# PII kinds, in tie-break order for spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimisation: if a match fails at the first digit of a run, retries inside it also fail.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED_VALUE = re.compile(r"""[=:] *["']?([A-Za-z0-9/+_-]{16,})""")
_SECRET_NAME = re.compile(r"""(?:key|password|secret|token)["']? *\Z""", re.IGNORECASE)
_NOT_DIGIT = re.compile("[^0-9]")


class Span(NamedTuple):
    """Location of an identifier in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching ``@domain`` and extending left, without overlapping the previous address."""
    prev_end = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", 0, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, prev_end)


def _is_ip(candidate: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in candidate.split("."))
    )


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = _NOT_DIGIT.sub("", candidate)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(candidate: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", candidate)) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return spans of the ``PII_KINDS`` and of ``secret`` values assigned to a key, password or token, sorted by start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped without trying a
    shorter one.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    if "=" in text or ":" in text:
        assignments = _ASSIGNED_VALUE.finditer(text)
        secret_matches = (
            match
            for match in assignments
            if _SECRET_NAME.search(text, max(match.start() - 16, 0), match.start())
        )
        spans += (Span("secret", *match.span(1)) for match in secret_matches)
    return sorted(spans, key=lambda span: span.start)


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key for the span: digits only for cards and phones, lowercase otherwise."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_NOT_DIGIT.sub('', value) if span.kind in ('card', 'phone') else value.lower()}"
