"""Value-level cleaning expressions. All of them propagate nulls."""

from __future__ import annotations

import string


def keep_chars(text: str, char_class: str) -> str:
    """Remove every character outside the regex character class ``char_class``."""
    return f"regexp_replace({text}, r'[^{char_class}]+', '')"


def remove(text: str, characters: str) -> str:
    """Remove every occurrence of the given characters."""
    return f"translate({text}, r'{characters}', '')"


def null_if_matches(text: str, pattern: str) -> str:
    """Replace values that fully match ``pattern``, such as placeholders, with null."""
    return rf"CASE WHEN {text} NOT RLIKE r'\A(?:{pattern})\z' THEN {text} END"


def null_if_empty(text: str) -> str:
    return f"CASE WHEN {text} != '' THEN {text} END"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only, so that Unicode homoglyphs cannot cause false name matches."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def floor_at_zero(number: str, data_type: str = "int") -> str:
    """Clamp negative values to 0. The zero is cast to ``data_type``, the input's type, to avoid type widening."""
    return f"CASE WHEN {number} < 0 THEN CAST(0 AS {data_type}) ELSE {number} END"


def null_outside(
    number: str, lower_bound: float, upper_bound: float | None = None
) -> str:
    """Replace values outside the inclusive range from ``lower_bound`` to ``upper_bound`` with null."""
    is_in_range = (
        f"{number} >= {lower_bound}"
        if upper_bound is None
        else f"{number} >= {lower_bound} AND {number} <= {upper_bound}"
    )
    return f"CASE WHEN {is_in_range} THEN {number} END"
