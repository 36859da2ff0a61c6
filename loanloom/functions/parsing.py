"""Lenient parsers for raw strings. Invalid values become null instead of raising errors.

Each value is validated against a regex before casting. Spark's casts accept values that are invalid in the feeds
(``1.5f``, ``NaN``, ``2023-1``) and reject valid ones (``3.7`` as an int). A failing ``try_cast`` also incurs the
overhead of an exception per value.
"""

from __future__ import annotations

_PADDING = r"[ \t\r\n]*"


def _padded_regex(pattern: str) -> str:
    return rf"r'\A{_PADDING}{pattern}{_PADDING}\z'"


_SHORT_INT = r"r'\A-?[0-9]{1,9}+\z'"
_SHORT_DECIMAL = r"r'\A-?[0-9]{1,30}+(?:\.[0-9]*+)?+\z'"
_INT = _padded_regex(r"([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?")
_FLOAT = _padded_regex(r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_DATE = _padded_regex(r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: 00:00:00)?")
_YEARS_MONTHS_PATTERN = r"r'(?i)\A *([0-9]{1,3}) years(?: ([0-9]{1,3}) months)? *\z'"


def as_int(text: str) -> str:
    """Parse a 32-bit integer, truncating any fractional part: ``3.7`` becomes 3 and ``-.5`` becomes 0."""
    integer_part_expr = rf"regexp_replace({text}, {_INT}, r'$1\0$2')"
    return (
        f"CASE WHEN {text} RLIKE {_SHORT_INT} THEN try_cast({text} AS int) "
        f"WHEN {text} RLIKE {_INT} THEN try_cast({integer_part_expr} AS int) END"
    )


def as_float(text: str) -> str:
    """Parse decimal or scientific notation to the nearest 32-bit float, or null if the result is not finite."""
    cast_expr = f"try_cast({text} AS float)"
    is_finite = f"{text} RLIKE {_FLOAT} AND abs({cast_expr}) < float('inf')"
    return (
        f"CASE WHEN {text} RLIKE {_SHORT_DECIMAL} OR ({is_finite}) THEN {cast_expr} END"
    )


def as_date(text: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` format, optionally followed by ``00:00:00``."""
    return f"CASE WHEN {text} RLIKE {_DATE} THEN try_cast({text} AS date) END"


def parse_as_type(text: str, data_type: str) -> str:
    """Parse ``text`` as the declared ``data_type``."""
    if data_type == "string":
        return text
    return {"int": as_int, "float": as_float, "date": as_date}[data_type](text)


def infer_narrowest_type(text: str) -> str:
    """Return the first matching type: ``null``, ``int`` (no decimal point allowed), ``float``, ``date`` or ``text``."""
    return f"""
        CASE WHEN {text} IS NULL THEN 'null'
             WHEN NOT contains({text}, '.') AND ({text} RLIKE {_SHORT_INT} OR {as_int(text)} IS NOT NULL) THEN 'int'
             WHEN {text} RLIKE {_SHORT_DECIMAL} OR {as_float(text)} IS NOT NULL THEN 'float'
             WHEN {as_date(text)} IS NOT NULL THEN 'date'
             ELSE 'text' END"""


def as_months(text: str) -> str:
    """A length of time in months, from a count of months, ``9 years`` or ``9 years 4 months``."""
    years, months = (
        f"int(concat('0', regexp_extract({text}, {_YEARS_MONTHS_PATTERN}, {group})))"
        for group in (1, 2)
    )
    month_count = as_int(text)
    return f"CASE WHEN {text} RLIKE {_YEARS_MONTHS_PATTERN} THEN 12 * {years} + {months} WHEN {month_count} >= 0 THEN {month_count} END"
