"""Month and ratio arithmetic."""

from __future__ import annotations


def month_number(date_expr: str) -> str:
    """Return the number of months since January of year 0, so that consecutive months differ by 1."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def signed_log(number: str) -> str:
    """Apply a sign-preserving log1p transform to compress heavy positive and negative tails."""
    return f"signum({number}) * log1p(abs(double({number})))"
