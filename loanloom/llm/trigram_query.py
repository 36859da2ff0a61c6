"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

A trigram is three UTF-8 bytes, with A to Z lowercased, packed into one integer. The analysis walks the parse tree from
Python's regex parser. Anything it cannot constrain is treated as matching any text, so a query may produce false
positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# A subexpression that matches more strings than this is not selective enough to look up.
_MAX_EXACT_STRINGS = 32


class TrigramQuery(NamedTuple):
    """A boolean query over ``parts``: AND if ``needs_all``, otherwise OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset[TrigramQuery | int]

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                part.trigrams() if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())

# Analysis result for a subexpression: the exact set of strings it can match, or a query that all its matches satisfy.
_MatchInfo = set[bytes] | TrigramQuery


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query satisfied by any text matching ``pattern`` under ``re.ASCII``; ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts: set[TrigramQuery | int] = set()
    for query in queries:
        if query == MATCH_ALL and not needs_all:
            return MATCH_ALL
        parts.update(
            query.parts
            if query.needs_all == needs_all or len(query.parts) == 1
            else [query]
        )
    return TrigramQuery(needs_all, frozenset(parts))


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    trigram_sets = (
        frozenset(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in known
    )
    return _combine_queries(
        False, (TrigramQuery(True, trigrams) for trigrams in trigram_sets)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concatenate_parts(
        _analyse_node(str(opcode), argument) for opcode, argument in nodes
    )


def _concatenate_parts(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Expand adjacent parts into exact string sets up to the size limit, and combine the results with AND."""
    required, exact = [], {b""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            required, exact = [*required, exact, part], {b""}
            continue
        if len(exact) * len(part) > _MAX_EXACT_STRINGS:
            # Keep the two-byte suffixes, which still form trigrams with the next part.
            required, exact = [*required, exact], {text[-2:] for text in exact}
        exact = (
            {text + suffix for text in exact for suffix in part}
            if len(exact) * len(part) <= _MAX_EXACT_STRINGS
            else part
        )
    return (
        _combine_queries(True, map(_as_query, [*required, exact]))
        if required
        else exact
    )


def _union_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        not any(isinstance(branch, TrigramQuery) for branch in branches)
        and len(set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _combine_queries(False, map(_as_query, branches))


def _analyse_node(opcode: str, argument) -> _MatchInfo:
    match opcode, argument:
        case "LITERAL", code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_EXACT_STRINGS:
            return _union_alternatives(
                [
                    _analyse_node("LITERAL", code_point)
                    for code_point in range(low, high + 1)
                ]
            )
        case "IN", members:
            return _union_alternatives(
                [_analyse_sequence([member]) for member in members]
            )
        case "BRANCH", (_, branches):
            return _union_alternatives(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, body) if not flags & re.UNICODE:
            return _analyse_sequence(body)
        case "ATOMIC_GROUP", body:
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            if (min_count, max_count) == (0, 1):
                return _union_alternatives([{b""}, _analyse_sequence(body)])
            # Three repetitions already cover every trigram that further repetitions could produce.
            return _concatenate_parts(
                [_analyse_sequence(body)] * min(min_count, 3)
                + [MATCH_ALL] * (max_count > min(min_count, 3))
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return MATCH_ALL
