"""Byte-level BPE pre-tokenization as a deterministic finite-state transducer, vectorised over the chunks of a text.

The pattern splits text into contractions, runs of letters, digits or other symbols (each with one optional leading
space), and runs of whitespace. Its two-character lookahead is encoded in the input symbols.

A chunk's initial state is not known in advance, so the chunk is run from every state to build a state map. Map
composition is associative, so a prefix scan yields the actual initial state of each chunk (Mytkowicz et al., 2014).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

(
    LETTER,
    DIGIT,
    MARK,
    BLANK,
    LEADING_SPACE,
    LAST_BLANK,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = _SYMBOLS = range(8)
START, LETTERS, DIGITS, MARKS, BLANKS, LEAD, ONE_LEFT, TWO_LEFT = _STATES = range(8)

# Suffixes that form a contraction after an apostrophe.
_SHORT_ENDINGS = ("s", "t", "m", "d")
_LONG_ENDINGS = ("re", "ve", "ll")
_CHUNK_SIZE = 64
_UNKNOWN = 255


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether this character starts a new piece."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (START if state == ONE_LEFT else ONE_LEFT), False
    run_state = {LETTER: LETTERS, DIGIT: DIGITS, BLANK: BLANKS}.get(symbol, MARKS)
    if symbol not in (LEADING_SPACE, LAST_BLANK) and state in (run_state, LEAD):
        return run_state, False
    entry_states = {
        LEADING_SPACE: LEAD,
        LAST_BLANK: START,
        SHORT_CONTRACTION: ONE_LEFT,
        LONG_CONTRACTION: TWO_LEFT,
    }
    return entry_states.get(symbol, run_state), True


# Indexed by symbol * 8 + state. The first symbol of each text is offset by 8 and always transitions from START.
_TRANSITIONS = [
    _transition(START if is_first else state, symbol)
    for is_first in (0, 1)
    for symbol in _SYMBOLS
    for state in _STATES
]
_NEXT = np.array([step[0] for step in _TRANSITIONS], np.uint8)
_BEGINS = np.array([step[1] for step in _TRANSITIONS])


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Prefix-scan the state maps in O(log n) parallel steps, so that row ``i`` composes chunks 0 to ``i``."""
    stride = 1
    while stride < len(maps):
        maps = np.concatenate(
            [maps[:stride], np.take_along_axis(maps[stride:], maps[:-stride], axis=1)]
        )
        stride *= 2
    return maps


class PieceTransducer:
    """Finds pre-token (piece) boundaries.

    Characters are classified by probing ``count_pieces``, the tokenizer's own splitter, to match its Unicode tables.
    """

    def __init__(self, count_pieces: Callable[[str], int]) -> None:
        self._count_pieces = count_pieces
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        uncached = np.unique(code_points[classes == _UNKNOWN]).tolist()
        for code_point in uncached:
            samples = ((LETTER, "a"), (DIGIT, "1"), (MARK, "!"))
            matches = (
                kind
                for kind, sample in samples
                if self._count_pieces(sample + chr(code_point)) == 1
            )
            self._classes[code_point] = next(matches, BLANK)
        return self._classes.take(code_points) if uncached else classes

    def _symbols(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        symbols = self._classify(code_points)
        has_next = np.ones(len(code_points) + 1, bool)
        has_next[text_starts - 1] = has_next[-2:] = False

        is_whitespace = symbols == BLANK
        whitespace_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & has_next[:-2]
        )
        symbols[whitespace_ends] = np.where(
            code_points[whitespace_ends] == ord(" "), LEADING_SPACE, LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for symbol, suffixes in (
            (SHORT_CONTRACTION, _SHORT_ENDINGS),
            (LONG_CONTRACTION, _LONG_ENDINGS),
        ):
            for suffix in suffixes:
                matches = apostrophes
                for offset, letter in enumerate(suffix):
                    matches = matches[has_next[matches + offset]]
                    matches = matches[code_points[matches + offset + 1] == ord(letter)]
                symbols[matches] = symbol
        symbols[text_starts] += len(_SYMBOLS)
        return symbols

    def piece_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return the code point index at which each piece starts, for non-empty texts beginning at ``text_starts``."""
        symbols = np.pad(
            self._symbols(code_points, text_starts),
            (0, -len(code_points) % _CHUNK_SIZE),
        )
        columns = np.ascontiguousarray(symbols.reshape(-1, _CHUNK_SIZE).T) * np.uint8(
            len(_STATES)
        )
        maps = np.array(_STATES, np.uint8)[:, None]
        for column in columns:
            maps = _NEXT.take(column + maps)

        states = np.concatenate([[START], compose_prefixes(maps.T)[:-1, START]]).astype(
            np.uint8
        )
        is_piece_start = np.empty(columns.shape, bool)
        for position, column in enumerate(columns):
            is_piece_start[position], states = _BEGINS.take(
                column + states
            ), _NEXT.take(column + states)
        return np.flatnonzero(is_piece_start.T.ravel()[: len(code_points)])
