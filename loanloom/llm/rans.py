"""Static range asymmetric numeral systems (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 63-bit state, and all lanes emit 32-bit words
into one stream, so each step codes one token per lane in a single array operation. A checkpoint stores the lane
states and the stream position before a step, and decoding can start from any checkpoint.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

_PRECISION_BITS = 20
_STATE_LOWER_BOUND = 2**31
_MAX_LANES = 2048
_STEPS_PER_CHECKPOINT = 256


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check during decoding."""


class FrequencyTable:
    """Observed token ids and their frequencies, normalised to sum to 2 ** 20. Many blocks share one table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray) -> None:
        self._listed = np.stack([ids, frequencies]).astype("<u4")
        self.frequency = np.zeros(int(ids.max()) + 1, np.uint64)
        self.frequency[ids] = frequencies
        self.start = np.cumsum(self.frequency) - self.frequency
        self.id_of_slot = np.repeat(ids.astype(np.uint32), frequencies)

    @classmethod
    def fit(cls, tokens: np.ndarray) -> FrequencyTable:
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        frequencies = 1 + counts[ids] * (2**_PRECISION_BITS - len(ids)) // len(tokens)
        frequencies[frequencies.argmax()] += 2**_PRECISION_BITS - frequencies.sum()
        return cls(ids, frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        return cls(*np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1))

    def to_bytes(self) -> bytes:
        return zlib.compress(self._listed.tobytes(), 1)


class Block(NamedTuple):
    """An encoded block of tokens.

    ``checkpoints`` holds rows of little-endian uint64 values: the number of unread words, then each lane's state.
    """

    n_tokens: int
    lanes: int
    checkpoints: bytes
    payload: bytes
    crc32: int


def _checksum(tokens: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(tokens, "<u4"))


def encode(tokens: np.ndarray, table: FrequencyTable) -> Block:
    """Encode the tokens in reverse order so that decoding reads forwards."""
    lanes = min(_MAX_LANES, len(tokens) // _STEPS_PER_CHECKPOINT + 1)
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    frequencies = table.frequency[tokens]
    starts = table.start[tokens]
    emitted = [np.empty(0, np.uint64)]
    checkpoints = []
    n_words = 0
    for offset in reversed(range(0, len(tokens), lanes)):
        frequency = frequencies[offset : offset + lanes]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >= frequency << (63 - _PRECISION_BITS))
        emitted.append(state[renorm_lanes])
        n_words += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        state += (
            state // frequency * (2**_PRECISION_BITS - frequency)
            + starts[offset : offset + lanes]
        )
        if offset % (lanes * _STEPS_PER_CHECKPOINT) == 0:
            checkpoints.append(np.concatenate([[np.uint64(n_words)], states]))
    payload = np.concatenate(emitted[::-1]).astype("<u4").tobytes()
    return Block(
        len(tokens),
        lanes,
        np.array(checkpoints[::-1], "<u8").tobytes(),
        payload,
        _checksum(tokens),
    )


def decode_section(block: Block, table: FrequencyTable, section: int) -> np.ndarray:
    """Decode the tokens between two consecutive checkpoints, validating the final state against the second."""
    end_checkpoint = np.array([0] + [_STATE_LOWER_BOUND] * block.lanes, np.uint64)
    checkpoints = np.vstack(
        [
            np.frombuffer(block.checkpoints, "<u8").reshape(-1, block.lanes + 1),
            end_checkpoint,
        ]
    )
    payload = np.frombuffer(block.payload, "<u4")
    read_pos = len(payload) - int(checkpoints[section, 0])
    states = checkpoints[section, 1:].copy()
    section_size = block.lanes * _STEPS_PER_CHECKPOINT
    tokens = np.empty(
        min(section_size, block.n_tokens - section * section_size), np.uint32
    )
    for offset in range(0, len(tokens), block.lanes):
        state = states[: len(tokens) - offset]
        slots = state & (2**_PRECISION_BITS - 1)
        ids = tokens[offset : offset + block.lanes] = table.id_of_slot.take(
            slots.view(np.int64)
        ).astype(np.intp)
        state >>= _PRECISION_BITS
        state *= table.frequency.take(ids)
        state += slots - table.start.take(ids)
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if not 0 <= read_pos <= len(payload) - len(renorm_lanes):
            raise CorruptBlockError("the payload ends before the block's tokens do")
        state[renorm_lanes] = (
            state[renorm_lanes] << 32 | payload[read_pos : read_pos + len(renorm_lanes)]
        )
        read_pos += len(renorm_lanes)
    if (
        len(payload) - read_pos != checkpoints[section + 1, 0]
        or (states != checkpoints[section + 1, 1:]).any()
    ):
        raise CorruptBlockError(
            f"section {section} does not end at the next checkpoint"
        )
    return tokens


def decode(block: Block, table: FrequencyTable) -> np.ndarray:
    sections = range(len(block.checkpoints) // (8 * (block.lanes + 1)))
    tokens = np.concatenate(
        [decode_section(block, table, section) for section in sections]
    )
    if _checksum(tokens) != block.crc32:
        raise CorruptBlockError("the decoded tokens do not have the block's checksum")
    return tokens
