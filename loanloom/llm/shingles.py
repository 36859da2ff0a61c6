"""Compute word shingles and MinHash signatures for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.batches import (
    hash_strings,
    counts_to_offsets,
    concat_ranges,
    split_words,
)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _generate_odd_constants(count: int, stream: int) -> np.ndarray:
    return _splitmix64(
        np.arange(count, dtype=np.uint64) + np.uint64(stream << 32)
    ) | np.uint64(1)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the offsets delimiting each set.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = counts_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hash_strings(encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    combined = sum(
        padded[k : k + starts[-1]] * factor
        for k, factor in enumerate(_generate_odd_constants(width, stream=1))
    )

    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    hashes = _splitmix64(combined[concat_ranges(starts[:-1], sizes)])
    offsets = counts_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[offsets[:-1][sizes > 0]] = True
    return hashes[is_new], counts_to_offsets(is_new)[offsets]


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one MinHash signature per set, with each value salted by its permutation index. Empty sets get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, num_permutations), np.uint64)
    permuted = np.empty_like(hashes)
    for i, factor in enumerate(_generate_odd_constants(num_permutations, stream=2)):
        min_hashes = np.minimum.reduceat(
            np.multiply(hashes, factor, out=permuted), offsets[non_empty]
        )
        signatures[non_empty, i] = _splitmix64(min_hashes + factor)
    return signatures.view(np.int64)
