"""Array helpers for operators that process Arrow batches of text on executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Built = TypeVar("Built")


def load_tokenizer_definition(name_or_path: str) -> str:
    """Read a tokenizer file as text. A bare filename is resolved against the ``TOKENIZER_DIR`` environment variable."""
    path = (
        name_or_path
        if os.path.dirname(name_or_path)
        else os.path.join(os.environ["TOKENIZER_DIR"], name_or_path)
    )
    with open(path, encoding="utf-8") as file:
        return file.read()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast ``factory`` and return a getter that caches its result in each Python worker for reuse across tasks."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose sizes sum to about ``budget``. A range's last item may overshoot it."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_points = np.flatnonzero(np.diff(starts // budget)) + 1
    return pairwise([0, *split_points.tolist(), len(sizes)] if len(sizes) else [])


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of text to bound the size of derived arrays."""
    for batch in batches:
        for start, end in split_by_budget(
            pc.binary_length(batch["text"]).to_numpy() + 1, target_bytes
        ):
            yield batch.slice(start, end - start)
    # Release unused memory, since this worker may sit idle while other stages need the executor's memory.
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    indexes = np.repeat(starts - offsets[:-1], counts)
    indexes += np.arange(offsets[-1])
    return indexes


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), np.diff(
        counts_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
