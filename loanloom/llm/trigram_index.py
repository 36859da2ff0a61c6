"""An inverted trigram index over a corpus, used to find candidate documents for any regular expression.

The index is partitioned into segments of a few megabytes of text, with one row per segment and trigram. This keeps
posting lists short even for frequent trigrams, and lists are intersected within each segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.batches import counts_to_offsets, slices, get_utf8_buffers
from loanloom.llm.corpus import texts
from loanloom.llm.trigram_query import TrigramQuery

_SEGMENT_BYTES, _SEGMENT_DOCS = 2**21, 2**16
# Sentinel trigram for the row that lists a segment's document ids. Postings refer to positions in this list.
_DIRECTORY_KEY = -1


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Index the full texts as ``segment``, ``trigram`` and ``postings`` rows, to be stored as Parquet.

    A segment is identified by its first ``doc_id``. Postings are document positions within the segment, delta-encoded
    as 16-bit integers. Null texts and texts under three bytes appear in no posting list. A very long text is indexed in
    a single task, using about 20 times its size in memory. Null and duplicate ids are handled as in
    ``deduplicate_documents``.
    """
    return texts(docs).mapInArrow(
        _index_batches, "segment long, trigram int, postings binary"
    )


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _SEGMENT_BYTES):
        for start in range(0, len(batch), _SEGMENT_DOCS):
            yield _index_segment(batch.slice(start, _SEGMENT_DOCS))


def _index_segment(segment: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = get_utf8_buffers(segment["text"])
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    doc_indices = np.repeat(np.arange(len(segment), dtype=np.uint16), np.diff(offsets))
    keys = data[:-2].astype(np.int64)
    for bits, field in ((8, data[1:-1]), (8, data[2:]), (16, doc_indices[2:])):
        keys <<= bits
        keys |= field
    keys = keys[doc_indices[:-2] == doc_indices[2:]]
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) > 0]

    starts = np.flatnonzero(np.diff(keys >> 16, prepend=-1))
    deltas = np.diff(keys & 0xFFFF, prepend=0)
    deltas[starts] = keys[starts] & 0xFFFF
    doc_ids = segment["doc_id"].to_numpy().astype("<i8")
    posting_offsets = np.append(
        0, doc_ids.nbytes + 2 * np.append(starts, len(keys))
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(posting_offsets),
        pa.py_buffer(doc_ids.tobytes() + deltas.astype("<u2").tobytes()),
    ]
    trigrams = np.append(_DIRECTORY_KEY, keys[starts] >> 16).astype(np.int32)
    columns = [
        np.full(len(trigrams), doc_ids[0]),
        trigrams,
        pa.Array.from_buffers(pa.binary(), len(trigrams), buffers),
    ]
    return pa.record_batch(columns, names=["segment", "trigram", "postings"])


def find_candidates(index: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` in a stored index that matches any of ``queries``, with the ids of the matching queries."""
    lookup_keys = sorted(
        {_DIRECTORY_KEY}.union(*(query.trigrams() for query in queries.values()))
    )
    postings_by_segment = index.filter(
        f"trigram IN ({', '.join(map(str, lookup_keys))})"
    ).groupBy("segment")
    return postings_by_segment.applyInArrow(
        lambda segment: _find_segment_candidates(segment, queries),
        "doc_id long, queries array<int>",
    )


def _find_segment_candidates(
    segment: pa.Table, queries: Mapping[int, TrigramQuery]
) -> pa.Table:
    postings = dict(
        zip(
            segment["trigram"].to_pylist(), segment["postings"].to_pylist(), strict=True
        )
    )
    doc_ids = np.frombuffer(postings[_DIRECTORY_KEY], "<i8")

    def evaluate_query(node: TrigramQuery | int) -> np.ndarray:
        if isinstance(node, TrigramQuery):
            child_masks = np.array(
                [evaluate_query(child) for child in node.parts], bool
            ).reshape(-1, len(doc_ids))
            return (
                child_masks.all(axis=0) if node.needs_all else child_masks.any(axis=0)
            )
        has_trigram = np.zeros(len(doc_ids), bool)
        has_trigram[np.cumsum(np.frombuffer(postings.get(node, b""), "<u2"))] = True
        return has_trigram

    matches = (
        np.array([evaluate_query(query) for query in queries.values()], bool)
        .reshape(-1, len(doc_ids))
        .T
    )
    query_ids = np.array(list(queries), np.int32)[np.nonzero(matches)[1]]
    query_ids_per_doc = pa.ListArray.from_arrays(
        counts_to_offsets(matches.sum(axis=1)).astype(np.int32), query_ids
    )
    return pa.table({"doc_id": doc_ids, "queries": query_ids_per_doc}).filter(
        matches.any(axis=1)
    )
