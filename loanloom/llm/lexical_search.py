"""Rank documents for a set of queries with exact BM25 search in integer arithmetic.

The corpus is stored once as term vectors that can be reused for any queries. Corpus statistics are computed over all
vectors. Each task then builds and searches blocked posting lists for its own documents, one segment at a time, keeping
each query's top-k scores across segments. Only those results leave the task, so postings are never shuffled and a term
that appears in every document does not become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    counts_to_offsets,
    cache_per_worker,
    slices,
    split_words,
    get_utf8_buffers,
)
from loanloom.llm.corpus import left_join_lookup, broadcast_if_small, texts
from loanloom.llm.geometric_blocks import IndexSegment, init_rankings
from loanloom.operators.frames import aggregate, union_all
from loanloom.workspace import checkpoint, releasing_checkpoints

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SEGMENT_CELLS, _SEGMENT_DOCS = 2**23, 4096
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, so scores and ties do not depend on summation order.

    A term's IDF weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, where N is the number of documents with at least
    one term. A score is the sum of weight times impact over the query's terms, including repeats.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 cannot be negative and b lies between 0 and 1, got {self}"
            )

    @staticmethod
    def rarity(doc_frequency: Column, num_docs: int) -> Column:
        return F.floor(
            1000 * F.log(F.lit(2.0 * num_docs + 2) / (2 * doc_frequency + 1))
        )

    def length_percent(
        self, lengths: list[int], num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return length normalisation factors in percent. Uses Python ints because the product can overflow 64 bits."""
        b = self.b_percent
        return np.array(
            [100 - b + b * length * num_docs // total_length for length in lengths],
            np.int64,
        )

    def impacts(self, counts: np.ndarray, length_percent: np.ndarray) -> np.ndarray:
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_percent)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2**21):
        data, offsets = get_utf8_buffers(batch["text"])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE)),
        ]
        words, lengths = split_words(
            pa.Array.from_buffers(pa.large_string(), len(batch), buffers)
        )
        encoded = words.dictionary_encode()
        keys = (
            np.repeat(np.arange(len(batch)), lengths) << 32 | encoded.indices.to_numpy()
        )
        keys, counts = np.unique(keys, return_counts=True)
        list_offsets = counts_to_offsets(
            np.bincount(keys >> 32, minlength=len(batch))
        ).astype(np.int32)
        terms = encoded.dictionary.cast(batch["text"].type).take(keys & 0xFFFFFFFF)
        list_arrays = [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (terms, counts.astype(np.int32))
        ]
        yield pa.record_batch(
            [batch[0], lengths, *list_arrays],
            names=[batch.schema[0].name, "length", "terms", "counts"],
        )


def _to_term_vectors(keyed_texts: DataFrame) -> DataFrame:
    key_col, key_type = keyed_texts.dtypes[0]
    return keyed_texts.mapInArrow(
        _count_terms,
        f"{key_col} {key_type}, length long, terms array<string>, counts array<int>",
    )


def build_term_vectors(docs: DataFrame) -> DataFrame:
    """Return the ``length`` in terms, distinct ``terms`` and their ``counts`` for each document that has any terms.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null or empty text has
    no terms. A long text is processed in one task, using about ten times its size in memory. Null and duplicate ids
    are handled as in ``deduplicate_documents``.
    """
    return _to_term_vectors(texts(docs)).filter("length > 0")


class _QueryBlock:
    """A bounded batch of queries and the corpus statistics needed to score them against each partition."""

    def __init__(
        self,
        query_terms: pa.Table,
        corpus_stats: tuple[int, int],
        k: int,
        scoring: Bm25,
        block_size: int,
    ) -> None:
        query_terms = query_terms.sort_by(
            [("rarity", "descending"), ("term", "ascending")]
        )
        items, terms = (
            query_terms[name].combine_chunks().dictionary_encode()
            for name in ("item_id", "term")
        )
        self._item_ids = items.dictionary
        self._vocabulary = terms.dictionary
        idf_weights = query_terms["rarity"].to_numpy()
        self._entries = (
            items.indices.to_numpy(),
            terms.indices.to_numpy(),
            idf_weights * query_terms["repeats"].to_numpy(),
        )
        self._rarities = idf_weights[
            np.unique(terms.indices.to_numpy(), return_index=True)[1]
        ]
        self._corpus = corpus_stats
        self._k = k
        self._scoring = scoring
        self._block_size = block_size

    def best_of(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = init_rankings(*self._entries, self._k)
        segment_size = min(
            _SEGMENT_DOCS,
            math.ceil(_SEGMENT_CELLS / max(len(self._vocabulary), len(rankings))),
        )
        for batch in batches:
            for start in range(0, len(batch), segment_size):
                self._segment(batch.slice(start, segment_size)).search(rankings)
        query_indices = np.repeat(
            np.arange(len(rankings)), [len(ranking.scores) for ranking in rankings]
        )
        doc_ids, scores = np.concatenate(
            [(ranking.doc_ids, ranking.scores) for ranking in rankings], axis=1
        )
        yield pa.record_batch(
            [self._item_ids.take(query_indices), doc_ids, scores],
            names=["item_id", "doc_id", "score"],
        )

    def _segment(self, vectors: pa.RecordBatch) -> IndexSegment:
        terms = (
            pc.index_in(vectors["terms"].flatten(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        matched_indices = np.flatnonzero(terms >= 0)
        docs = np.repeat(
            np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
        )[matched_indices]
        counts = (
            vectors["counts"].flatten().to_numpy()[matched_indices].astype(np.int64)
        )
        length_norms = self._scoring.length_percent(
            vectors["length"].to_pylist(), *self._corpus
        )
        postings = (
            docs,
            terms[matched_indices],
            self._scoring.impacts(counts, length_norms[docs]),
        )
        return IndexSegment(
            vectors["doc_id"].to_numpy(), postings, self._rarities, self._block_size
        )


@releasing_checkpoints
def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_size: int = 8,
    terms_per_pass: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``vectors`` is the stored output of ``build_term_vectors``, and ``queries`` has ``item_id`` and ``text``. Only
    positive scores are returned, with ties broken by ascending id. A query with a null id or no terms yields no rows,
    and the result is empty if either input is empty. Queries are deduplicated by ``item_id``, keeping ``max(text)``.

    Queries are broadcast in blocks of about ``terms_per_pass`` terms, plus or minus the longest query, and each block
    requires one pass over the vectors. Neither ``terms_per_pass`` nor the posting list ``block_size`` affects the
    result.
    """
    if k < 1:
        raise ValueError(f"k counts the documents to return, got {k}")
    corpus_stats = tuple(vectors.selectExpr("count(*)", "sum(length)").first())
    query_terms = checkpoint(
        _weight_query_terms(vectors, queries, corpus_stats[0], scoring)
    )
    num_passes = math.ceil(query_terms.count() / terms_per_pass)

    results = [
        query_terms.selectExpr("item_id", "0L AS doc_id", "0L AS score").limit(0)
    ]
    for pass_idx in range(num_passes):
        pass_terms = query_terms.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(num_passes)) == pass_idx
        ).toArrow()
        if len(pass_terms):
            block = _QueryBlock(pass_terms, corpus_stats, k, scoring, block_size)
            results.append(checkpoint(_top_k_per_partition(vectors, block, results[0])))
    # Every partition emits candidates for every query, so merge in two stages, salting the first.
    partial_top_k = _select_top_k(
        union_all(results), k, F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_FAN_IN))
    )
    return _select_top_k(partial_top_k, k).select("item_id", "rank", "doc_id", "score")


@releasing_checkpoints
def rank_documents(docs: DataFrame, queries: DataFrame, **options) -> DataFrame:
    """Run ``search`` over the full texts of ``docs``, for a corpus whose term vectors will not be reused."""
    return search(checkpoint(build_term_vectors(docs)), queries, **options)


def _weight_query_terms(
    vectors: DataFrame, queries: DataFrame, num_docs: int, scoring: Bm25
) -> DataFrame:
    """Return ``item_id``, ``term``, ``repeats`` and ``rarity`` (IDF) for query terms that can contribute to a score."""
    valid_queries = queries.select("item_id", "text").filter("item_id IS NOT NULL")
    query_vectors = _to_term_vectors(
        aggregate(valid_queries, ["item_id"], {"text": "coalesce(max(text), '')"})
    )
    query_terms = checkpoint(
        query_vectors.selectExpr(
            "item_id", "inline(arrays_zip(terms, counts)) AS (term, repeats)"
        )
    )
    distinct_terms = broadcast_if_small(
        checkpoint(query_terms.select("term").distinct())
    )
    # Aggregate before joining, so a common term contributes only one row per task to any shuffle.
    doc_frequencies = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .join(distinct_terms, "term")
    )
    idf_weights = checkpoint(
        doc_frequencies.select(
            "term", scoring.rarity(F.col("count"), num_docs).alias("rarity")
        )
    )
    return left_join_lookup(query_terms, idf_weights, "term", ["item_id"]).filter(
        "rarity > 0"
    )


def _top_k_per_partition(
    vectors: DataFrame, block: _QueryBlock, schema_template: DataFrame
) -> DataFrame:
    get_block = cache_per_worker(vectors.sparkSession, lambda: block)
    projected = vectors.select("doc_id", "length", "terms", "counts")
    return projected.mapInArrow(
        lambda batches: get_block().best_of(batches), schema_template.schema
    )


def _select_top_k(candidates: DataFrame, k: int, *salt: Column) -> DataFrame:
    rank_window = Window.partitionBy("item_id", *salt).orderBy(
        F.desc("score"), "doc_id"
    )
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
