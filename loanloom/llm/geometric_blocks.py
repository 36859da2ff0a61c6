"""Exact top-k search over posting lists partitioned into blocks of similar documents (after Bruch et al., 2024).

A block's summary is the element-wise maximum of its document vectors. Weights are non-negative, so a query's dot
product with the summary is an upper bound on the score of any document in the block. Summaries are neither pruned nor
rounded, and a block is skipped only if this bound is below the query's k-th best score.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from loanloom.llm.batches import counts_to_offsets, concat_ranges

_SKETCH_DIMENSIONS = 64


class QueryTopK:
    """Track the current top-k documents for a query, given as ascending ``terms`` with positive ``weights``."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int) -> None:
        self.terms = terms
        self.weights = weights
        self._k = k
        self.doc_ids = self.scores = np.empty(0, np.int64)
        # Minimum score a document needs to be considered for the top k.
        self.threshold = 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self.threshold
        if meets_threshold.any():
            doc_ids = np.append(self.doc_ids, doc_ids[meets_threshold])
            scores = np.append(self.scores, scores[meets_threshold])
            top_indices = np.lexsort((doc_ids, -scores))[: self._k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
            if len(top_indices) == self._k:
                self.threshold = int(self.scores[-1])


class BlockedPostingList(NamedTuple):
    """One row of ``members`` and ``summaries`` per block. Members are padded with the segment's blank document."""

    members: np.ndarray
    summaries: np.ndarray


class IndexSegment:
    """Inverted index over a bounded batch of documents. Term ids are ordered from rarest to most common.

    Vectors store each impact's rank within the segment, which preserves maxima and takes fewer bytes.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        postings: tuple[np.ndarray, np.ndarray, np.ndarray],
        idf_weights: np.ndarray,
        block_size: int,
    ) -> None:
        """Index ``postings`` (document indices, terms, positive impacts), with one ``idf_weights`` entry per term."""
        docs, terms, impacts = postings
        self.doc_ids = doc_ids
        self._block_size = block_size
        self._blank = len(doc_ids)
        self.impacts, ranks = np.unique(np.append(impacts, 0), return_inverse=True)
        self.vectors = np.zeros(
            (len(doc_ids) + 1, len(idf_weights)), np.min_scalar_type(len(self.impacts))
        )
        self.vectors[docs, terms] = ranks[:-1]
        self._postings = docs[np.argsort(terms, kind="stable")]
        self._list_starts = counts_to_offsets(
            np.bincount(terms, minlength=len(idf_weights))
        ).tolist()
        self._directions = _sketch(
            docs, terms, impacts * idf_weights[terms], len(doc_ids)
        )

    def blocked_list(self, term: int) -> BlockedPostingList:
        """Cluster a posting list into blocks by cosine similarity, using evenly spaced members as centroids.

        Clusters larger than a block are split in order of similarity to their centroid.
        """
        docs = self._postings[self._list_starts[term] : self._list_starts[term + 1]]
        block_size = self._block_size
        members = docs[None, :]
        if len(docs) > block_size:
            similarities = np.einsum(
                "dk,ck->dc",
                self._directions[docs],
                self._directions[docs[::block_size]],
            )
            clusters = similarities.argmax(axis=1)
            cluster_sizes = np.bincount(clusters)
            block_offsets = counts_to_offsets(-(-cluster_sizes // block_size))
            members = np.full((block_offsets[-1], block_size), self._blank)
            members.flat[
                concat_ranges(block_offsets[:-1] * block_size, cluster_sizes)
            ] = docs[np.lexsort((-similarities.max(axis=1), clusters))]
        return BlockedPostingList(members, self.vectors[members].max(axis=1, initial=0))

    def search(self, rankings: list[QueryTopK]) -> int:
        """Update each ranking with every document that could enter its top k, and return the number scored.

        Posting lists are traversed rarest first, and each is split into blocks once for all queries. A document is
        scored or pruned in the first of a query's lists that contains it, so later bounds exclude earlier terms. A
        list is skipped entirely if the segment-level upper bound is below the threshold.
        """
        max_impacts = self.impacts[self.vectors.max(axis=0)]
        queries_by_term: dict[int, list[tuple[int, int, int]]] = {}
        for query_idx, ranking in enumerate(rankings):
            max_scores = max_impacts[ranking.terms] * ranking.weights
            suffix_bounds = np.cumsum(max_scores[::-1])[::-1].tolist()
            for term_idx in np.flatnonzero(max_scores).tolist():
                queries_by_term.setdefault(int(ranking.terms[term_idx]), []).append(
                    (query_idx, term_idx, suffix_bounds[term_idx])
                )

        visited = np.zeros((len(rankings), len(self.vectors)), bool)
        visited[:, self._blank] = True
        num_scored = 0
        for term in sorted(queries_by_term):
            active_queries = [
                (query_idx, term_idx)
                for query_idx, term_idx, bound in queries_by_term[term]
                if bound >= rankings[query_idx].threshold
            ]
            blocks = self.blocked_list(term) if active_queries else None
            for query_idx, term_idx in active_queries:
                ranking = rankings[query_idx]
                terms = ranking.terms[term_idx:]
                weights = ranking.weights[term_idx:]
                docs = blocks.members[
                    self.impacts[blocks.summaries[:, terms]] @ weights
                    >= ranking.threshold
                ]
                docs = docs[~visited[query_idx, docs]]
                ranking.offer(
                    self.doc_ids[docs],
                    self.impacts[self.vectors[docs[:, None], terms]] @ weights,
                )
                visited[query_idx, blocks.members] = True
                num_scored += len(docs)
        return num_scored


def init_rankings(
    query_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
) -> list[QueryTopK]:
    """Create an empty ranking per query from parallel arrays of zero-based query indices, terms and weights."""
    order = np.lexsort((terms, query_indices))
    bounds = pairwise(counts_to_offsets(np.bincount(query_indices)))
    return [
        QueryTopK(terms[order[start:end]], weights[order[start:end]], k)
        for start, end in bounds
    ]


def _sketch(
    docs: np.ndarray, terms: np.ndarray, values: np.ndarray, num_docs: int
) -> np.ndarray:
    """Project documents to low-dimensional unit vectors by signed feature hashing, roughly preserving angles."""
    hashes = np.random.default_rng(0).integers(
        2 * _SKETCH_DIMENSIONS, size=terms.max(initial=0) + 1
    )[terms]
    sums = np.bincount(
        docs * _SKETCH_DIMENSIONS + hashes // 2,
        values * (hashes % 2 - 0.5),
        num_docs * _SKETCH_DIMENSIONS,
    )
    sums = sums.reshape(num_docs, _SKETCH_DIMENSIONS)
    return (
        sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)
