"""Near-duplicate clustering using an inverted index over MinHash signatures.

1. Deduplicate documents with identical shingle sets, then index the rest by each (coordinate, value) token.
2. Apply prefix filtering. Similar documents collide on a minimum number of tokens, so documents with fewer shared
   tokens are pruned. The rest keep a prefix of their rarest tokens; any pair that reaches the minimum must share
   several prefix tokens.
3. Compare documents in tiles of bounded size. Each tile generates candidates from the prefix posting lists, probes the
   full lists only for those candidates, and verifies them on the full shingle sets. It emits one edge per component
   merge rather than all similar pairs.
4. Run two passes of tiles. The first groups likely duplicates, which connects even a huge cluster in linear work. The
   second builds a tile for every block pair that still shares enough prefix tokens across components, so tiling loses
   no edges. For hot tokens, block pairs are pruned using the exact bound from ``overlap_bounds``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import slices
from loanloom.llm.corpus import left_join_lookup, texts
from loanloom.llm.overlap_bounds import partner_limits
from loanloom.llm.shingles import compute_shingle_sets, compute_minhash_signatures
from loanloom.operators.components import connected_components
from loanloom.operators.joins import lookup_join
from loanloom.workspace import checkpoint, releasing_checkpoints

# A document occupies one block slot per this many bytes of text, rounded up.
_BYTES_PER_SLOT = 12_000
# A token's blocks are salted into buckets of about this size before the self-join.
_BLOCKS_PER_PIECE = 1024
# Prefixes are sized so that similar documents share this many prefix tokens, more than an incidental phrase yields.
_MIN_PREFIX_OVERLAP = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` bounds the false negative rate for a pair at the threshold; it is far lower for more similar pairs.
    """

    threshold: float = 0.75
    width: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate`` under the binomial distribution."""
        n = self.coordinates
        p = self.threshold
        miss_probability = 0.0
        for collisions in range(n):
            miss_probability += (
                math.comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if miss_probability > self.miss_rate:
                return max(collisions, 1)
        return n

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def prefix_overlap(self) -> int:
        return min(_MIN_PREFIX_OVERLAP, self.min_collisions)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2**20):
            hashes, offsets = compute_shingle_sets(batch["text"], self.width)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ]
            tokens = compute_minhash_signatures(
                hashes, offsets, self.coordinates
            ).ravel()
            rows = pa.ListArray.from_arrays(
                np.arange(0, len(tokens) + 1, self.coordinates, dtype=np.int32), tokens
            )
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                pa.array(digests, pa.binary()),
                rows,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "digest", "signature"]
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges that merge components with similar documents. Two-block tiles compare only across blocks."""
        # Sort so that a retried task returns the same edges regardless of input order.
        tile = tile.sort_by("doc_id")
        labels = tile["component"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        min_collisions = self.min_collisions
        ratio = self.ratio
        is_single_block = (blocks == blocks[0]).all()

        shared_tokens = tile["tokens"].combine_chunks()
        tokens, token_count = _dictionary_encode(
            shared_tokens.flatten(), shared_tokens.offsets.to_numpy()
        )
        hashes, offsets = compute_shingle_sets(
            tile["text"].combine_chunks(), self.width
        )
        shingle_sets, shingle_count = _dictionary_encode(pa.array(hashes), offsets)
        sizes = np.diff(offsets)
        # Posting lists are bitmaps over the tile's documents, filled in as each document is processed.
        prefix_postings, postings = np.zeros((2, token_count, len(tile)), bool)
        shingle_mask = np.zeros(shingle_count, bool)

        edges = []
        for doc, (doc_tokens, shingles) in enumerate(
            zip(tokens, shingle_sets, strict=True)
        ):
            prefix = doc_tokens[: len(doc_tokens) - min_collisions + 1]
            smaller = np.minimum(sizes, sizes[doc])
            larger = np.maximum(sizes, sizes[doc])
            passes_size_filter = smaller * ratio.denominator >= larger * ratio.numerator
            eligible = (
                passes_size_filter
                & (labels != labels[doc])
                & (is_single_block | (blocks != blocks[doc]))
            )
            candidates = np.flatnonzero(eligible & prefix_postings[prefix].any(axis=0))
            collisions = postings[np.ix_(doc_tokens, candidates)].sum(axis=0)
            ranking = np.argsort(-collisions, kind="stable")[
                : np.count_nonzero(collisions >= min_collisions)
            ]

            shingle_mask[shingles] = True
            for other in candidates[ranking].tolist():
                if labels[other] == labels[doc]:
                    continue
                common = np.count_nonzero(shingle_mask[shingle_sets[other]])
                if (
                    common * ratio.denominator
                    >= (len(shingles) + len(shingle_sets[other]) - common)
                    * ratio.numerator
                ):
                    low, high = sorted((labels[doc], labels[other]))
                    edges.append((high, low))
                    labels[labels == high] = low
            shingle_mask[shingles] = False
            prefix_postings[prefix, doc] = postings[doc_tokens, doc] = True
        nodes, neighbours = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": nodes, "neighbour": neighbours})


def _dictionary_encode(
    values: pa.Array, offsets: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Dictionary-encode flattened lists, returning each list's codes and the dictionary size."""
    encoded = values.dictionary_encode()
    return np.split(
        encoded.indices.to_numpy().astype(np.intp), offsets[1:-1] - offsets[0]
    ), len(encoded.dictionary)


@releasing_checkpoints
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_places: int = 256,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that document.
    A null, empty or blank text has no shingles and forms its own component. ``block_places`` is the block capacity in
    slots and does not affect the result. Null and duplicate ids are handled as in ``deduplicate_documents``.
    Empty input returns no rows. A long text is copied in full to each of its tiles and occupies slots by byte size.
    """
    docs = texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    sketches = checkpoint(docs.mapInArrow(similarity.sketch, schema))
    # Identical shingle sets have the same size and signature, so first() is deterministic here.
    sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "signature"))
    unique_sketches = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    slots = F.ceil(F.octet_length("text") / _BYTES_PER_SLOT)
    candidates = checkpoint(
        _find_candidate_documents(unique_sketches, similarity)
        .hint("merge")
        .join(docs, "doc_id")
        .withColumn("places", slots)
    )

    members = candidates.drop("text", "tokens").withColumn("component", F.col("doc_id"))
    for build_tiles in (
        _build_candidate_tiles,
        partial(_remaining_tiles, docs=candidates, similarity=similarity),
    ):
        tiles = build_tiles(members, block_places).join(
            candidates.select("doc_id", "text", "tokens"), "doc_id"
        )
        edges = tiles.groupBy("tile").applyInArrow(
            lambda tile: similarity.link_tile(tile), "node long, neighbour long"
        )
        merges = connected_components(checkpoint(edges)).selectExpr(
            "node AS component", "component AS merged"
        )
        merged = lookup_join(members, merges, ["component"], ["doc_id"])
        members = checkpoint(
            merged.withColumn("component", F.coalesce("merged", "component")).drop(
                "merged"
            )
        )

    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    doc_components = lookup_join(
        members.select("doc_id", "component"), component_ids, ["component"], ["doc_id"]
    )
    digest_components = unique_sketches.join(doc_components, "doc_id", "left").select(
        "digest", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    labelled = lookup_join(
        sketches.drop("signature"),
        checkpoint(digest_components),
        ["digest"],
        ["doc_id"],
    )
    component = F.coalesce("component_id", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _find_candidate_documents(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents with enough shared ``tokens`` (sorted rarest first), plus their ``prefix`` and ``homes``.

    ``homes`` holds two blocking keys, each the smallest document id in a prefix token's posting list. Near-duplicates
    usually share a key, and documents with very common prefix tokens are concentrated under those tokens' few keys.
    """
    postings = sketches.select("doc_id", F.explode("signature").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("leader")
    )
    candidates = (
        lookup_join(
            postings,
            token_stats.filter("length > 1"),
            ["token"],
            ["doc_id"],
            how="inner",
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "token", "leader"))).alias(
                "lists"
            )
        )
        .withColumn(
            "cut",
            F.size("lists") - similarity.min_collisions + similarity.prefix_overlap,
        )
        .filter(F.size("lists") >= similarity.min_collisions)
    )
    return candidates.selectExpr(
        "doc_id",
        "lists.token AS tokens",
        "slice(lists.token, 1, cut) AS prefix",
        "array(lists[cut - 1].leader, lists[int((cut - 1) / 2)].leader) AS homes",
    )


def _assign_blocks(members: DataFrame, block_places: int) -> DataFrame:
    """Add a ``block`` id from the key ``home``, salting keys over ``block_places`` slots by ``doc_id`` and ``draw``."""
    bucket_counts = members.groupBy("home").agg(
        F.ceil(F.sum("places") / block_places).alias("pieces")
    )
    with_bucket_counts = left_join_lookup(
        members, checkpoint(bucket_counts.filter("pieces > 1")), "home", ["doc_id"]
    )
    salt = F.pmod(F.xxhash64("doc_id", "draw"), F.coalesce("pieces", F.lit(1)))
    return with_bucket_counts.withColumn("block", F.xxhash64("home", salt))


def _build_candidate_tiles(members: DataFrame, block_places: int) -> DataFrame:
    """Assign each document to a single-block tile per blocking key. Overlapping blocks connect large clusters."""
    keyed_members = members.select(
        "doc_id", "component", "places", F.posexplode("homes").alias("draw", "home")
    )
    blocks = (
        _assign_blocks(keyed_members, block_places)
        .select("doc_id", "component", "block")
        .distinct()
    )
    return blocks.withColumn("tile", F.col("block"))


def _build_prefix_postings(
    members: DataFrame, block_places: int, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per member and prefix ``token``, with ``size`` and ``reach`` for members that have a hot token.

    A token is hot if its postings outside its largest component exceed one block's capacity. The ``reach`` bound is
    valid between any two members for which it is set.
    """
    postings = members.withColumn("token", F.explode("prefix"))
    slot_counts = postings.groupBy("token", "component").agg(
        F.sum("places").alias("load")
    )
    token_stats = slot_counts.groupBy("token").agg(
        (F.sum("load") - F.max("load") > block_places).alias("crowded")
    )
    hot_tokens = checkpoint(token_stats.filter("crowded"))
    hot_docs = (
        left_join_lookup(postings, hot_tokens, "token", ["doc_id"])
        .filter("crowded")
        .select("doc_id", "component")
        .distinct()
    )
    size_bounds = partner_limits(
        checkpoint(hot_docs).join(docs.select("doc_id", "text"), "doc_id"),
        similarity.width,
        similarity.ratio,
    )
    return members.join(size_bounds, "doc_id", "left").withColumn(
        "token", F.explode("prefix")
    )


def _find_candidate_block_pairs(postings: DataFrame) -> DataFrame:
    """Return, per ``token``, each ``block`` and ``other_block`` whose documents with that token could still match."""
    # "class" is null if the token occurs in several components within the block. "anchor" marks entries that could
    # contain the smaller document of a matching pair.
    entries = checkpoint(
        postings.groupBy("token", "block").agg(
            F.expr(
                "IF(min(component) = max(component), min(component), NULL) AS class"
            ),
            F.max("weight").alias("weight"),
            F.expr("IF(count(size) = count(*), min(size), NULL) AS size"),
            F.expr("IF(count(reach) = count(*), max(reach), NULL) AS reach"),
            F.expr("bool_or(coalesce(size <= reach, true)) AS anchor"),
        )
    )
    token_stats = entries.groupBy("token").agg(
        F.expr("max(struct(weight, class)).class AS largest"),
        F.ceil(F.count("*") / _BLOCKS_PER_PIECE).alias("pieces"),
    )
    entries = checkpoint(lookup_join(entries, token_stats, ["token"], ["block"]))

    # The anchor requirement is part of the join key, so a token with no anchors produces no rows to filter afterwards.
    left_entries = entries.filter("coalesce(class != largest, true)").selectExpr(
        "*",
        "coalesce(NOT anchor, false) AS anchors_only",
        "explode(sequence(0L, pieces - 1)) AS piece",
    )
    right_entries = entries.selectExpr(
        "token",
        "explode(IF(anchor, array(false, true), array(false))) AS anchors_only",
        "pmod(block, pieces) AS piece",
        *(f"{name} AS other_{name}" for name in ("block", "class", "size", "reach")),
    )
    return left_entries.join(right_entries, ["token", "anchors_only", "piece"]).filter(
        "coalesce(class != other_class, true) AND coalesce(size <= other_reach AND other_size <= reach, true)"
    )


def _remaining_tiles(
    members: DataFrame, block_places: int, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a tile for each block or block pair in which different components share enough prefix tokens.

    Large components get dedicated blocks. Blocks of a token's largest component are never paired with each other.
    """
    weights = members.groupBy("component").agg(F.sum("places").alias("weight"))
    weighted = left_join_lookup(
        members,
        checkpoint(weights.filter(F.col("weight") * 2 > block_places)),
        "component",
        ["doc_id"],
    )
    blocking_key = F.when(
        F.col("weight").isNull(), F.xxhash64(F.col("homes")[0])
    ).otherwise(F.col("component"))
    blocks = checkpoint(
        _assign_blocks(
            weighted.withColumns({"home": blocking_key, "draw": F.lit(0)}), block_places
        )
    )

    tiles = (
        _find_candidate_block_pairs(
            _build_prefix_postings(blocks, block_places, docs, similarity)
        )
        .groupBy(
            F.expr("array_distinct(sort_array(array(block, other_block))) AS tile")
        )
        .agg(F.count_distinct("token").alias("shared"))
        .filter(F.col("shared") >= similarity.prefix_overlap)
    )
    return tiles.select("tile", F.explode("tile").alias("block")).join(
        blocks.select("doc_id", "component", "block"), "block"
    )
