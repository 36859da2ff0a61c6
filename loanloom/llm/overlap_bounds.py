"""Exact size bounds for pruning candidates when a posting list is too long to compare every pair of blocks.

Pages built from one template collide on most MinHash coordinates without meeting the similarity threshold. Two sets of
sizes ``a`` and ``b`` need at least ``t * (a + b) / (1 + t)`` common shingles to reach a Jaccard similarity of ``t``.
A document's overlap with one in another component is at most the number of its shingles that occur outside its own
component, which gives an upper bound on the size of any match. The smaller document of a similar pair must therefore
be within its own bound, a condition that such template pages fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import slices
from loanloom.llm.shingles import compute_shingle_sets
from loanloom.operators.joins import lookup_join
from loanloom.workspace import checkpoint, releasing_checkpoints


@releasing_checkpoints
def partner_limits(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the shingle set ``size`` and ``reach`` for each row of ``docs`` (``doc_id``, ``component``, ``text``).

    ``reach`` is an upper bound on the shingle count of any similar document in another component of ``docs``. Every
    shingle is shuffled, so pass only the documents that need a bound.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2**20):
            hashes, offsets = compute_shingle_sets(batch["text"], width)
            shingle_sets = pa.ListArray.from_arrays(
                offsets.astype("int32"), hashes.view("int64")
            )
            yield batch.select(["doc_id", "component"]).append_column(
                "shingles", shingle_sets
            )

    shingle_sets = checkpoint(
        docs.mapInArrow(
            shingle_batches, "doc_id long, component long, shingles array<long>"
        )
    )
    postings = shingle_sets.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter("crosses"), ["shingle"], ["doc_id"], how="inner"
    )
    doc_sizes = shingle_sets.select("doc_id", F.size("shingles").alias("size"))
    max_pair_size = f"(coalesce(count, 0) * {threshold.numerator + threshold.denominator}) div {threshold.numerator}"
    return doc_sizes.join(
        shared_postings.groupBy("doc_id").count(), "doc_id", "left"
    ).selectExpr("doc_id", "size", f"{max_pair_size} - size AS reach")
