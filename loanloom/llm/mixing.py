"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame functions.

For example, upsampling a source by 2.4 includes two copies of every document. The remaining 0.4 of its words are
sampled without replacement: documents are ranked by the odds of a uniform random number divided by their inclusion
odds, and the sample is the prefix of that ranking whose word count is closest to the remaining target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.corpus import (
    WORD_PATTERN,
    left_join_lookup,
    deduplicate_documents,
    null_safe_join_key,
    texts,
)
from loanloom.schemas import quoted
from loanloom.workspace import checkpoint, releasing_checkpoints


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.array(*(F.lit(float(weight)) for weight in weights)),
        source_idx % len(weights),
    )


def add_source_targets(
    sources: DataFrame, weight: Column, scale: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weighted share of ``scale`` times the total words, capped at ``max_epochs``.

    Any excess over a source's cap is redistributed to the others by weight. Sources reach their caps in order of size
    divided by weight, so the final words per unit of weight is the maximum over all prefixes of capped sources.
    The unpartitioned windows contain only one row per source in the mix.
    """
    weighted_sources = sources.withColumns(
        {
            "weight": F.greatest(weight, F.lit(0.0)),
            "cap": F.col("source_size") * max_epochs,
        }
    )
    saturation_window = Window.orderBy(F.try_divide("cap", "weight"), "source_key")
    capped_words = F.sum(F.when(F.col("weight") > 0, F.col("cap"))).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("cap", "weight").desc(), F.desc("source_key"))
    )
    global_window = Window.partitionBy()
    remaining_words = F.sum("source_size").over(global_window) * scale - F.coalesce(
        capped_words, F.lit(0)
    )
    levels = weighted_sources.withColumn(
        "level", F.try_divide(remaining_words, uncapped_weight)
    )
    words_per_weight = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return levels.withColumn(
        "target", F.least("cap", words_per_weight * F.col("weight"))
    ).drop("cap", "level")


@releasing_checkpoints
def plan_mix(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: int = 3,
    preference: Callable[[Column], Column] = F.sqrt,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    ``weight`` is an expression over ``source`` and ``source_size``; null or negative weights are treated as zero.
    Inclusion probabilities are proportional to ``preference(size)``. The default slightly favours long documents, so
    those that could make a source miss its target are decided first. Each source is within half a document of its
    target. Empty input returns no rows, and the only cost of a long text is counting its words.

    Results are deterministic: random numbers are hashes of the id and ``seed``, and ties are broken by ascending id.
    A null source is treated as its own source. Null or empty text has size 0 and no copies. Null and duplicate ids
    are handled as in ``deduplicate_documents``.
    """
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = checkpoint(
        texts(docs, "source").select("doc_id", "source", word_count.alias("size"))
    ).withColumns(
        {
            "source_key": null_safe_join_key("source"),
            "preference": F.ceil(preference(F.col("size")) * 1024),
        }
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("preference").cast("decimal(18)") * F.col("size"))
        .cast("double")
        .alias("preferred_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("buckets"),
    )
    targets = checkpoint(
        add_source_targets(sources, weight, scale, max_epochs).drop("source")
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    allocated = left_join_lookup(
        doc_sizes, targets, "source_key", ["doc_id"]
    ).withColumn("whole", full_epochs)
    ranked = _add_pareto_rank(
        allocated.withColumn("owed", F.expr("target - whole * source_size")), seed
    )
    is_sampled = F.col("words_before") + F.col("size") / 2 < F.col("owed")
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("long")
    ).otherwise(0)
    return _add_preceding_word_count(ranked).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _add_pareto_rank(allocated: DataFrame, seed: int) -> DataFrame:
    """Add the Pareto ``rank`` and an order-preserving ``bucket`` holding about sqrt(n) of a source's n documents.

    Documents with an inclusion probability of at least 1 are always selected, and sort first in negative buckets.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    inclusion_prob = F.try_divide(F.col("owed") * F.col("preference"), "preferred_size")
    rank = F.try_divide(_odds(uniform), _odds(inclusion_prob))
    # Scaling by the source's mean inclusion odds maps ranks back to the odds of a roughly uniform variable.
    scaled_rank = rank * _odds(F.try_divide("owed", "source_size"))
    random_bucket = F.floor(uniform * F.col("buckets"))
    bucket = F.when(inclusion_prob >= 1, -1 - random_bucket).otherwise(
        F.floor((1 - 1 / (1 + scaled_rank)) * F.col("buckets"))
    )
    excluded_bucket = F.col("buckets") + 1 + random_bucket
    return allocated.withColumns(
        {"rank": rank, "bucket": F.coalesce(bucket, excluded_bucket)}
    )


def _add_preceding_word_count(ranked: DataFrame) -> DataFrame:
    """Add the running word count before each document in its source's ranking, without sorting a source in one task."""
    keys = ["source_key", "bucket"]
    bucket_totals = ranked.groupBy(*keys).agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("bucket")
    ) - F.col("words")
    offsets = bucket_totals.select(*keys, bucket_offset.alias("offset"))
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("rank", "doc_id")
    ) - F.col("size")
    return ranked.join(offsets, keys).withColumn(
        "words_before", F.col("offset") + offset_in_bucket
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its ``copies`` count in ``plan``, preserving all columns including ``doc_id``."""
    rows = deduplicate_documents(docs).select(
        F.struct(*map(quoted, docs.columns)).alias("row")
    )
    selected = rows.join(
        plan.filter("copies > 0").hint("merge"), F.col("row.doc_id") == F.col("doc_id")
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
