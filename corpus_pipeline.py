"""Build training tokens from raw documents: quality filtering, deduplication, decontamination, mixing and encoding.

Each stage has the signature ``stage(spark, docs, data_dir)`` and consumes the previous stage's output. All but the last
preserve their input columns, including extra ones. The filtering and mixing stages drop rows with a null ``doc_id`` and
deduplicate on ``doc_id``. Null text fails the quality rules, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.corpus import filter_documents_by_id, read_table
from loanloom.llm.decontamination import contamination
from loanloom.llm.mixing import apply_mix, round_robin_weights, plan_mix
from loanloom.llm.near_duplicates import near_duplicate_classes
from loanloom.llm.quality import judge_quality
from loanloom.llm.queries import SOURCE_WEIGHTS, stored_tokens
from loanloom.workspace import checkpoint, releasing_checkpoints


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are not outliers for their language and source."""
    return filter_documents_by_id(docs, judge_quality(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return filter_documents_by_id(docs, near_duplicate_classes(docs).filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any item in the ``benchmark`` table."""
    contamination_df = contamination(docs, read_table(spark, data_dir, "benchmark"))
    return filter_documents_by_id(docs, contamination_df.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source's share of the word count matches its weight."""
    return apply_mix(docs, plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS)))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including repeats, to token files, then read back and return each row's location and checksum."""
    return stored_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


@releasing_checkpoints
def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing intermediate results as Parquet in the shared directory.

    Token files go to ``output_dir``, which must not already contain any. It defaults to the shared directory.
    """
    docs = read_table(spark, data_dir, "documents")
    *preprocessing_stages, (_, encode) = STAGES
    for _, stage in preprocessing_stages:
        docs = checkpoint(stage(spark, docs, data_dir))
    return encode(spark, docs, data_dir, output_dir)
