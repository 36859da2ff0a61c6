"""Corpus jobs with production settings, each called as ``job(spark, data_dir)`` on a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.corpus import read_table
from loanloom.llm.decontamination import contamination
from loanloom.llm.identifiers import PII_KINDS
from loanloom.llm.lexical_search import rank_documents
from loanloom.llm.mixing import round_robin_weights, plan_mix
from loanloom.llm.near_duplicates import near_duplicate_classes
from loanloom.llm.quality import judge_quality
from loanloom.llm.repeated_spans import remove_repeated_spans
from loanloom.llm.sanitisation import sanitise
from loanloom.llm.secret_scan import GENERIC_RULES, scan_for_secrets
from loanloom.llm.token_counts import count_tokens
from loanloom.llm.token_files import read_token_files, write_token_files
from loanloom.llm.toxicity import classify_toxicity, train_network
from loanloom.llm.url_filter import UrlRule, host_reputation, classify_urls, label_pages
from loanloom.workspace import allocate_scratch_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with benchmark items, both exact and with a slop of 1."""
    overlaps = contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        slop=1,
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near_hit",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    scored = judge_quality(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. About 20% of ids are ``held_out`` from all training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = classify_toxicity(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using ``URL_RULES``, falling back to host and domain reputation.

    Pages are labelled by a toxicity network trained on the labelled documents.
    """
    pages = read_table(spark, data_dir, "pages")
    network = train_network(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return classify_urls(pages, host_reputation(label_pages(pages, network)), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence sequences and long passages duplicated from earlier documents."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("has_repeats", F.col("n_removed_sentences") > 0)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _span_report_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build columns with a count for each of ``base_kinds``, a digest of their spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(_filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sanitised text, counts and a digest of its PII spans, and all replaced spans."""
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_report_columns(PII_KINDS),
        (F.size("spans") > 0).alias("has_personal_data"),
        F.size(_filter_spans_by_kind("revealing")).cast("long").alias("n_revealing"),
        F.col("text").alias("sanitised_text"),
    )


def stored_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, read them back, and return each document's offset, token count and checksum."""
    path = output_dir or allocate_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, TRAINING_TOKENIZER, END_ID)
    stored_docs = read_token_files(docs.sparkSession, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files and return each document's position in the token stream and a checksum of its token ids."""
    return stored_tokens(read_table(spark, data_dir, "documents"), output_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(*SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to surface likely leaks and paraphrases."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's generic secret spans, plus all spans, including known formats."""
    findings = scan_for_secrets(read_table(spark, data_dir, "documents"))
    report_columns = _span_report_columns([rule.kind for rule in GENERIC_RULES])
    return findings.select(
        "doc_id", *report_columns, (F.size("spans") > 0).alias("has_secret")
    )
