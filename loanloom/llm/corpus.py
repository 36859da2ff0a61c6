"""Shared helpers for corpus operators: document and word definitions, and size-checked broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup_join
from loanloom.schemas import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns.

    Rows with a null id cannot be reported on and are dropped. Among duplicates, the row with the greatest text,
    language and source is kept. Text is only shuffled if duplicate ids exist.
    """
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    if (
        valid_df.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_df
    sort_key = F.struct(
        *(name for name in ("doc_id", "text", "lang", "source") if name in docs.columns)
    )
    row_struct = F.struct(*map(quoted, docs.columns))
    return (
        valid_df.groupBy("doc_id")
        .agg(F.max_by(row_struct, sort_key).alias("row"))
        .select("row.*")
    )


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns`` from deduplicated documents, replacing null text with an empty string."""
    deduplicated_df = deduplicate_documents(docs.select("doc_id", "text", *columns))
    return deduplicated_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *columns,
    )


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is in ``ids_df``, preserving all columns.

    The id set grows with the corpus, so this always uses a sort-merge join and never broadcasts.
    """
    matched_df = deduplicate_documents(docs).join(
        ids_df.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    return matched_df.select(*map(quoted, docs.columns))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. All-ASCII text uses ``lower``, which gives the same result much faster."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, alphabet.upper(), alphabet)
    )


def null_safe_join_key(*values: Column | str) -> Column:
    """Build a non-null join key that distinguishes null from every other value."""
    return F.to_json(F.array(*values))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the rows, cast to strings, fit in ``BROADCAST_BYTES``. This scans ``df``, so materialize it first."""
    size_bytes = df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is small. Larger ones use a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def left_join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join a materialized lookup table with one row per ``key``. Broadcast it if small, otherwise salt hot keys."""
    if is_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, "left")
    return lookup_join(fact_df, lookup_df, [key], salt_columns)
