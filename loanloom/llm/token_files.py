"""Write a corpus as entropy-coded token ids sorted by ``doc_id``, and read it back in parallel.

A token directory contains two Parquet tables, so Spark's commit protocol handles executor failures:

``blocks``
    One row per independent rANS block of whole documents: its ``shard``, its token ``offset`` within that shard, the
    document ids and lengths, the frequency table, the checkpoints, the payload and a CRC-32 of the token ids. Blocks in
    a segment share a frequency table fitted to all its tokens, which Parquet's dictionary encoding stores once.
``shards``
    The ``start`` offset of each shard in the global token stream. Written last; without it the directory is incomplete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm import rans
from loanloom.llm.batches import (
    counts_to_offsets,
    cache_per_worker,
    split_by_budget,
    slices,
    load_tokenizer_definition,
)
from loanloom.llm.corpus import broadcast_if_small
from loanloom.llm.text_encoder import TextEncoder

_SEGMENT_TEXT_BYTES = 12 * 2**20
# Each row is a block of about 1 MB, and by default Parquet buffers 100 rows before checking their size.
# Checking after every row keeps row groups small, which bounds task memory and lets several tasks decode one file.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
        "n_tokens": pa.int64(),
        "lanes": pa.int32(),
        "checkpoints": pa.binary(),
        "payload": pa.binary(),
        "crc32": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 2**20,
    group_bytes: int = 2**24,
) -> None:
    """Encode each row's full text, followed by ``end_id``, into a new token directory at ``path``.

    Null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written, consecutively, because a
    data mix repeats documents intentionally. Null ids sort first, and ties are broken by a hash of the text. Empty
    input produces a directory with no blocks. ``block_tokens`` and ``group_bytes`` set the approximate block and row
    group sizes.
    """
    spark = docs.sparkSession
    encoder = cache_per_worker(
        spark, partial(TextEncoder, load_tokenizer_definition(tokenizer_file))
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    normalized_docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_docs = normalized_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = sorted_docs.mapInArrow(
        partial(_encode_shard, encoder, end_id, block_tokens),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks.write.options(**_BLOCK_FILE_OPTIONS).option(
        "parquet.block.size", group_bytes
    ).parquet(f"{path}/blocks")

    # One row per task of the write above.
    shard_sizes = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", start_offset.alias("start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the token directory at ``path`` into one row per document.

    The columns are ``doc_id``, ``start`` (offset in the token stream), ``n_tokens`` and ``token_ids`` (little-endian
    uint32). Decoding raises an error if a block fails checkpoint or checksum validation.
    """
    shards = spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    blocks = _read_blocks(spark, path).join(broadcast_if_small(shards), "shard")
    return blocks.mapInArrow(_decode_blocks, from_arrow_schema(_DOCUMENT_SCHEMA))


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(f"{path}/blocks")


def _encode_shard(
    encoder: Callable[[], TextEncoder],
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    offset = 0
    for segment in slices(batches, _SEGMENT_TEXT_BYTES):
        token_ids, token_counts = encoder().encode(segment["text"])
        tokens = np.insert(token_ids, np.cumsum(token_counts), end_id)
        doc_lengths = token_counts + 1
        freq_table = rans.FrequencyTable.fit(tokens)
        doc_offsets = counts_to_offsets(doc_lengths)
        segment_fields = {"shard": shard_id, "frequencies": freq_table.to_bytes()}
        for start, end in split_by_budget(doc_lengths, block_tokens):
            block = rans.encode(
                tokens[doc_offsets[start] : doc_offsets[end]], freq_table
            )
            doc_fields = {
                "doc_ids": segment["doc_id"][start:end].to_pylist(),
                "lengths": doc_lengths[start:end],
            }
            yield pa.RecordBatch.from_pylist(
                [{**segment_fields, **doc_fields, **block._asdict(), "offset": offset}],
                _BLOCK_SCHEMA,
            )
            offset += block.n_tokens


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cached_table_bytes, freq_table = None, None
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        if row["frequencies"] != cached_table_bytes:
            cached_table_bytes = row["frequencies"]
            freq_table = rans.FrequencyTable.from_bytes(row["frequencies"])
        tokens = rans.decode(
            rans.Block(*(row[field] for field in rans.Block._fields)), freq_table
        )
        doc_offsets = counts_to_offsets(row["lengths"])
        buffers = [
            None,
            pa.py_buffer((4 * doc_offsets).astype(np.int32)),
            pa.py_buffer(tokens.astype("<u4", copy=False)),
        ]
        token_ids = pa.Array.from_buffers(pa.binary(), len(row["lengths"]), buffers)
        columns = [
            row["doc_ids"],
            row["start"] + row["offset"] + doc_offsets[:-1],
            row["lengths"],
            token_ids,
        ]
        yield pa.record_batch(columns, _DOCUMENT_SCHEMA)
