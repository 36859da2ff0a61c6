"""Tests that token files round-trip the exact token IDs produced by the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanloom.llm import rans
from loanloom.llm.batches import load_tokenizer_definition
from loanloom.llm.queries import (
    COUNTING_TOKENIZER,
    END_ID,
    TRAINING_TOKENIZER,
    token_files,
)
from loanloom.llm.text_encoder import TextEncoder
from loanloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import documents, odd_corpus, generate_text
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    "it's",
    "'re",
    " ",
    "\n",
    "\t",
    "\x1c",
    " ",
    "é",
    "É",
    "ΟΔΟΣ",
    "漢",
    "😀",
    "12",
    "!?",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_token_ids(file, texts):
    encodings = Tokenizer.from_str(load_tokenizer_definition(file)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("file", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_cached_word_encoding_matches_full_text_tokenization(file, monkeypatch):
    monkeypatch.setattr("loanloom.llm.text_encoder._REMEMBERED_WORDS", 600)
    rng = random.Random(12)
    encoder = TextEncoder(load_tokenizer_definition(file))
    for batch_size in (200, 1, 200, 200, 200):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(file, texts)


@pytest.mark.parametrize("length", [1, 255, 256, 5000, 1_200_001])
@pytest.mark.parametrize("skew", [1.1, 50])
def test_blocks_round_trip_and_compress_near_entropy_limit(length, skew):
    tokens = (np.random.default_rng(13).zipf(skew, length) % 50_000).astype(np.uint32)
    table = rans.FrequencyTable.fit(tokens)
    block = rans.encode(tokens, table)
    assert np.array_equal(
        rans.decode(block, rans.FrequencyTable.from_bytes(table.to_bytes())), tokens
    )
    probabilities = np.bincount(tokens)[tokens] / length
    assert len(block.payload) <= -np.log2(probabilities).sum() / 8 * 1.01 + 4


def test_decoding_resumes_from_checkpoint_and_detects_corruption():
    tokens = np.random.default_rng(14).integers(300, size=1_200_000, dtype=np.uint32)
    table = rans.FrequencyTable.fit(tokens)
    block = rans.encode(tokens, table)
    assert np.array_equal(rans.decode_section(block, table, 2), tokens[2**20 :])
    # Flip one bit to deliberately corrupt the payload.
    flipped = (
        block.payload[:999] + bytes([block.payload[999] ^ 1]) + block.payload[1000:]
    )
    for corrupt_block in (
        block._replace(payload=flipped),
        block._replace(payload=block.payload[:400]),
        block._replace(crc32=0),
    ):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(corrupt_block, table)


def test_edge_case_corpus_preserves_all_rows_in_doc_id_order(spark, odd_corpus_dir):
    rows = odd_corpus()["documents"]
    expected = [
        (row["doc_id"], len(ids) + 1, zlib.crc32(np.array([*ids, END_ID], "<u4")))
        for row, ids in zip(
            rows,
            reference_token_ids(
                TRAINING_TOKENIZER, [row["text"] or "" for row in rows]
            ),
        )
    ]
    actual = sorted(
        token_files(spark, odd_corpus_dir).collect(), key=lambda row: row.start
    )
    assert sorted(
        ((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row["doc_id"] for row in rows[:-1]),
    ]


def test_shards_and_blocks_concatenate_into_single_token_stream(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(15)
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(120)]
    write_token_files(
        documents(spark, texts).repartition(5),
        str(tmp_path),
        TRAINING_TOKENIZER,
        END_ID,
        block_tokens=900,
    )
    stream = b"".join(
        ids
        for _, ids in sorted(
            rows_of(read_token_files(spark, str(tmp_path)).select("start", "token_ids"))
        )
    )
    assert np.frombuffer(stream, "<u4").tolist() == [
        token_id
        for ids in reference_token_ids(TRAINING_TOKENIZER, texts)
        for token_id in (*ids, END_ID)
    ]
    [(num_blocks, num_frequency_tables)] = rows_of(
        spark.read.parquet(str(tmp_path / "blocks")).selectExpr(
            "count(*)", "count(DISTINCT frequencies)"
        )
    )
    assert num_blocks > 2 * num_frequency_tables > 2


def test_single_file_splits_into_row_groups_decoded_by_multiple_tasks(
    spark, setting, tmp_path
):
    rng = random.Random(16)
    texts = [generate_text(rng, 2000) for _ in range(40)]
    docs_df = documents(spark, texts)
    write_token_files(
        docs_df,
        str(tmp_path),
        TRAINING_TOKENIZER,
        END_ID,
        block_tokens=2000,
        group_bytes=2**14,
    )
    [file] = (tmp_path / "blocks").glob("*.parquet")
    metadata = pq.read_metadata(file)
    assert metadata.num_rows < 100 and metadata.num_row_groups >= 4

    setting("spark.sql.files.maxPartitionBytes", str(2**15))
    tokens_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "token_ids", "spark_partition_id() AS task"
    )
    _, ids, partition_ids = zip(*sorted(rows_of(tokens_df)))
    assert len(set(partition_ids)) > 1
    assert [
        np.frombuffer(part, "<u4")[:-1].tolist() for part in ids
    ] == reference_token_ids(TRAINING_TOKENIZER, texts)
