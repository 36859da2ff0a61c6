"""Tests that CSV ingestion loses no records with default options. All names and malformed files are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.layers.queries import bronze_attributes
from loanloom.operators.frames import MissingColumnsError
from loanloom.plans.backfill import ingest_bronze
from loanloom.plans.line_accounts import line_counts
from loanloom.plans.queries import backfill_all_layers
from loanloom.schemas import ATTRIBUTES, FEEDS
from loanloom.sources.csv_feed import MalformedFileError, _find_header_lines
from loanloom.sources.csv_grammar import STRICT, TOLERANT
from loanloom.sources.feeds import Feeds
from loanloom.sources.store import Store
from loanloom.streaming.queries import stream_silver_attributes
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_executed_plan,
    rows_of,
    collect_column,
)

HEADER = "Customer_ID,Name,Age,SSN,Occupation,snapshot_date"
JUNE = date(2023, 6, 1)
MULTILINE_CSV = f'{HEADER}\nCU1,"two\nlines",1,,,{JUNE}\nCU2,plain,2,,,{JUNE}\nCU3,"a ""b""\n\nc",3,,,{JUNE}\n'


def write_source_files(folder, **files):
    (folder / "customer_attributes").mkdir()
    for name, content in files.items():
        (folder / "customer_attributes" / f"{name}.csv").write_text(content, newline="")
    return str(folder)


@pytest.mark.parametrize("job", [bronze_attributes, stream_silver_attributes])
def test_quoted_line_breaks_are_preserved(spark, tmp_path, job):
    result_df = job(spark, write_source_files(tmp_path, a=MULTILINE_CSV), [JUNE])
    assert sorted(collect_column(result_df, "name")) == [
        'a "b"\n\nc',
        "plain",
        "two\nlines",
    ]


def test_reads_files_with_different_schemas(spark, tmp_path):
    files = {
        "breaks": MULTILINE_CSV,
        "turned [2] 100%": f"﻿snapshot_date,Desk,occupation,ssn,age,name,CUSTOMER_ID\r\n{JUNE},7,o,s,4,5'10\",CU4\r\n",
        "header_only": HEADER,
        "empty": "",
    }
    bronze_df = bronze_attributes(
        spark, write_source_files(tmp_path, **files), [JUNE]
    ).select("customer_id", "name", "age", "Desk")
    assert_same_rows(
        rows_of(bronze_df.filter("age > '1' AND age != '3'")),
        [("CU2", "plain", "2", None), ("CU4", "5'10\"", "4", "7")],
    )
    assert bronze_df.count() == 4


def test_file_without_multiline_records_is_splittable(spark, setting, tmp_path):
    records = "".join(f'CU{n},"Doe, ""customer_id""",30,,,{JUNE}\n' for n in range(500))
    setting("spark.sql.files.maxPartitionBytes", "3000")
    feed_df = Feeds(
        spark, write_source_files(tmp_path, large=f"{HEADER}\n{records}")
    ).read(ATTRIBUTES)
    partition_ids = collect_column(
        feed_df.selectExpr("spark_partition_id() AS task"), "task"
    )
    assert len(partition_ids) == 500 and len(set(partition_ids)) > 5


@pytest.mark.parametrize("suffix", ["", ".parquet"])
def test_empty_folders_produce_empty_partitions(spark, tmp_path, suffix):
    for feed in FEEDS:
        (tmp_path / f"{feed.delivered_as}{suffix}").mkdir()
    assert (
        collect_column(backfill_all_layers(spark, str(tmp_path), [JUNE]), "row_count")
        == [0] * 9
    )


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("Customer_ID,Name\nCU1,n\n", MissingColumnsError),
        (f"CU1,n,1,,,{JUNE}\n", MissingColumnsError),
        (f"{HEADER},AGE\n", MalformedFileError),
        (f'{HEADER}\nCU1,"open,1,,,{JUNE}\nCU2,n,1,,,{JUNE}\n', MalformedFileError),
    ],
)
def test_invalid_file_fails_fast_with_file_name_in_error(
    spark, tmp_path, content, error
):
    with pytest.raises(error, match="faulty.csv"):
        Feeds(
            spark, write_source_files(tmp_path, sound=MULTILINE_CSV, faulty=content)
        ).read(ATTRIBUTES)


def test_read_without_quarantine_raises_on_malformed_lines_without_leaking_content(
    spark, tmp_path
):
    content = f'{HEADER}\nCU1,Private,1\nCU2,Private,1,,,,{JUNE}\nCU3,"Private\n'
    with pytest.raises(
        MalformedFileError, match="3 lines .* line 2 of .*faulty.csv"
    ) as exc_info:
        Feeds(spark, write_source_files(tmp_path, faulty=content)).read(ATTRIBUTES)
    assert "Private" not in str(exc_info.value)


def test_ingest_quarantines_and_counts_invalid_lines_and_loads_the_rest(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "loanloom")
    lines = {
        "unclosed": [
            f'CU1,"Private,1,,,{JUNE}',
            f"CU2,between,2,,,{JUNE}",
            f'CU3,"Private,3,,,{JUNE}',
        ],
        "closed_by_chance": [f'CU4,"Private,4,,,{JUNE}', f'CU5,5 ft 10",5,,,{JUNE}'],
        "stray": [f'CU6,"two\r\nlines",6,,,{JUNE}', f'CU7,O"Bob,7,,,{JUNE}'],
        "ragged": [
            "CU8,Private",
            "",
            f"CU9,long,9,,,{JUNE},more",
            "CU10,n,1,,,2023-06-15",
            "CU11,n,1,,,2020-01-01",
        ],
    }
    files = {name: "\n".join([HEADER, *body]) for name, body in lines.items()}
    files["turned"] = (
        f"\nsnapshot_date,customer_id,name,age,ssn,occupation\r{JUNE},CU12,short\r"
    )
    store = Store(spark, str(tmp_path / "store"))
    delivery_df = Feeds(spark, write_source_files(tmp_path, **files)).delivery(
        ATTRIBUTES
    )
    for _ in range(2):
        ingest_bronze(store, ATTRIBUTES, delivery_df, [JUNE])

    names = collect_column(store.bronze[ATTRIBUTES].read(), "name")
    assert sorted(names) == [
        '5 ft 10"',
        'O"Bob',
        "between",
        "long",
        "short",
        "two\r\nlines",
    ]
    quarantined = [
        (Path(name).stem, *rest)
        for name, *rest in rows_of(store.quarantine[ATTRIBUTES].lines())
    ]
    assert all(
        line == lines[name][line_no - 2] for name, line_no, line, _ in quarantined
    )
    assert sorted(
        (name, line_no, reason) for name, line_no, _, reason in quarantined
    ) == [
        ("closed_by_chance", 2, "broken"),
        ("ragged", 2, "missing"),
        ("ragged", 5, "not_month_start"),
        ("ragged", 6, "out_of_range"),
        ("unclosed", 2, "broken"),
        ("unclosed", 4, "broken"),
    ]
    counts = {
        status: status_counts
        for _, status, *status_counts in rows_of(line_counts(store))
    }
    assert (counts["loaded"], counts["broken"], counts["empty"]) == (
        [6, 1, 1],
        [3, 0, 0],
        [2, 0, 0],
    )
    assert "'broken': 3" in caplog.text and "Private" not in caplog.text


def test_later_ingest_preserves_quarantined_lines_from_earlier_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for month in (JUNE, date(2023, 7, 1)):
        (tmp_path / f"{month}.csv").write_text(
            f'{HEADER}\nCU1,"two\nlines",1,,,{month}\nCU2,n,2,,,{JUNE}\n'
        )
        feeds = Feeds(
            spark,
            locations={ATTRIBUTES.delivered_as: tmp_path / f"{month}.csv"},
            line_by_line=True,
        )
        ingest_bronze(store, ATTRIBUTES, feeds.delivery(ATTRIBUTES), [month])
    assert dict(rows_of(line_counts(store).select("status", "lines"))) == {
        "broken": 4,
        "loaded": 1,
        "other_month": 1,
    }


def test_csv_writer_output_round_trips_with_small_input_splits(
    spark, setting, tmp_path
):
    rng = random.Random(5)
    expected_rows = []
    special_chars = ['"', "\n", "\r\n", "\r", " ", "é", "\\"]
    folder = Path(write_source_files(tmp_path)) / ATTRIBUTES.delivered_as
    for file_index, line_ending in enumerate(["\n", "\r\n", "\r"] * 2):
        texts = [
            "".join(rng.choices(special_chars, k=rng.randrange(5))) for _ in range(400)
        ]
        rows = [
            (f"CU{n}", f"{texts[n]},", "1", None, texts[-n] or None, str(JUNE))
            for n in range(200)
        ]
        with open(
            folder / f"{file_index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            quoting = csv.QUOTE_ALL if file_index < 3 else csv.QUOTE_MINIMAL
            csv.writer(file, lineterminator=line_ending, quoting=quoting).writerows(
                [HEADER.split(","), *rows]
            )
        expected_rows += rows
    setting("spark.sql.files.maxPartitionBytes", "3000")
    assert_same_rows(
        rows_of(Feeds(spark, str(tmp_path)).read(ATTRIBUTES)), expected_rows
    )


def test_parquet_schemas_are_merged_across_files(spark, tmp_path):
    folder = tmp_path / "customer_attributes.parquet"
    folder.mkdir()
    for name, extra_columns in (("a", {}), ("b", {"desk": "string"}), ("c", {})):
        row = {"customer_id": name, "snapshot_date": str(JUNE), "desk": "north"}
        pq.write_table(
            make_arrow_table([row], ATTRIBUTES.raw | extra_columns),
            folder / f"{name}.parquet",
        )
    bronze_df = bronze_attributes(spark, str(tmp_path), [JUNE])
    assert_same_rows(
        rows_of(bronze_df.select("customer_id", "desk")),
        [("a", None), ("b", "north"), ("c", None)],
    )


def test_reading_multiple_files_does_not_shuffle_lines(spark, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    files = {f"part{n}": f"{HEADER}\nCU{n},plain,{n},,,{JUNE}\n" for n in range(3)}
    delivery_df = Feeds(spark, write_source_files(tmp_path, **files)).delivery(
        ATTRIBUTES
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(delivery_df)
    assert sorted(collect_column(delivery_df, "customer_id")) == ["CU0", "CU1", "CU2"]


@pytest.mark.parametrize("quoting", [STRICT, TOLERANT], ids=["strict", "tolerant"])
def test_field_parsing_matches_python_csv_for_all_short_records(spark, quoting):
    lines = [
        {"line": "".join(chars)}
        for size in range(1, 9)
        for chars in product('é,"', repeat=size)
    ]
    records_df = make_df(spark, lines, {"line": "string"}).filter(
        quoting.is_record("line")
    )
    fields_by_line = dict(
        rows_of(records_df.selectExpr("line", quoting.fields("line")))
    )
    assert {'"é","é"', '"",","', '"é"","', 'é,"é,"'} <= fields_by_line.keys()
    assert fields_by_line == {
        line: next(csv.reader([line], strict=True)) for line in fields_by_line
    }


def test_header_detection_lowercases_only_lines_with_underscore(spark):
    lines_expr = "array('', 'CU0', 'x,Customer_ID', 'CU1,customer_id')"
    lines_df = spark.range(4).selectExpr(
        "'a' AS file_name", "id + 1 AS line_no", f"{lines_expr}[int(id)] AS line"
    )
    headers_df = _find_header_lines(lines_df, "customer_id")
    assert (
        ", _) AND Contains(lower("
        in headers_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert rows_of(headers_df) == [("a", 3, "x,Customer_ID")]
