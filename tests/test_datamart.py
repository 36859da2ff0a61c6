"""Tests for importing date-stamped monthly files written by external tools."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from loanloom.cli import main
from loanloom.layers.check_sql import with_layer_ctes
from loanloom.operators.frames import MissingColumnsError
from loanloom.plans.backfill import rebuild_snapshots
from loanloom.plans.datamart import import_datamart, get_default_folders
from loanloom.plans.publish import publish_features
from loanloom.schemas import ATTRIBUTES, FINANCIALS, LOANS
from loanloom.sources.csv_feed import MalformedFileError
from loanloom.sources.dated_files import DatedFilesError, Entry, read_dated_table
from loanloom.sources.store import Store
from tests.support import (
    SUMMER_SNAPSHOTS,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    get_executed_plan,
    rows_of,
)

MAY, JUNE, JULY = SUMMER_SNAPSHOTS
SCHEMA_DRIFT_EXPRESSIONS = {
    MAY: "num_bank_accounts",
    JUNE: "num_bank_accounts::DOUBLE",
    JULY: "num_bank_accounts || '.0'",
}
COUNTS_SCHEMA = {"snapshot_date": "date", "accounts": "int"}


def write_query_result(folder, file_name, query, tables_dir=""):
    Path(folder).mkdir(parents=True, exist_ok=True)
    connect_duckdb(tables_dir or Path(folder) / "none").execute(
        f"COPY ({query}) TO '{Path(folder) / file_name}'"
    )


@pytest.fixture(scope="module")
def datamart(odd_dir, tmp_path_factory):
    """Build a three-month datamart with type drift in one column. June is missing from silver loans and gold."""
    root = tmp_path_factory.mktemp("datamart")
    for (layer, name), folder in get_default_folders(root).items():
        for month in SUMMER_SNAPSHOTS:
            if (
                month == JUNE
                and layer != "bronze"
                and name in ("loans", "feature_store")
            ):
                continue
            has_drift = layer != "bronze" and name in ("financials", "feature_store")
            columns = (
                f"* REPLACE ({SCHEMA_DRIFT_EXPRESSIONS[month]} AS num_bank_accounts)"
                if has_drift
                else "*"
            )
            select_sql = f"SELECT {columns} RENAME (customer_id AS Customer_ID) FROM {layer}_{name}"
            query = with_layer_ctes(
                select_sql.removesuffix("_feature_store"), str(month), str(month)
            )
            write_query_result(
                folder,
                f"t_{month:%Y_%m_%d}.{'csv' if layer == 'bronze' else 'parquet'}",
                query,
                odd_dir,
            )
    return root


def test_import_matches_backfill_and_is_idempotent(
    spark, feeds, datamart, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    source_mtimes = get_file_mtimes(datamart)
    report = {
        row[:3]: row
        for row in import_datamart(store, get_default_folders(datamart)).collect()
    }
    for table, cte_name in (
        (store.bronze[ATTRIBUTES], "bronze_attributes"),
        (store.silver[LOANS], "silver_loans"),
        (store.silver[FINANCIALS], "silver_financials"),
        (store.gold, "gold"),
    ):
        assert_matches_sql(
            table.read(),
            with_layer_ctes(f"FROM {cte_name}", str(MAY), str(JULY)),
            odd_dir,
        )
    assert len(report) == 27
    assert {
        key for key, row in report.items() if row.rows_found != row.rows_stored
    } == {
        ("silver", "loans", JUNE),
        ("gold", "feature_store", JUNE),
    }
    converted = [
        report["silver", "financials", month].converted_columns
        for month in SUMMER_SNAPSHOTS
    ]
    assert converted == ["", "num_bank_accounts:double", "num_bank_accounts:string"]

    mtimes_after_import = get_file_mtimes(tmp_path)
    main(["import", "--datamart", str(datamart), "--store", str(tmp_path)])
    rebuild_snapshots(store, feeds.read_all(), SUMMER_SNAPSHOTS, resume=True)
    assert (
        get_file_mtimes(tmp_path) == mtimes_after_import
        and get_file_mtimes(datamart) == source_mtimes
    )
    assert publish_features(store).count() == store.gold.row_count()


def test_import_rejects_month_without_bronze_before_writing(spark, datamart, tmp_path):
    shutil.copytree(datamart / "gold", tmp_path / "old/gold")
    for root, message in (
        (tmp_path / "old", f"no entry for {MAY}"),
        (tmp_path / "nothing", "none of the folders"),
    ):
        with pytest.raises(DatedFilesError, match=message):
            import_datamart(
                Store(spark, str(tmp_path / "store")), get_default_folders(root)
            )
    assert not (tmp_path / "store").exists()


def test_values_are_cast_without_cleaning_and_extra_columns_pass_through(
    spark, tmp_path
):
    queries_by_month = {
        MAY: f"SELECT '{MAY}' AS SNAPSHOT_DATE, unnest(['-3.0', '4_', NULL]) AS Accounts, 7 AS desk",
        JUNE: f"SELECT DATE '{JUNE}' AS snapshot_date, 2 AS accounts",
        JULY: f"SELECT DATE '{JULY}' AS snapshot_date, 1e0 AS accounts LIMIT 0",
    }
    for month, query in queries_by_month.items():
        write_query_result(tmp_path, f"t_{month:%Y_%m_%d}.parquet", query)
    write_query_result(tmp_path, "undated.parquet", "SELECT 1")
    table = read_dated_table(spark, str(tmp_path), COUNTS_SCHEMA, "parquet")
    assert_same_rows(
        rows_of(table.rows),
        [(MAY, -3, "7"), (MAY, None, "7"), (MAY, None, "7"), (JUNE, 2, None)],
    )
    assert table.entries == {
        MAY: Entry(
            3, {"snapshot_date": "string", "accounts": "string", "desk": "int"}, 1
        ),
        JUNE: Entry(1, {}, 0),
        JULY: Entry(0, {"accounts": "double"}, 0),
    }


@pytest.mark.parametrize(
    ("names", "columns", "error"),
    [
        (["t_2023_05_01"], "", MissingColumnsError),
        (["t_2023_06_01"], ", 1 AS accounts", DatedFilesError),
        (["t_2023_05_01", "u_2023_05_01"], ", 1 AS accounts", DatedFilesError),
    ],
)
def test_rejects_files_with_missing_columns_or_conflicting_dates(
    spark, tmp_path, names, columns, error
):
    for name in names:
        write_query_result(
            tmp_path,
            f"{name}.parquet",
            f"SELECT DATE '{MAY}' AS snapshot_date {columns}",
        )
    with pytest.raises(error):
        read_dated_table(spark, str(tmp_path), COUNTS_SCHEMA, "parquet")


def test_csv_files_are_parsed_only_once_during_validation(spark, tmp_path, monkeypatch):
    (tmp_path / "t_2023_05_01.csv").write_text(
        f"snapshot_date,accounts\n{MAY},1\n\n{MAY},x\n"
    )
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: (plans.append(get_executed_plan(df)), original_collect(df))[1],
    )
    table = read_dated_table(spark, str(tmp_path), COUNTS_SCHEMA, "csv")
    assert sum("Generate stack" in plan for plan in plans) == 1
    assert table.entries == {
        MAY: Entry(2, {"snapshot_date": "string", "accounts": "string"}, 1)
    }
    assert_same_rows(rows_of(table.rows), [(MAY, 1), (MAY, None)])


def test_malformed_csv_lines_are_counted_across_all_files(spark, tmp_path):
    # Synthetic malformed lines: invalid quoting, too few fields and too many fields.
    (tmp_path / "t_2023_05_01.csv").write_text(
        f'snapshot_date,accounts\n{MAY},1\n{MAY},"2"x\n{MAY}\n'
    )
    (tmp_path / "t_2023_06_01.csv").write_text(f"snapshot_date,accounts\n{JUNE},1,2\n")
    with pytest.raises(
        MalformedFileError,
        match="3 lines are no whole records, first line 3 of .*t_2023_05_01.csv",
    ):
        read_dated_table(spark, str(tmp_path), COUNTS_SCHEMA, "csv")
