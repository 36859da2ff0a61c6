"""End-to-end CLI tests, from CSV feeds to a published feature set and a saved report."""

from __future__ import annotations

import pytest

from loanloom.cli import main, discover_jobs
from loanloom.layers.check_sql import with_layer_ctes
from loanloom.schemas import PUBLISHED_FEATURES
from tests.support import assert_matches_sql, write_csv_feeds


def test_build_publish_and_report(spark, odd_tables, odd_dir, tmp_path, capsys):
    feeds_dir = write_csv_feeds(tmp_path / "feeds", odd_tables)
    store_dir = str(tmp_path / "store")
    source_override = f"clickstream={odd_dir}/clickstream.parquet"
    path_args = [
        "--feeds",
        feeds_dir,
        "--source",
        source_override,
        "--store",
        store_dir,
    ]
    main(["backfill", *path_args, "--start", "2023-05-15", "--end", "2023-06-01"])
    assert "gold feature_store" in capsys.readouterr().out
    main(["add-month", "2023-07-01", *path_args])
    main(["publish", "--store", store_dir])
    main(["run", "loan_book", store_dir, "--save", str(tmp_path / "book")])

    for path, query in {
        f"{store_dir}/published/final_features/a": f"SELECT {', '.join(PUBLISHED_FEATURES)} FROM gold",
        str(tmp_path / "book"): "FROM book",
    }.items():
        assert_matches_sql(
            spark.read.parquet(path),
            with_layer_ctes(query, "2023-05-01", "2023-07-01"),
            odd_dir,
        )

    capsys.readouterr()
    main(["refresh", *path_args])
    assert capsys.readouterr().out.count("re-ran nothing") == 4
    for command, expected_output in (
        (["prune"], "|customer_id|"),
        (["inspect"], "in 3 snapshots"),
        (["purge", "--cutoff", "2023-05-01"], "rows_after"),
    ):
        main([*command, "--store", store_dir])
        assert expected_output in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["backfill", "--start", "01/05/2023"], ["add-month", "2023-05-02"]]
)
def test_malformed_dates_are_rejected(tmp_path, arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--feeds", str(tmp_path), "--store", str(tmp_path / "store")])
    assert not (tmp_path / "store").exists()


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
