"""Tests for loan version history against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loanloom.cli import main
from loanloom.plans.loan_versions import LoanVersions
from loanloom.schemas import LOAN_RESENDS_SCHEMA, LOANS
from tests.support import (
    SUMMER_SNAPSHOTS,
    assert_same_rows,
    changed_files,
    get_file_mtimes,
    make_df,
    rows_of,
)

MAY, JUNE, JULY = SUMMER_SNAPSHOTS
MORNING = datetime(2023, 5, 20, 8)
EVENING = datetime(2023, 5, 20, 18)
MIDNIGHT = datetime(2023, 6, 1)
# (resend_id, received_at, loan_id, balance, withdrawn). The second and third rows share a timestamp.
RESENDS = [
    (9, MORNING, "L1", "90", False),
    (2, EVENING, "L1", "80", None),
    (3, EVENING, "L1", "70", True),
    (4, MIDNIGHT, "L1", "60", False),
    (5, MORNING, "L2", "5", False),
    (6, MORNING, None, "1", False),
]


def make_resends_df(spark, rows):
    columns = ("resend_id", "received_at", "loan_id", "balance", "withdrawn")
    return make_df(
        spark,
        [dict(zip(columns, row), snapshot_date=str(MAY)) for row in rows],
        LOAN_RESENDS_SCHEMA,
    )


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory):
    """Merge resends out of order and with duplicates. June has no resends, so its files must not change."""
    root = tmp_path_factory.mktemp("versions")
    versions = LoanVersions(spark, str(root))
    book = [
        {"loan_id": "L1", "snapshot_date": month, "balance": 100.0, "overdue_amt": 10.0}
        for month in (MAY, JUNE)
    ]
    versions.start_from(make_df(spark, book, LOANS.silver), SUMMER_SNAPSHOTS)
    before = get_file_mtimes(root)
    for batch in (RESENDS[2:] * 2, RESENDS[:3]):
        versions.merge(make_resends_df(spark, batch), SUMMER_SNAPSHOTS)
    assert not any(
        str(JUNE) in name for name in changed_files(before, get_file_mtimes(root))
    )
    return versions


def test_history_records_validity_interval_for_each_version(versions):
    history_df = versions.history().filter(
        f"loan_id = 'L1' AND snapshot_date = '{MAY}'"
    )
    expired = [
        (None, None, MORNING),
        (9, MORNING, EVENING),
        (2, EVENING, EVENING),
        (3, EVENING, MIDNIGHT),
    ]
    assert_same_rows(
        rows_of(history_df.select("resend_id", "known_from", "known_until")),
        [*expired, (4, MIDNIGHT, None)],
    )


@pytest.mark.parametrize(
    ("moment", "book"),
    [
        (MORNING, [("L1", 100.0)]),
        ("2023-05-20 08:00:01", [("L1", 90.0), ("L2", 5.0)]),
        (JUNE, [("L2", 5.0)]),
        (date(2023, 6, 2), [("L1", 60.0), ("L2", 5.0)]),
    ],
)
def test_point_in_time_loan_book_is_independent_of_session_time_zone(
    versions, setting, moment, book
):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    as_of_df = versions.book_as_known(moment, [MAY])
    assert as_of_df.columns == [*LOANS.silver, "resend_id"]
    assert_same_rows(rows_of(as_of_df.select("loan_id", "balance")), book)


def test_point_in_time_metrics_at_each_month_start(versions):
    assert_same_rows(
        rows_of(versions.figures_as_known([MAY, JULY], JULY)),
        [
            (MAY, MAY, 1, 1, 10.0, 100.0, 0),
            (MAY, JUNE, 1, 0, 0.0, 5.0, 2),
            (MAY, JULY, 2, 0, 0.0, 65.0, 2),
            (JULY, JULY, 0, 0, 0.0, 0.0, 0),
        ],
    )


def test_replayed_resends_write_nothing_and_cli_saves_loan_book(
    spark, versions, tmp_path
):
    root = versions.table.folder.path
    before = get_file_mtimes(root)
    versions.merge(make_resends_df(spark, RESENDS), SUMMER_SNAPSHOTS)
    main(["as-known", root, str(JULY), "--save", str(tmp_path / "book")])
    assert (
        get_file_mtimes(root) == before
        and spark.read.parquet(str(tmp_path / "book")).count() == 3
    )
