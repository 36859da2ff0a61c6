"""Bitemporal history of loan rows, for reproducing any month's loan book as of any point in time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.bronze import filter_to_snapshots
from loanloom.layers.silver import clean_loans
from loanloom.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    union_all,
)
from loanloom.operators.joins import lookup_join
from loanloom.operators.top_rows import top_row_per_key
from loanloom.schemas import LOAN_MONTH_KEY, LOANS
from loanloom.snapshots import Snapshots, month_starts
from loanloom.sources.merge_table import MergeTable, distinct_months
from loanloom.workspace import checkpoint, temporary_checkpoints

_VERSION_METADATA_SCHEMA = {
    "resend_id": "bigint",
    "withdrawn": "boolean",
    "known_from": "timestamp_ntz",
    "known_until": "timestamp_ntz",
}
_VERSION_KEY = [*LOAN_MONTH_KEY, "resend_id"]
_OPEN_ENDED_COLUMNS = [*LOANS.silver, "resend_id", "withdrawn", "known_from"]
_NOT_WITHDRAWN = "withdrawn IS NOT TRUE"
_METRIC_EXPRS = {
    "loans": f"count_if({_NOT_WITHDRAWN})",
    "past_due_loans": f"count_if({_NOT_WITHDRAWN} AND overdue_amt > 0)",
    "total_overdue": f"sum(overdue_amt) FILTER (WHERE {_NOT_WITHDRAWN} AND overdue_amt > 0)",
    "total_balance": f"sum(balance) FILTER (WHERE {_NOT_WITHDRAWN})",
    "resent_loans": "count(resend_id)",
}


def _known_before_predicate(as_of_expr: str) -> str:
    return f"(known_from < {as_of_expr}) IS NOT FALSE AND (known_until < {as_of_expr}) IS NOT TRUE"


class LoanVersions:
    """Loan book rows and all their resends, including withdrawals, each with its validity interval.

    A version is valid from ``known_from`` (its receipt time, exclusive) to ``known_until`` (the next version's receipt
    time, inclusive). Original extract rows have a null start and the latest versions a null end. Ties on receipt time
    go to the highest resend ID; the others get an empty interval. Timestamps are timezone-naive and never converted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(
            spark, path, {**LOANS.silver, **_VERSION_METADATA_SCHEMA}, _VERSION_KEY
        )

    def start_from(self, loan_book_df: DataFrame, snapshots: Snapshots) -> None:
        """Load the loan book as the initial versions, unless the table already exists."""
        if not self.table.exists():
            null_metadata_exprs = {
                name: f"CAST(NULL AS {dtype})"
                for name, dtype in _VERSION_METADATA_SCHEMA.items()
            }
            self.table.replace(
                with_columns(loan_book_df, null_metadata_exprs), snapshots
            )

    @temporary_checkpoints()
    def merge(self, resends_df: DataFrame, snapshots: Snapshots) -> None:
        """Merge resends into the version history. The merge is idempotent and handles out-of-order arrival.

        Only snapshots with a new version are rewritten, in a single atomic commit.
        """
        cleaned_df = clean_loans(
            filter_to_snapshots(resends_df, snapshots)
        ).withColumnRenamed("received_at", "known_from")
        incoming_df = checkpoint(
            top_row_per_key(
                cleaned_df.filter("loan_id IS NOT NULL").select(*_OPEN_ENDED_COLUMNS),
                _VERSION_KEY,
            )
        )
        new_df = checkpoint(
            incoming_df.join(
                self.table.read(distinct_months(incoming_df)), _VERSION_KEY, "left_anti"
            )
        )
        affected_months = distinct_months(new_df)
        if affected_months:
            resent_keys_df = new_df.selectExpr(
                *LOAN_MONTH_KEY, "true AS resent"
            ).distinct()
            stored_df = lookup_join(
                self.table.read(affected_months),
                resent_keys_df,
                LOAN_MONTH_KEY,
                ["resend_id"],
            )
            affected_df = checkpoint(
                union_all(
                    [stored_df.filter("resent").select(*_OPEN_ENDED_COLUMNS), new_df]
                )
            )
            self.table.replace(
                union_all(
                    [stored_df.filter("resent IS NULL"), _with_known_until(affected_df)]
                ),
                affected_months,
            )

    def history(self) -> DataFrame:
        return self.table.read()

    def book_as_known(
        self, as_of: datetime | date | str, snapshots: Snapshots | None = None
    ) -> DataFrame:
        """Return the silver loan columns and ``resend_id`` in effect just before ``as_of`` (midnight for a date)."""
        as_of = datetime.fromisoformat(str(as_of))
        if as_of.tzinfo:
            raise ValueError(f"times of receipt have no zone, got {as_of}")
        as_of_df = self.table.read(snapshots).filter(
            _known_before_predicate(f"TIMESTAMP_NTZ '{as_of}'")
        )
        return as_of_df.filter(_NOT_WITHDRAWN).select(*LOANS.silver, "resend_id")

    def figures_as_known(self, snapshots: Snapshots, end_date: date | str) -> DataFrame:
        """Compute loan, arrears, balance and resend metrics as of each month start from the snapshot to ``end_date``.

        Versions are pre-aggregated by their start and end months, so each is read once for all as-of dates.
        """
        month_exprs = {
            name: f"trunc({name}, 'month')" for name in ("known_from", "known_until")
        }
        intervals_df = aggregate(
            with_columns(self.table.read(snapshots), month_exprs),
            ["snapshot_date", *month_exprs],
            _METRIC_EXPRS,
        )
        date_pairs = [
            (snapshot, as_of)
            for snapshot in snapshots
            for as_of in month_starts(snapshot, end_date)
        ]
        calendar_df = create_literal_df(
            self.table.spark,
            date_pairs,
            {"snapshot_date": "date", "known_date": "date"},
        )
        as_of_exprs = {
            name: f"coalesce(sum({name}) FILTER (WHERE {_known_before_predicate('known_date')}), 0)"
            for name in _METRIC_EXPRS
        }
        return aggregate(
            calendar_df.join(intervals_df, "snapshot_date", "left"),
            calendar_df.columns,
            as_of_exprs,
        )


def _with_known_until(versions_df: DataFrame) -> DataFrame:
    """Add ``known_until``. Sort across days and within each day separately to limit skew from heavily resent rows."""
    timestamped_df = with_columns(
        versions_df,
        {"moment": "coalesce(known_from, TIMESTAMP_NTZ '0001-01-01 00:00:00')"},
    )
    loan_day_key = [*LOAN_MONTH_KEY, "day"]
    loan_key_sql = ", ".join(LOAN_MONTH_KEY)
    receipts_df = aggregate(
        with_columns(timestamped_df, {"day": "date(moment)"}),
        [*loan_day_key, "moment"],
        {"deciding": "max(resend_id)"},
    )
    days_df = aggregate(
        receipts_df, loan_day_key, {"earliest": "min(moment)"}
    ).selectExpr(
        *loan_day_key,
        f"lead(earliest) OVER (PARTITION BY {loan_key_sql} ORDER BY day) AS on_a_later_day",
    )
    next_receipt_expr = f"coalesce(lead(moment) OVER (PARTITION BY {loan_key_sql}, day ORDER BY moment), on_a_later_day) AS next_moment"
    intervals_df = receipts_df.join(days_df, loan_day_key).selectExpr(
        *LOAN_MONTH_KEY, "moment", "deciding", next_receipt_expr
    )
    joined_df = lookup_join(
        timestamped_df, intervals_df, [*LOAN_MONTH_KEY, "moment"], ["resend_id"]
    )
    return joined_df.selectExpr(
        *_OPEN_ENDED_COLUMNS,
        "IF(resend_id <=> deciding, next_moment, known_from) AS known_until",
    )
