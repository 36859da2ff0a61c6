"""Handle late-arriving loan rows: reprocess their snapshots, upsert them, or preview their impact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.bronze import filter_to_snapshots
from loanloom.layers.silver import clean_loans
from loanloom.operators.frames import aggregate, with_columns, union_all
from loanloom.operators.top_rows import top_row_per_key
from loanloom.plans.backfill import rebuild_snapshots
from loanloom.schemas import (
    CUSTOMER_MONTH_KEY,
    LOAN_MONTH_KEY,
    LOAN_RESENDS_SCHEMA,
    LOANS,
)
from loanloom.snapshots import Snapshots
from loanloom.sources.merge_table import MergeTable, distinct_months
from loanloom.sources.store import Store

DELIVERY_ORDER = ("received_at", "resend_id")
_DELIVERY_SCHEMA = {
    name: LOAN_RESENDS_SCHEMA[name] for name in (*DELIVERY_ORDER, "withdrawn")
}


def _late_rows(resends_df: DataFrame) -> DataFrame:
    """Return the resent loan rows, excluding withdrawals and deduplicating within each ``resend_id``."""
    return (
        resends_df.filter("withdrawn IS NOT TRUE")
        .select("resend_id", *LOANS.raw)
        .distinct()
        .drop("resend_id")
    )


def store_late_rows(
    store: Store, resends_df: DataFrame, snapshots: Snapshots
) -> list[date]:
    """Write resent rows to the late-arrivals table and return the affected snapshots. Withdrawals are ignored.

    Every subsequent ingest of these snapshots appends the rows to the loan feed. ``resends_df`` must contain all
    resends for a snapshot: its partition is overwritten, which makes the write idempotent.
    """
    store.require_no_purge()
    late_df = filter_to_snapshots(_late_rows(resends_df), snapshots)
    affected_snapshots = distinct_months(late_df)
    store.bronze[LOANS].begin(affected_snapshots)
    store.late[LOANS].replace(
        late_df.hint("rebalance", "snapshot_date"), affected_snapshots
    )
    return affected_snapshots


def rerun_late_snapshots(
    store: Store, loan_feed_df: DataFrame, resends_df: DataFrame, snapshots: Snapshots
) -> list[date]:
    """Store the resent rows and rebuild loans and gold for the affected snapshots only.

    Late rows are ranked alongside existing rows during deduplication. Returns the reprocessed snapshots.
    """
    affected_snapshots = store_late_rows(store, resends_df, snapshots)
    rebuild_snapshots(store, {LOANS: loan_feed_df}, affected_snapshots)
    return affected_snapshots


def get_latest_resends(resends_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return the latest resend per loan and snapshot, with silver cleaning applied. Ties go to the highest resend id."""
    cleaned_df = clean_loans(filter_to_snapshots(resends_df, snapshots)).filter(
        "loan_id IS NOT NULL"
    )
    return top_row_per_key(cleaned_df, LOAN_MONTH_KEY, first=DELIVERY_ORDER)


class CorrectedLoans:
    """A persisted loan book into which resends are upserted.

    Each row records the resend that wrote it, and withdrawn rows are soft-deleted as tombstones. An older resend can
    therefore never overwrite a newer one, so merges are idempotent and independent of ordering and batching.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(
            spark, path, {**LOANS.silver, **_DELIVERY_SCHEMA}, LOAN_MONTH_KEY
        )

    def start_from(self, book_df: DataFrame, snapshots: Snapshots) -> None:
        """Initialize the table from the loan book if it does not exist yet."""
        if not self.table.exists():
            initial_df = with_columns(
                book_df,
                {
                    name: f"CAST(NULL AS {dtype})"
                    for name, dtype in _DELIVERY_SCHEMA.items()
                },
            )
            self.table.replace(initial_df, snapshots)

    def merge(self, resends_df: DataFrame, snapshots: Snapshots) -> None:
        """Apply inserts, corrections and withdrawals, rewriting only the snapshots that they change."""
        self.table.upsert(
            get_latest_resends(resends_df, snapshots), newest_by=DELIVERY_ORDER
        )

    def read(self) -> DataFrame:
        """Return non-withdrawn rows with the silver loan columns and the latest ``resend_id`` (null if never resent)."""
        return (
            self._rows()
            .filter("withdrawn IS NOT TRUE")
            .selectExpr(*LOANS.silver, "resend_id")
        )

    def _rows(self) -> DataFrame:
        return self.table.read()


def restated_features(
    book_df: DataFrame, latest_resends_df: DataFrame, other_silver_dfs: list[DataFrame]
) -> DataFrame:
    """Return the gold rows that the latest resends add, remove or change, with old and new loan, balance and ``dpd``.

    Only the loan columns of a gold row can change. A single aggregation selects the old and new top-ranked loan rows.
    The other silver tables contribute only their join keys, which determine whether the row appears in gold.
    """
    loan_struct = f"struct({', '.join(name for name in LOANS.silver if name not in CUSTOMER_MONTH_KEY)}) AS loan"
    flagged_df = book_df.join(
        latest_resends_df.selectExpr(*LOAN_MONTH_KEY, "true AS resent"),
        list(LOAN_MONTH_KEY),
        "left",
    )
    candidates_df = union_all(
        [
            flagged_df.selectExpr(
                *CUSTOMER_MONTH_KEY,
                loan_struct,
                "true AS in_old",
                "resent IS NULL AS in_new",
            ),
            latest_resends_df.selectExpr(
                *CUSTOMER_MONTH_KEY,
                loan_struct,
                "false AS in_old",
                "withdrawn IS NOT TRUE AS in_new",
            ),
        ]
    )
    changes_df = aggregate(
        candidates_df.filter("customer_id IS NOT NULL"),
        CUSTOMER_MONTH_KEY,
        {side: f"max(loan) FILTER (WHERE in_{side})" for side in ("old", "new")},
    ).filter("old IS DISTINCT FROM new")
    for silver_df in other_silver_dfs:
        changes_df = changes_df.join(
            silver_df.select(*CUSTOMER_MONTH_KEY).distinct(), list(CUSTOMER_MONTH_KEY)
        )
    return changes_df.selectExpr(
        *CUSTOMER_MONTH_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in ("loan_id", "balance", "dpd")
            for side in ("old", "new")
        ),
    )
