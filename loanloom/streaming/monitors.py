"""Streaming aggregations over the feeds. Results are independent of batch size, arrival order and restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.layers.bronze import filter_to_snapshots
from loanloom.layers.silver import clean_clickstream, clean_loans
from loanloom.operators.frames import aggregate, with_columns
from loanloom.schemas import LOAN_MONTH_KEY, LOANS, Schema
from loanloom.snapshots import Snapshots
from loanloom.sources.buffered_table import BufferedTable
from loanloom.sources.files import Folder
from loanloom.sources.merge_table import MergeTable
from loanloom.streaming.runner import start_foreach_batch


class PersistedAggregate(ABC):
    """A streaming aggregation that upserts only the rows updated by each micro-batch. Replays are idempotent."""

    schema: Schema
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self.table = BufferedTable(
            MergeTable(spark, self.folder / "table", self.schema, self.keys)
        )

    @abstractmethod
    def summarise(self, raw_df: DataFrame, snapshots: Snapshots) -> DataFrame: ...

    def start(
        self,
        raw_df: DataFrame,
        snapshots: Snapshots,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        summary_df = self.summarise(raw_df, snapshots)
        return start_foreach_batch(
            summary_df,
            lambda batch_df, _: self.table.upsert(batch_df),
            self.folder.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _clean_loans_with_id(raw_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    return clean_loans(filter_to_snapshots(raw_df, snapshots)).filter(
        "loan_id IS NOT NULL"
    )


class MonthlyActivity(PersistedAggregate):
    """Running totals of web activity and incomplete rows per snapshot."""

    keys = ("snapshot_date",)
    schema = {
        "snapshot_date": "date",
        "row_count": "bigint",
        "active_rows": "bigint",
        "incomplete_rows": "bigint",
        "sum_clicks": "bigint",
        "max_clicks": "int",
        "mean_clicks": "double",
    }

    def summarise(self, raw_df: DataFrame, snapshots: Snapshots) -> DataFrame:
        aggregations = {
            "row_count": "count(*)",
            "active_rows": "count_if(is_active = 1)",
            "incomplete_rows": "count_if(total_clicks IS NULL)",
            "sum_clicks": "coalesce(sum(total_clicks), 0)",
            "max_clicks": "max(total_clicks)",
            "mean_clicks": "avg(total_clicks)",
        }
        return aggregate(
            clean_clickstream(filter_to_snapshots(raw_df, snapshots)),
            self.keys,
            aggregations,
        )


class LoanStatus(PersistedAggregate):
    """Each loan's latest position, maximum days past due and number of distinct months.

    Ties are broken as in the loan book. The table is partitioned by each loan's latest snapshot, so closed loans stay
    in older partitions that compaction does not rewrite.
    """

    keys = ("loan_id",)
    schema = {
        "loan_id": "string",
        "snapshot_date": "date",
        "customer_id": "string",
        "balance": "float",
        "dpd": "int",
        "max_dpd": "int",
        "months_seen": "int",
    }

    def summarise(self, raw_df: DataFrame, snapshots: Snapshots) -> DataFrame:
        ordering_columns = [
            "snapshot_date",
            *(name for name in LOANS.types if name not in LOAN_MONTH_KEY),
            "dpd",
        ]
        aggregations = {
            "latest": f"max(struct({', '.join(ordering_columns)}))",
            "max_dpd": "max(dpd)",
            "months_seen": "size(collect_set(snapshot_date))",
        }
        position_columns = (
            f"latest.{name}"
            for name in ("snapshot_date", "customer_id", "balance", "dpd")
        )
        loans_df = aggregate(
            _clean_loans_with_id(raw_df, snapshots), self.keys, aggregations
        )
        return loans_df.selectExpr(
            "loan_id", *position_columns, "max_dpd", "months_seen"
        )


class ArrearsAlerts(PersistedAggregate):
    """One alert per loan and days-past-due threshold, dated to the earliest snapshot that reaches the threshold.

    State is kept only for loans in arrears. A late row for an earlier month updates the existing alert. Reaching the
    same threshold again does not create another.
    """

    thresholds = (30, 60, 90)
    keys = ("loan_id", "threshold")
    schema = {
        "loan_id": "string",
        "threshold": "int",
        "snapshot_date": "date",
        "dpd": "int",
    }

    def summarise(self, raw_df: DataFrame, snapshots: Snapshots) -> DataFrame:
        threshold_expr = (
            f"explode(array({', '.join(map(str, self.thresholds))})) AS threshold"
        )
        breaches_df = (
            _clean_loans_with_id(raw_df, snapshots)
            .selectExpr("*", threshold_expr)
            .filter("dpd >= threshold")
        )
        alerts_df = aggregate(
            breaches_df,
            self.keys,
            {"earliest": "min(struct(snapshot_date, -dpd AS negated_dpd))"},
        )
        return alerts_df.selectExpr(
            *self.keys, "earliest.snapshot_date", "-earliest.negated_dpd AS dpd"
        )


class ResendArrivals(PersistedAggregate):
    """Deduplicated resend and withdrawal counts per received date and snapshot, with the delay in days.

    Deduplication state never expires, so duplicates are dropped no matter how late they arrive.
    """

    keys = ("received_date", "snapshot_date")
    schema = {
        "received_date": "date",
        "snapshot_date": "date",
        "resends": "bigint",
        "withdrawals": "bigint",
        "days_late": "int",
    }

    def summarise(self, raw_df: DataFrame, snapshots: Snapshots) -> DataFrame:
        resends_df = filter_to_snapshots(raw_df, snapshots).selectExpr(
            "resend_id",
            "snapshot_date",
            "date(received_at) AS received_date",
            "withdrawn",
        )
        aggregations = {"resends": "count(*)", "withdrawals": "count_if(withdrawn)"}
        daily_counts_df = aggregate(
            resends_df.dropDuplicates(["resend_id", "snapshot_date"]),
            self.keys,
            aggregations,
        )
        return with_columns(
            daily_counts_df, {"days_late": "datediff(received_date, snapshot_date)"}
        )
