"""A slowly changing dimension (type 2) of each customer's name, SSN and occupation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.gold import customer_months
from loanloom.operators.frames import aggregate, with_columns, union_all
from loanloom.operators.top_rows import top_row_per_key
from loanloom.schemas import CUSTOMER_MONTH_KEY
from loanloom.sources.merge_table import MergeTable
from loanloom.workspace import cached

TRACKED_COLUMNS = ("name", "ssn", "occupation")

_HISTORY_SCHEMA = {
    "customer_id": "string",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
    **dict.fromkeys(TRACKED_COLUMNS, "string"),
    "seen_on": "array<date>",
}


def versions(snapshots_df: DataFrame) -> DataFrame:
    """Build SCD2 versions from one row per customer and snapshot. Each ends when the next starts; the last is open."""
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    window = "OVER (PARTITION BY customer_id ORDER BY snapshot_date)"
    flagged_df = with_columns(
        snapshots_df,
        {
            "differs": f"{tracked_struct} IS DISTINCT FROM lag({tracked_struct}) {window}"
        },
    )
    grouped_df = aggregate(
        with_columns(
            flagged_df,
            {"valid_from": f"max(IF(differs, snapshot_date, NULL)) {window}"},
        ),
        ["customer_id", "valid_from", *TRACKED_COLUMNS],
        {"seen_on": "sort_array(collect_list(snapshot_date))"},
    )
    versions_df = with_columns(
        grouped_df,
        {
            "valid_to": "lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from)"
        },
    )
    return with_columns(versions_df, {"is_current": "valid_to IS NULL"})


class AttributeHistory:
    """SCD2 attribute table. Each version stores its snapshot dates so that a late snapshot can split it correctly."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(
            spark, path, _HISTORY_SCHEMA, keys=["customer_id"], split_by="valid_from"
        )

    def merge(self, silver_attributes_df: DataFrame) -> None:
        """Rebuild the versions of the customers in this batch. New rows replace stored ones per customer and snapshot."""
        incoming_df = customer_months(silver_attributes_df).selectExpr(
            *CUSTOMER_MONTH_KEY, *TRACKED_COLUMNS, "true AS fresh"
        )
        with cached(incoming_df) as batch_df:
            stored_df = self.table.read().join(batch_df, "customer_id", "left_semi")
            exploded_df = stored_df.selectExpr(
                "customer_id",
                "explode(seen_on) AS snapshot_date",
                *TRACKED_COLUMNS,
                "false AS fresh",
            )
            self.table.replace_keys(
                versions(
                    top_row_per_key(
                        union_all([exploded_df, batch_df]),
                        CUSTOMER_MONTH_KEY,
                        first=["fresh"],
                    )
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("seen_on")
