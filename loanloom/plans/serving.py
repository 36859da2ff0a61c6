"""Serving table with the latest published features for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.top_rows import top_row_per_key
from loanloom.schemas import GOLD_SCHEMA, PUBLISHED_FEATURES
from loanloom.sources.merge_table import MergeTable

SERVING_SCHEMA = {
    name: GOLD_SCHEMA[name] for name in (*PUBLISHED_FEATURES, "snapshot_date")
}


class LatestFeatures:
    """A table with one row per customer, taken entirely from their latest snapshot regardless of merge order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, SERVING_SCHEMA, keys=["customer_id"])

    def merge(self, gold_df: DataFrame) -> None:
        """Upsert each customer's latest row. A restated snapshot overwrites its previous version, never a later snapshot."""
        latest_df = top_row_per_key(
            gold_df.selectExpr(*SERVING_SCHEMA),
            ["customer_id"],
            first=["snapshot_date"],
        )
        self.table.upsert(latest_df, newest_by=["snapshot_date"])

    def read(self) -> DataFrame:
        return self.table.read()
