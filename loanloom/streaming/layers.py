"""Streaming jobs that maintain silver, gold and the corrected loan book using the same rules as the batch jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.layers.bronze import filter_to_snapshots
from loanloom.layers.silver import (
    STANDARD_RULES,
    CleaningRules,
    clean,
    clean_attribute_rows,
    clean_attributes,
)
from loanloom.operators.frames import aggregate, conform_columns, union_all
from loanloom.plans.resends import DELIVERY_ORDER, CorrectedLoans, get_latest_resends
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_MONTH_KEY,
    FEEDS,
    FINANCIALS,
    GOLD_SCHEMA,
    LOANS,
    Feed,
    Schema,
    to_ddl,
)
from loanloom.snapshots import Snapshots, parse_snapshot
from loanloom.sources.buffered_table import BufferedTable
from loanloom.sources.files import Folder
from loanloom.sources.merge_table import MergeTable
from loanloom.sources.snapshot_table import SnapshotTable
from loanloom.streaming.runner import start, start_foreach_batch


class StreamedSilverLoans:
    """Append to silver loans as files arrive. Spark's file sink logs each batch's files, which prevents duplicates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def start(
        self,
        raw_df: DataFrame,
        snapshots: Snapshots,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        writer = (
            clean(LOANS, filter_to_snapshots(raw_df, snapshots))
            .writeStream.format("parquet")
            .partitionBy("snapshot_date")
        )
        return start(
            writer.option("path", self.folder / "table"),
            self.folder.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return conform_columns(
            self.spark.read.schema(to_ddl(LOANS.silver)).parquet(self.folder / "table"),
            LOANS.silver,
        )


class StreamedSilverAttributes:
    """Update silver attributes as files arrive.

    A late row changes its month's mean age, and therefore every imputed age in that month. Raw rows are staged,
    partitioned by snapshot and batch, so that each micro-batch can recompute the snapshots it affects. A replayed
    batch overwrites its own staging partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = STANDARD_RULES
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._rules = rules
        self.table = SnapshotTable(spark, self.folder / "table", ATTRIBUTES.silver)
        self._arrivals = Folder(spark, self.folder / "arrivals")

    def start(
        self,
        raw_df: DataFrame,
        snapshots: Snapshots,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return start_foreach_batch(
            filter_to_snapshots(raw_df, snapshots),
            self._revise,
            self.folder.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _revise(self, bronze_df: DataFrame, batch_id: int) -> None:
        writer = bronze_df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            "snapshot_date", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._arrivals.path
        )
        affected_partitions = [
            name.split("/")[0]
            for name in self._arrivals.glob(f"snapshot_date=*/batch={batch_id}")
        ]
        if affected_partitions:
            reader = self.spark.read.schema(to_ddl(ATTRIBUTES.bronze)).option(
                "basePath", self._arrivals.path
            )
            staged_df = reader.parquet(
                *(self._arrivals / name for name in affected_partitions)
            ).drop("batch")
            snapshots = [
                parse_snapshot(name.split("=")[1]) for name in affected_partitions
            ]
            self.table.replace(clean_attributes(staged_df, self._rules), snapshots)


class StreamedLoanCorrections(CorrectedLoans):
    """Upsert each micro-batch of resends into the corrected loan book. Replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.buffered = BufferedTable(self.table, newest_by=DELIVERY_ORDER)

    def start(
        self,
        resends_df: DataFrame,
        snapshots: Snapshots,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return start_foreach_batch(
            resends_df,
            lambda batch_df, _: self.merge(batch_df, snapshots),
            self.table.folder.path,
            trigger_interval,
        )

    def merge(self, resends_df: DataFrame, snapshots: Snapshots) -> None:
        self.buffered.upsert(get_latest_resends(resends_df, snapshots))

    def _rows(self) -> DataFrame:
        return self.buffered.read()


def _payload_schema(feed: Feed) -> Schema:
    return {
        name: data_type
        for name, data_type in feed.silver.items()
        if name not in CUSTOMER_MONTH_KEY
    }


def _payload_struct_sql(feed: Feed) -> str:
    return f"struct({', '.join(_payload_schema(feed))})"


# State per customer and month: each feed's top-ranked row so far, plus the top-ranked attributes row with a null age.
_FEEDS_BY_STATE_COLUMN = {
    **{feed.name: feed for feed in FEEDS},
    "ageless_attributes": ATTRIBUTES,
}
# Sentinel customer ID for month-level aggregates. Bronze has no empty IDs, so it cannot collide with a real one.
_MONTH_LEVEL_KEY = "''"


class StreamedGold:
    """Maintain gold from four feeds that arrive independently, in any order and with unbounded delay.

    The join is a single streaming aggregation that keeps each feed's top-ranked row per customer and month, so earlier
    feed rows are never reread. Age imputation needs two things that this per-key state cannot resolve: the monthly
    mean, which is aggregated under a separate key, and whether a row with an imputed age outranks one with a known
    age, so the top row of each kind is kept. Each micro-batch upserts only the means and the full rows of changed keys
    that have data from all four feeds. Ages are imputed on read, so a late row that changes a mean rewrites no other row.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = STANDARD_RULES
    ) -> None:
        self.folder = Folder(spark, path)
        self._rules = rules
        schema = {name: GOLD_SCHEMA[name] for name in CUSTOMER_MONTH_KEY} | {
            "mean_age": "double"
        }
        schema |= {
            name: f"struct<{to_ddl(_payload_schema(feed))}>"
            for name, feed in _FEEDS_BY_STATE_COLUMN.items()
        }
        self.table = BufferedTable(
            MergeTable(spark, self.folder / "table", schema, CUSTOMER_MONTH_KEY)
        )

    def start(
        self,
        raw_dfs: Mapping[Feed, DataFrame],
        snapshots: Snapshots,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        bronze_dfs = {
            feed: filter_to_snapshots(df, snapshots) for feed, df in raw_dfs.items()
        }
        attributes_df = clean_attribute_rows(bronze_dfs[ATTRIBUTES], self._rules)
        candidate_dfs = [
            clean(feed, bronze_dfs[feed], self._rules).selectExpr(
                *CUSTOMER_MONTH_KEY, f"{_payload_struct_sql(feed)} AS {feed.name}"
            )
            for feed in (LOANS, CLICKSTREAM, FINANCIALS)
        ]
        candidate_dfs.append(
            attributes_df.selectExpr(
                *CUSTOMER_MONTH_KEY,
                f"IF(age IS NOT NULL, {_payload_struct_sql(ATTRIBUTES)}, NULL) AS attributes",
                f"IF(age IS NULL, {_payload_struct_sql(ATTRIBUTES)}, NULL) AS ageless_attributes",
            )
        )
        ages_df = attributes_df.selectExpr(
            f"{_MONTH_LEVEL_KEY} AS customer_id", "snapshot_date", "age_for_mean"
        )
        state_df = aggregate(
            union_all(
                [union_all(candidate_dfs).filter("customer_id IS NOT NULL"), ages_df]
            ),
            CUSTOMER_MONTH_KEY,
            {
                "mean_age": "avg(age_for_mean)",
                **{name: f"max({name})" for name in _FEEDS_BY_STATE_COLUMN},
            },
        )
        payload_exprs = (
            LOANS.name,
            CLICKSTREAM.name,
            FINANCIALS.name,
            "coalesce(attributes, ageless_attributes)",
        )
        is_complete = " AND ".join(f"{expr} IS NOT NULL" for expr in payload_exprs)
        upsert_filter = f"customer_id = {_MONTH_LEVEL_KEY} OR {is_complete}"
        return start_foreach_batch(
            state_df,
            lambda batch_df, _: self.table.upsert(batch_df.filter(upsert_filter)),
            self.folder.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        stored_df = self.table.read()
        is_month_level = f"customer_id = {_MONTH_LEVEL_KEY}"
        mean_ages_df = stored_df.filter(is_month_level).select(
            "snapshot_date", "mean_age"
        )
        customers_df = (
            stored_df.filter(f"NOT {is_month_level}")
            .drop("mean_age")
            .join(F.broadcast(mean_ages_df), "snapshot_date")
        )
        imputed_attributes = F.col("ageless_attributes").withField(
            "age", F.col("mean_age")
        )
        resolved_df = customers_df.withColumn(
            "attributes", F.greatest("attributes", imputed_attributes)
        )
        return conform_columns(
            resolved_df.selectExpr(
                *CUSTOMER_MONTH_KEY, *(f"{feed.name}.*" for feed in FEEDS)
            ),
            GOLD_SCHEMA,
        )
