"""Keyed Parquet tables with upsert support, for clusters without a table format that offers ``MERGE``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.frames import create_empty_df
from loanloom.schemas import Schema, to_ddl
from loanloom.snapshots import in_snapshots
from loanloom.sources.files import Folder
from loanloom.sources.partitions import overwrite_partitions
from loanloom.workspace import cached

_VERSIONS = "_versions"


def distinct_months(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Return a column's distinct snapshot dates, sorted. Safe to collect, as there is at most one per month."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


class MergeTable:
    """A table partitioned by month, where a merge rewrites only the affected partitions.

    A merge reads the rows it replaces, so overwriting them in place would not be crash-safe. Each month therefore has
    two copies. New rows are written to the inactive copy, and a small version file then commits all months
    atomically. Until that commit, readers and a restarted merge see the previous version. Only one writer may run at
    a time, and a read stays valid until the second merge after it began.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        split_by: str = "snapshot_date",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.split_by = split_by

    def exists(self) -> bool:
        return self.folder.log_length(_VERSIONS) > 0

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to ``months``."""
        active_copies = self._live_copies()
        selected_months = (
            active_copies
            if months is None
            else [month for month in months if month in active_copies]
        )
        if not selected_months:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl({**self.schema, "copy": "int"})).option(
            "basePath", self.folder.path
        )
        paths = [
            self.folder / self._partition(month, active_copies[month])
            for month in selected_months
        ]
        return reader.parquet(*paths).selectExpr(*self.schema)

    def replace(self, df: DataFrame, months: Iterable[date]) -> None:
        """Atomically overwrite the partitions for ``months`` with ``df``."""
        active_copies = self._live_copies()
        target_copies = {month: 1 - active_copies.get(month, 1) for month in months}
        is_second_copy = in_snapshots(
            [month for month, copy in target_copies.items() if copy], self.split_by
        )
        filtered_df = df.filter(in_snapshots(target_copies, self.split_by))
        output_df = filtered_df.selectExpr(
            *self.schema, f"int({is_second_copy}) AS copy"
        )
        writer = (
            output_df.hint("rebalance", self.split_by)
            .write.format("parquet")
            .partitionBy(self.split_by, "copy")
        )

        partitions = {
            month: self._partition(month, copy) for month, copy in target_copies.items()
        }
        written = overwrite_partitions(writer, self.folder, list(partitions.values()))
        manifest = {
            month: copy
            for month, copy in active_copies.items()
            if month not in target_copies
        }
        manifest.update(
            {
                month: target_copies[month]
                for month, name in partitions.items()
                if name in written
            }
        )
        self.folder.append_to_log(
            _VERSIONS,
            {month.isoformat(): copy for month, copy in sorted(manifest.items())},
        )

    def replace_keys(self, df: DataFrame) -> None:
        """Delete all existing rows whose keys appear in ``df``, and insert the rows of ``df``."""
        with cached(df.selectExpr(*self.schema)) as changes_df:
            months = set(distinct_months(changes_df, self.split_by))
            if not months:
                return
            keys_df = changes_df.select(*self.keys)
            if self.split_by not in self.keys:
                months.update(
                    distinct_months(
                        self.read().join(keys_df, self.keys, "left_semi"), self.split_by
                    )
                )
            self.replace(
                self.read(months)
                .join(keys_df, self.keys, "left_anti")
                .unionByName(changes_df),
                months,
            )

    def upsert(self, df: DataFrame, newest_by: Sequence[str] = ()) -> None:
        """Upsert ``df``, which must have one row per key. Merging the same rows again is a no-op.

        With ``newest_by``, incoming rows that sort before the existing row on those columns (nulls first) are ignored.
        """
        with cached(df.selectExpr(*self.schema)) as source_df:
            target_df = self.read(
                distinct_months(source_df, self.split_by)
                if self.split_by in self.keys
                else None
            )
            self.replace_keys(self.effective(source_df, target_df, newest_by))

    def effective(
        self, source_df: DataFrame, target_df: DataFrame, newest_by: Sequence[str]
    ) -> DataFrame:
        """Filter out source rows that equal the target row with the same key or are older by ``newest_by``."""

        def build_comparison(columns: Iterable[str], operator: str) -> str:
            new, old = (
                ", ".join(f"{alias}.{name}" for name in columns)
                for alias in ("new", "old")
            )
            return f"struct({new}) {operator} struct({old})"

        keys_match = " AND ".join(f"new.{key} = old.{key}" for key in self.keys)
        is_stale = build_comparison(newest_by, "<") if newest_by else "false"
        skip_condition = F.expr(
            f"{keys_match} AND ({is_stale} OR {build_comparison(self.schema, '=')})"
        )
        return source_df.alias("new").join(
            target_df.alias("old"), skip_condition, "left_anti"
        )

    def _live_copies(self) -> dict[date, int]:
        return {
            date.fromisoformat(month): copy
            for month, copy in (self.folder.last_in_log(_VERSIONS) or {}).items()
        }

    def _partition(self, month: date, copy: int) -> str:
        return f"{self.split_by}={month.isoformat()}/copy={copy}"
