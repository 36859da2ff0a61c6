"""Bronze, silver and gold tables, partitioned and overwritten by snapshot date."""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.frames import conform_columns, create_empty_df, union_all
from loanloom.schemas import Schema, to_ddl
from loanloom.snapshots import (
    Snapshots,
    date_literal,
    in_snapshots,
    format_snapshots,
    parse_snapshot,
)
from loanloom.sources.csv_dialect import BRONZE_CSV_OPTIONS
from loanloom.sources.files import Folder
from loanloom.sources.partitions import (
    STARTED_MARKER,
    mark_started,
    overwrite_partitions,
)
from loanloom.workspace import run_concurrently

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
ABANDONED_MARKER = "_ABANDONED"

_COMMITTED = "_committed"


class UnfinishedSnapshotError(LookupError):
    """A requested snapshot is missing or only partially written."""


class CorruptSnapshotError(UnfinishedSnapshotError):
    """The files of a finished partition have changed since they were written."""


class RowCountError(RuntimeError):
    """A partition's row count does not match the count recorded for its source."""


@dataclass(frozen=True)
class SliceMetadata:
    """Contents of a partition's ``_FINISHED`` marker, including the cleaning ``rules`` and its ``size`` in bytes."""

    rows: int
    run: int | None
    columns: str
    rules: dict = field(default_factory=dict)
    size: int | None = None


def _partition(snapshot: date) -> str:
    return f"snapshot_date={snapshot.isoformat()}"


class SnapshotTable:
    """A plain ``snapshot_date=yyyy-MM-dd`` folder layout that any engine can read, with a marker per finished slice.

    The marker is written last and lies inside the slice, so replacing a slice takes its marker away with it. This
    class reads marked slices only. Jobs may write different snapshots at the same time, but not the same one.

    ``_committed`` lies outside the slices and remembers every snapshot that has ever been finished. That tells a month
    which is only being added, and which readers do without, from one that has gone missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.file_format = file_format
        self._options = BRONZE_CSV_OPTIONS if file_format == "csv" else {}

    def snapshots(self) -> list[date]:
        """Return all snapshots that have a partition folder, finished or not, excluding abandoned ones."""
        return sorted(
            self._matching("snapshot_date=*")
            - self._matching(f"snapshot_date=*/{ABANDONED_MARKER}")
        )

    def committed(self) -> list[date]:
        """Return all snapshots that have ever finished."""
        return sorted(
            self._remembered() | self._matching(f"snapshot_date=*/{FINISHED_MARKER}")
        )

    def slices(
        self, snapshots: Iterable[date] | None = None
    ) -> dict[date, SliceMetadata]:
        """Return the metadata of each finished partition, optionally limited to ``snapshots``."""
        markers = {
            day: f"{_partition(day)}/{FINISHED_MARKER}"
            for day in (self.snapshots() if snapshots is None else snapshots)
        }
        return {
            day: SliceMetadata(**self.folder.read_json(name))
            for day, name in markers.items()
            if self.folder.exists(name)
        }

    def row_count(self) -> int:
        return sum(metadata.rows for metadata in self.slices().values())

    def unfinished(self, snapshots: Iterable[date]) -> list[date]:
        """Return the snapshots that have no finished partition, or whose overwrite started but never completed."""
        finished = self._matching(
            f"snapshot_date=*/{FINISHED_MARKER}"
        ) - self._matching(f"snapshot_date=*/{STARTED_MARKER}")
        return [snapshot for snapshot in snapshots if snapshot not in finished]

    def states(self, snapshots: Snapshots) -> dict[date, str]:
        """Return each snapshot's state. An intact snapshot is ``finished``, or ``due`` if an overwrite is pending.

        A previously finished snapshot is ``damaged`` if its files have changed and ``lost`` if its marker is missing.
        A snapshot that never finished is ``partial`` or ``absent``.
        """
        states = dict.fromkeys(self.snapshots(), "partial") | dict.fromkeys(
            self.committed(), "lost"
        )
        pending = self.unfinished(snapshots)
        for day, metadata in self.slices(snapshots).items():
            states[day] = (
                "damaged"
                if not self._is_intact(day, metadata)
                else "due" if day in pending else "finished"
            )
        return {day: states.get(day, "absent") for day in snapshots}

    def unsound(self, snapshots: Snapshots) -> list[date]:
        """Return the snapshots that are unfinished or corrupt and must be written before use."""
        return [
            day for day, state in self.states(snapshots).items() if state != "finished"
        ]

    def begin(self, snapshots: Snapshots) -> None:
        """Mark ``snapshots`` as pending overwrite. They remain readable until they are overwritten."""
        mark_started(self.folder, map(_partition, snapshots))

    def give_up(self, snapshots: Iterable[date]) -> list[date]:
        """Truncate any partially written ``snapshots``, mark them abandoned and return their dates."""
        partial = sorted(
            set(snapshots).intersection(self.snapshots()).difference(self.slices())
        )
        for day in partial:
            self._write_empty(
                day,
                {
                    name: dtype
                    for name, dtype in self.schema.items()
                    if name != "snapshot_date"
                },
            )
            self.folder.touch(f"{_partition(day)}/{ABANDONED_MARKER}")
        return partial

    def read(self, snapshots: Snapshots | None = None) -> DataFrame:
        """Read the given snapshots, or all committed ones by default. Raise if any is unfinished or corrupt.

        Only the requested partitions are listed. Declared columns come first, in order, followed by any extra columns.
        """
        snapshots = self.committed() if snapshots is None else snapshots
        partitions = self.slices(snapshots)
        if missing := set(snapshots).difference(partitions):
            raise UnfinishedSnapshotError(
                f"{self.folder.path} has no finished {format_snapshots(missing)}"
            )
        if corrupt := [
            day
            for day, metadata in partitions.items()
            if not self._is_intact(day, metadata)
        ]:
            raise CorruptSnapshotError(
                f"files of {self.folder.path} were lost, added or changed in {format_snapshots(corrupt)}"
            )
        return self._rows_of(partitions)

    def read_as_found(self, snapshots: Snapshots | None = None) -> DataFrame:
        """Read finished partitions, skipping corrupt files. For validation only; other callers must use ``read``."""
        return self._rows_of(self.slices(snapshots), ignoreCorruptFiles="true")

    def replace(
        self,
        df: DataFrame,
        snapshots: Snapshots,
        run: int | None = None,
        rules: Mapping | None = None,
        expected_counts: Mapping[date, int] | None = None,
    ) -> dict[date, int]:
        """Overwrite ``snapshots`` with ``df`` and return the row count observed for each during the write.

        Other snapshots are untouched, and input rows for them are ignored. A snapshot with no rows becomes an empty
        partition. If the counts differ from ``expected_counts``, raise and leave the partitions unfinished.
        """
        snapshots = sorted(set(map(parse_snapshot, snapshots)))
        if not snapshots:
            return {}
        df = conform_columns(df, self.schema).filter(in_snapshots(snapshots))
        file_schema = {
            name: dtype for name, dtype in df.dtypes if name != "snapshot_date"
        }

        self._remember(self.committed())
        observation = Observation()
        observed_df = df.observe(
            observation,
            *(
                F.expr(f"count_if(snapshot_date = {date_literal(day)}) AS `{day}`")
                for day in snapshots
            ),
        )
        writer = (
            observed_df.write.format(self.file_format)
            .options(**self._options)
            .partitionBy("snapshot_date")
        )
        written = overwrite_partitions(
            writer, self.folder, [_partition(snapshot) for snapshot in snapshots]
        )
        empty_snapshots = [
            snapshot for snapshot in snapshots if _partition(snapshot) not in written
        ]
        run_concurrently(
            self.spark,
            lambda snapshot: self._write_empty(snapshot, file_schema),
            empty_snapshots,
        )

        # Spark may optimize away an empty write, in which case the observation has no metrics.
        metrics = observation.get if written else {}
        counts = {snapshot: metrics.get(str(snapshot), 0) for snapshot in snapshots}
        if expected_counts is not None and counts != expected_counts:
            raise RowCountError(
                f"{self.folder.path} got {counts} rows instead of {dict(expected_counts)}"
            )
        common_fields = run, to_ddl(file_schema), dict(rules or {})
        markers = {
            day: SliceMetadata(count, *common_fields, self.folder.size(_partition(day)))
            for day, count in counts.items()
        }
        run_concurrently(
            self.spark, lambda day: self._finish(day, markers[day]), snapshots
        )
        self._remember(snapshots)
        return counts

    def _matching(self, pattern: str) -> set[date]:
        return {
            date.fromisoformat(name.split("/")[0].split("=")[1])
            for name in self.folder.glob(pattern)
        }

    def _remembered(self) -> set[date]:
        commits = map(self.folder.read_json, self.folder.glob(f"{_COMMITTED}/*.json"))
        return {date.fromisoformat(day) for days in commits for day in days}

    def _remember(self, snapshots: Snapshots) -> None:
        if new_snapshots := set(snapshots) - self._remembered():
            self.folder.add_json(
                f"{_COMMITTED}/{uuid.uuid4().hex}.json", sorted(map(str, new_snapshots))
            )

    def _is_intact(self, snapshot: date, metadata: SliceMetadata) -> bool:
        name = _partition(snapshot)
        return metadata.size is None or metadata.size == self.folder.size(
            name
        ) - self.folder.size(f"{name}/{FINISHED_MARKER}")

    def _finish(self, snapshot: date, metadata: SliceMetadata) -> None:
        self.folder.add_json(
            f"{_partition(snapshot)}/{FINISHED_MARKER}", asdict(metadata)
        )
        log.info("%s: %d rows", self.folder / _partition(snapshot), metadata.rows)

    def _write_empty(self, snapshot: date, file_schema: Schema) -> None:
        writer = (
            create_empty_df(self.spark, file_schema)
            .write.format(self.file_format)
            .options(**self._options)
        )
        writer.mode("overwrite").save(self.folder / _partition(snapshot))

    def _rows_of(
        self, partitions: Mapping[date, SliceMetadata], **options: str
    ) -> DataFrame:
        paths_by_schema = defaultdict(list)
        for snapshot, metadata in partitions.items():
            paths_by_schema[f"{metadata.columns}, snapshot_date date"].append(
                self.folder / _partition(snapshot)
            )
        options |= {**self._options, "basePath": self.folder.path}
        dfs = [
            self.spark.read.load(paths, self.file_format, ddl, **options)
            for ddl, paths in paths_by_schema.items()
        ]
        return union_all(
            conform_columns(df, self.schema)
            for df in dfs or [create_empty_df(self.spark, self.schema)]
        )
