"""A merge-on-read table for streaming upserts, where the cost of writing a batch depends only on its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.operators.top_rows import top_row_per_key
from loanloom.schemas import to_ddl
from loanloom.sources.files import Folder
from loanloom.sources.merge_table import MergeTable

_ACTIVE_SLOTS_LOG = "_slots_in_use"


class BufferedTable:
    """Buffer upserts alongside a base table and compact them into it every ``compact_every`` batches.

    Each batch is written to the next slot under ``_changes``, without reading stored rows, and committed by a small
    log file. Reads merge the slots with the base table. For each key the highest ``newest_by`` takes precedence, with
    ties going to the later batch, so replaying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        base_table: MergeTable,
        newest_by: Sequence[str] = (),
        compact_every: int = 100,
    ) -> None:
        self.merged = base_table
        self._newest_by = newest_by
        self._compact_every = compact_every
        self._changes = Folder(base_table.spark, base_table.folder / "_changes")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key."""
        if self._slots() >= self._compact_every:
            self.compact()
        slot = self._slots()
        df.selectExpr(*self.merged.schema).write.mode("overwrite").parquet(
            self._changes / f"slot={slot}"
        )
        self._changes.append_to_log(_ACTIVE_SLOTS_LOG, slot + 1)

    def compact(self) -> None:
        """Merge the buffered slots into the base table and free them. Safe to retry if interrupted."""
        if self._slots():
            self.merged.upsert(self._buffered(), self._newest_by)
            self._changes.append_to_log(_ACTIVE_SLOTS_LOG, 0)

    def read(self) -> DataFrame:
        if not self._slots():
            return self.merged.read()
        if not self.merged.exists():
            return self._buffered()
        base_df = self.merged.read()
        changes_df = self._buffered()
        if self._newest_by:
            changes_df = self.merged.effective(changes_df, base_df, self._newest_by)
        return (
            base_df.join(changes_df, self.merged.keys, "left_anti")
            .unionByName(changes_df)
            .selectExpr(*self.merged.schema)
        )

    def _slots(self) -> int:
        return self._changes.last_in_log(_ACTIVE_SLOTS_LOG) or 0

    def _buffered(self) -> DataFrame:
        """Return the latest buffered row for each key."""
        slot_count = self._slots()
        reader = self.merged.spark.read.schema(
            to_ddl({**self.merged.schema, "slot": "int"})
        )
        changes_df = reader.option("basePath", self._changes.path).parquet(
            *(self._changes / f"slot={slot}" for slot in range(slot_count))
        )
        return (
            top_row_per_key(changes_df, self.merged.keys, [*self._newest_by, "slot"])
            if slot_count > 1
            else changes_df
        ).drop("slot")
