"""Track the ingest status of every line in a feed's CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.frames import aggregate, create_empty_df, with_columns
from loanloom.schemas import LANDED_LINES_SCHEMA
from loanloom.sources.editions import BlueGreenTable
from loanloom.workspace import checkpoint, temporary_checkpoints

LOADED = "loaded"
# The line belongs to a month that exists in the store but was not written by this run.
OTHER_MONTH = "other_month"

_QUARANTINE_SCHEMA = {
    **LANDED_LINES_SCHEMA,
    "status": "string",
    "shape": "string",
    "lines": "bigint",
}


class Quarantine:
    """Stores quarantined lines and counts of all other lines, as of each file's latest ingest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._editions = BlueGreenTable(spark, path)

    @temporary_checkpoints()
    def update(self, lines_df: DataFrame) -> None:
        """Replace the audit rows of the files in ``lines_df``, which has every line's ``status`` and ``shape``."""
        detail_exprs = {
            name: f"IF(status IN {LOADED, OTHER_MONTH}, NULL, {name})"
            for name in ("line_no", "line")
        }
        audit_df = aggregate(
            with_columns(lines_df, detail_exprs),
            list(_QUARANTINE_SCHEMA)[:-1],
            {"lines": "count(*)"},
        )
        if self._editions.latest():
            audit_df = checkpoint(audit_df)
            other_files_df = self.account().join(
                audit_df.select("file_name").distinct(), "file_name", "left_anti"
            )
            audit_df = audit_df.unionByName(other_files_df)
        self._editions.write(audit_df, has_text=True)

    def account(self) -> DataFrame:
        """Return one audit row per quarantined line, plus rows with a null ``line_no`` counting the other ``lines``."""
        return (
            self._editions.read()
            if self._editions.latest()
            else create_empty_df(self._editions.spark, _QUARANTINE_SCHEMA)
        )

    def lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no``, ``line`` and ``reason`` for each non-empty quarantined line."""
        return (
            self.account()
            .filter("line != ''")
            .selectExpr(*LANDED_LINES_SCHEMA, "status AS reason")
        )

    def erase_text(self) -> None:
        """Redact all line text, keeping location and reason, as a malformed line could hold any customer's data."""
        if (self._editions.latest() or {}).get("has_text"):
            self._editions.write(
                with_columns(
                    self.account(), {"line": "IF(line != '', '[erased]', line)"}
                ),
                has_text=False,
            )
        self._editions.empty_previous()
