"""Batch and streaming readers for source system feeds, delivered as CSV with a header or as Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.frames import conform_columns, create_empty_df, with_columns
from loanloom.schemas import (
    FEEDS,
    LANDED_LINES_SCHEMA,
    LOAN_OUTCOMES_SCHEMA,
    LOAN_RESENDS_SCHEMA,
    ORIGIN_COLUMN,
    Feed,
    Schema,
    to_ddl,
    quoted,
)
from loanloom.sources.csv_dialect import CSV_OPTIONS
from loanloom.sources.csv_feed import parse_files, parse_records, require_valid_records
from loanloom.sources.files import Folder
from loanloom.sources.landed_csv import read_lines
from loanloom.workspace import run_concurrently


def _is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


class Feeds:
    """Locates and reads the source tables.

    ``locations`` maps a source table name, such as ``loan_daily``, to a file or a folder of files. Other tables are
    looked up in ``folder`` as ``<name>.parquet``, ``<name>.csv`` or ``<name>``. Locations that do not end in
    ``.parquet`` are parsed as CSV, as are Parquet tables of raw lines (``file_name``, ``line_no``, ``line``).

    ``line_by_line`` parses CSV feeds with the strict rules of ``parse_records``. ``keep_origin`` adds the lineage
    columns ``source_file`` and ``source_line`` to CSV feeds, and these propagate through all layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        locations: Mapping[str, str] | None = None,
        line_by_line: bool = False,
        keep_origin: bool = False,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder) if folder else None
        self._locations = dict(locations or {})
        self._line_by_line = line_by_line
        self._keep_origin = keep_origin

    def location(self, table: str) -> str:
        if table in self._locations:
            return str(self._locations[table])
        for name in (f"{table}.parquet", f"{table}.csv", table):
            if self._folder and self._folder.exists(name):
                return self._folder / name
        raise FileNotFoundError(
            f"no location for {table}"
            + (f" in {self._folder.path}" if self._folder else "")
        )

    def delivery(self, feed: Feed) -> DataFrame:
        """Read a feed as strings for ingestion, matching declared columns by name regardless of order or case.

        Extra columns pass through, even if only some files have them. CSV input yields a row for every line, including
        malformed ones, with ``ORIGIN_COLUMN`` for ingest auditing. An empty folder yields an empty DataFrame.
        """
        location = self.location(feed.delivered_as)
        if not _is_parquet(location):
            return self._traced(
                parse_files(self.spark, [location], list(feed.raw), self._line_by_line)
            )
        if Folder(self.spark, location).is_empty():
            return create_empty_df(self.spark, feed.raw)
        raw_df = self.spark.read.parquet(location, mergeSchema=True)
        if raw_df.columns == list(LANDED_LINES_SCHEMA):
            lines_df = with_columns(raw_df, {"ending": r"'\n'"})
            return self._traced(
                parse_records(lines_df, list(feed.raw), self._line_by_line)
            )
        string_df = raw_df.selectExpr(
            *(f"string({quoted(name)}) AS {quoted(name)}" for name in raw_df.columns)
        )
        return conform_columns(string_df, feed.raw)

    def deliveries(self) -> dict[Feed, DataFrame]:
        return dict(zip(FEEDS, run_concurrently(self.spark, self.delivery, FEEDS)))

    def read(self, feed: Feed) -> DataFrame:
        """Read a ``delivery`` without quarantining. A malformed line raises an error with its file and line number."""
        raw_df = self.delivery(feed)
        return (
            require_valid_records(raw_df) if ORIGIN_COLUMN in raw_df.columns else raw_df
        )

    def read_all(self) -> dict[Feed, DataFrame]:
        return dict(zip(FEEDS, run_concurrently(self.spark, self.read, FEEDS)))

    def resends(self) -> DataFrame:
        """Read late-arriving loan rows: rows missing from their extract, corrections and withdrawals."""
        return self._read_declared("loan_resends", LOAN_RESENDS_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Read the final write-off outcome of each labelled loan."""
        return self._read_declared("loan_outcomes", LOAN_OUTCOMES_SCHEMA)

    def attribute_lines(self) -> DataFrame:
        """Read the raw lines of the branch attribute files, from a Parquet table of lines or a folder of files."""
        location = self.location("attribute_csv_lines")
        if not _is_parquet(location):
            return read_lines(self.spark, location)
        return self._read_declared("attribute_csv_lines", LANDED_LINES_SCHEMA)

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Stream a feed's files as they arrive, using its declared schema."""
        return self._stream_declared(feed.delivered_as, feed.raw, files_per_batch)

    def stream_resends(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream_declared(
            "loan_resends", LOAN_RESENDS_SCHEMA, files_per_batch
        )

    def _traced(self, parsed_df: DataFrame) -> DataFrame:
        lineage_columns = {
            "source_file": f"{ORIGIN_COLUMN}.file_name",
            "source_line": f"string({ORIGIN_COLUMN}.line_no)",
        }
        return (
            with_columns(parsed_df, lineage_columns) if self._keep_origin else parsed_df
        )

    def _read_declared(self, table: str, schema: Schema) -> DataFrame:
        location = self.location(table)
        if _is_parquet(location):
            return self.spark.read.schema(to_ddl(schema)).parquet(location)
        string_df = require_valid_records(
            parse_files(self.spark, [location], list(schema))
        )
        return string_df.selectExpr(
            *(
                f"try_cast({name} AS {dtype}) AS {name}"
                for name, dtype in schema.items()
            )
        )

    def _stream_declared(
        self, table: str, schema: Schema, files_per_batch: int | None
    ) -> DataFrame:
        location = self.location(table).rstrip("/")
        # A stream cannot inspect its files up front, so always use multiLine in case a field contains a line break.
        options = (
            {"format": "parquet"}
            if _is_parquet(location)
            else {"format": "csv", "multiLine": "true", **CSV_OPTIONS}
        )
        options |= (
            {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
        )
        parent, _, name = location.rpartition("/")
        # A file stream needs a folder or a glob, so wrap a single file in a glob that matches only that file.
        source_path = (
            f"{parent or '.'}/{{{name}}}"
            if Folder(self.spark, parent or ".").holds_file(name)
            else location
        )
        return self.spark.readStream.load(source_path, schema=to_ddl(schema), **options)
