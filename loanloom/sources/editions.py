"""A table that is fully overwritten while its current version remains readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import to_ddl
from loanloom.sources.files import Folder

_VERSION_LOG = "_editions"
_OTHER_FOLDER = {"a": "b", "b": "a"}
_EMPTIED = "_EMPTIED"


class BlueGreenTable:
    """A table backed by two Parquet folders. Each version is written to the inactive one and committed by a log entry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def latest(self) -> dict | None:
        """Return the current version's log entry, including the metadata it was written with."""
        return self.folder.last_in_log(_VERSION_LOG)

    def write(self, df: DataFrame, **metadata) -> None:
        """Commit ``df`` as the next version. It may be derived from the current version."""
        inactive_folder = self._idle_folder()
        df.write.mode("overwrite").parquet(self.folder / inactive_folder)
        self.folder.append_to_log(
            _VERSION_LOG,
            {"folder": inactive_folder, "columns": dict(df.dtypes), **metadata},
        )

    def read(self) -> DataFrame:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.spark.read.schema(to_ddl(version["columns"])).parquet(
            self.folder / version["folder"]
        )

    def empty_previous(self) -> None:
        """Truncate the previous version so that it does not retain deleted rows."""
        inactive_folder = self._idle_folder()
        if self.folder.exists(inactive_folder) and not self.folder.exists(
            f"{inactive_folder}/{_EMPTIED}"
        ):
            empty_df = self.read().limit(0) if self.latest() else self.spark.range(0)
            empty_df.write.mode("overwrite").parquet(self.folder / inactive_folder)
            self.folder.touch(f"{inactive_folder}/{_EMPTIED}")

    def _idle_folder(self) -> str:
        version = self.latest()
        return _OTHER_FOLDER[version["folder"]] if version else "a"
