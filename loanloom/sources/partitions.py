"""Dynamic partition overwrite that detects which partitions received no rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrameWriter, SparkSession

from loanloom.sources.files import Folder

STARTED_MARKER = "_STARTED"

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Per-session reference count of the writes that rely on this setting. It must not change while any of them runs.
_active_writes: Counter[str] = Counter()
_active_writes_lock = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 36) -> Iterator[None]:
    """Enable concurrent output writers, so each task keeps a file open per partition instead of sorting and spilling.

    A task with more than ``open_files`` partitions falls back to sorting the rest. The setting is session-wide, so it
    stays set until the last overlapping context exits. A user-configured value is never overridden.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _active_writes_lock:
        owns_conf = (
            session_id in _active_writes
            or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        )
        if owns_conf:
            if session_id not in _active_writes:
                spark.conf.set(_MAX_WRITERS_CONF, open_files)
            _active_writes[session_id] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _active_writes_lock:
                _active_writes[session_id] -= 1
                if not _active_writes[session_id]:
                    del _active_writes[session_id]
                    spark.conf.unset(_MAX_WRITERS_CONF)


def mark_started(folder: Folder, partitions: Iterable[str]) -> None:
    """Write a ``_STARTED`` marker to each existing partition. Overwriting the partition removes the marker."""
    for partition in partitions:
        if folder.exists(partition) and not folder.exists(
            f"{partition}/{STARTED_MARKER}"
        ):
            folder.touch(f"{partition}/{STARTED_MARKER}")


def overwrite_partitions(
    writer: DataFrameWriter, folder: Folder, partitions: Sequence[str]
) -> set[str]:
    """Overwrite ``partitions`` in a single job and return those that received rows.

    Spark stages the files and commits partitions only after the whole job succeeds. A partition that receives no rows
    keeps its stale data, so the caller must handle any partitions that are not returned.
    """
    mark_started(folder, partitions)
    with unsorted_writes(writer._spark):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            folder.path
        )
    return {
        name
        for name in partitions
        if folder.exists(name) and not folder.exists(f"{name}/{STARTED_MARKER}")
    }
