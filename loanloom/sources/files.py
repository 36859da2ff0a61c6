"""Access to small metadata files stored alongside the data, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """Lists, reads and creates files by path relative to a folder. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._log_lengths: dict[str, int] = {}

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    def holds_file(self, name: str) -> bool:
        return self._system.isFile(self._hadoop_path(self / name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def is_empty(self) -> bool:
        """Return whether the folder exists and is empty, ignoring hidden files."""
        is_folder = self._system.isDirectory(self._hadoop_path(self.path))
        return is_folder and not self.glob("[^_.]*")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def touch(self, name: str) -> None:
        self._system.create(self._hadoop_path(self / name), True).close()

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically by renaming a temporary file, so readers never see a partial write."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another job has written {self / name}")

    def append_to_log(self, log_name: str, entry: Any) -> int:
        """Append ``entry`` to a subfolder of numbered JSON files and return its 1-based sequence number."""
        number = self.log_length(log_name) + 1
        self.add_json(_log_entry_path(log_name, number), entry)
        return number

    def log_length(self, log_name: str) -> int:
        """Count the log's entries. Numbering is contiguous, so probe from the cached length instead of listing."""
        length = self._log_lengths.get(log_name, 0)
        step = 1
        while step:
            if self.exists(_log_entry_path(log_name, length + step)):
                length, step = length + step, 2 * step
            else:
                step //= 2
        self._log_lengths[log_name] = length
        return length

    def last_in_log(self, log_name: str) -> Any:
        """Return the latest entry, or None if the log is empty."""
        number = self.log_length(log_name)
        return self.read_json(_log_entry_path(log_name, number)) if number else None

    def read_log(self, log_name: str) -> list:
        return [
            self.read_json(_log_entry_path(log_name, number))
            for number in range(1, self.log_length(log_name) + 1)
        ]


def _log_entry_path(log_name: str, number: int) -> str:
    return f"{log_name}/{number:08d}.json"
