"""Cluster utilities for jobs: shared scratch space, durable checkpoints and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Arguments = ParamSpec("Arguments")

# Checkpoint paths created by the innermost running job, deleted when that job ends.
_job_scratch_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "made_by_job", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster without one is an error, because a folder on one
    machine would neither be seen by the others nor survive its loss.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output location."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet in the shared directory and read it back to truncate its lineage.

    Unlike ``DataFrame.checkpoint`` this runs the last stage only once, and later scans read only the columns they need.
    """
    spark = frame.sparkSession
    path = allocate_scratch_path(spark, "checkpoint")
    if _job_scratch_paths.get() is not None:
        _job_scratch_paths.get().append((spark, path))
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _delete_paths(scratch_paths: list[tuple[SparkSession, str]]) -> None:
    for spark, path in scratch_paths:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created in a block or function on exit. No DataFrame may depend on them afterwards."""
    scratch_paths: list[tuple[SparkSession, str]] = []
    token = _job_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _job_scratch_paths.reset(token)
        _delete_paths(scratch_paths)


def releasing_checkpoints(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate ``job`` to checkpoint its result and then delete the intermediate checkpoints it created."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        scratch_paths: list[tuple[SparkSession, str]] = []
        token = _job_scratch_paths.set(scratch_paths)
        try:
            try:
                result_df = job(*args, **kwargs)
            finally:
                _job_scratch_paths.reset(token)
            return checkpoint(result_df)
        finally:
            _delete_paths(scratch_paths)

    return wrapper


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs use the executor slots large ones leave idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        # Wrap the action once per item, because each thread needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
