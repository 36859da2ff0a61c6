"""Helpers for starting streaming queries with a checkpoint directory next to the output table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session already sets a provider.

    State grows with the number of loans and customers, and Spark's default store holds it all in memory. A query copies
    the session config when it starts, so the original config can be restored on exit.
    """
    with _query_start_lock:
        configured_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with ``trigger_interval`` (e.g. ``5 minutes``). If None, process all available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``. The last batch may be replayed on restart."""
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            output_dir,
            trigger_interval,
        )
