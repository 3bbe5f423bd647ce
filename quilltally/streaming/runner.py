"""Helpers for running Structured Streaming queries that write to the store."""

import os
import threading
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quilltally.functions.expressions import is_in
from quilltally.functions.times import trunc_to_week
from quilltally.sources.folder import FolderTable
from quilltally.sources.store import ParquetStore
from quilltally.sources.tables import resolve_source_folder

# Streams read from directories, ingesting each new file that arrives.
SourceFolder = str | os.PathLike
BatchHandler = Callable[[DataFrame, int], None]

# Partition spec for large streaming tables, so that a batch rewrites only the affected weeks
WEEK_PARTITION = ("week", trunc_to_week("day"))

# The streams accept arbitrarily late rows, so their unbounded state must be kept off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


def in_weeks(day_expr: str, weeks: Collection[str]) -> str:
    """Build a SQL predicate testing whether a date is in the given ``WEEK_PARTITION`` partitions."""
    return (
        is_in(f"string({trunc_to_week(day_expr)})", sorted(weeks)) if weeks else "false"
    )


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_seconds: Run continuously, polling for new files at this interval. By default the
            query stops once all available data is processed.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_table(
    spark: SparkSession, source: SourceFolder, table: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a source table as a streaming DataFrame with its declared schema."""
    return FolderTable(spark, resolve_source_folder(spark, source), table).stream(
        trigger.files_per_batch
    )


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query with ``STATE_SETTINGS`` as defaults, then restore the session config."""
    with _START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    on_batch: BatchHandler,
    store: ParquetStore,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Call ``on_batch`` with each micro-batch's new or updated rows and its batch ID.

    The query resumes from its checkpoint in the store and runs until caught up, or indefinitely when
    polling. Spark replays an interrupted batch on restart, so ``on_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", store.path(f"_checkpoints/{name}"))
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    query = _start_query(writer, stream_df.sparkSession)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_aggregation(
    aggregated_df: DataFrame,
    on_change: Callable[[DataFrame], object],
    store: ParquetStore,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Call ``on_change`` with the current aggregates of the groups updated by each micro-batch.

    Updates are staged in the store first, so repeated reads update Spark's state only once and merges
    can use adaptive query execution (AQE), which Spark disables in stateful streaming queries.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        on_change(store.replace(f"staging/{name}", batch_df))

    run_stream(aggregated_df, process_batch, store, name, trigger)
