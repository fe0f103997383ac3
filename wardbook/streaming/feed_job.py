"""Shared support for streaming jobs: checkpointing, disk-backed state and idempotent replays."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wardbook.scratch import scratch_path, scratch_scope
from wardbook.sources.tables import Table

# Ids are never evicted, so keep the state on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with effectively no file age limit.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "36500d")


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    A new job on the same folder resumes from the checkpoint. Spark replays the unfinished batch,
    and tables that already committed it skip the write, so no rows are lost or duplicated.

    After each batch, small folders are compacted and files written by the job are vacuumed, unless
    the current version or one of the previous ``kept_versions`` still references them.
    """

    kept_versions = 1

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[Table] = []

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process in micro-batches."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Transform a batch before :meth:`apply`. The result must scan the batch only once."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._apply_copy)
        )
        with _query_start_lock, _with_default_conf(self.spark, STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def table(self, name: str, ddl: str, **layout: str) -> Table:
        """Open or create an output table and register it for compaction and vacuuming."""
        table = Table(self.spark, f"{self.folder}/{name}", **layout).create_if_absent(
            ddl
        )
        self._tables.append(table)
        return table

    def _apply_copy(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch once and process the copy, as each read updates streaming state."""
        with scratch_scope(self.spark):
            path = scratch_path(self.spark, "batch")
            prepared_df = self.prepare(batch_df)
            prepared_df.write.parquet(path)
            self.apply(
                self.spark.read.schema(prepared_df.schema).parquet(path), batch_id
            )
        for table in self._tables:
            table.gather_small_folders().vacuum(self.kept_versions)


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys, so a starting query inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
