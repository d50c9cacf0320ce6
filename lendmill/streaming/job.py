"""Run a streaming query that writes each micro-batch to a sink exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendmill.sources.workspace import Scratch, is_local

# Defaults, unless set on the session: RocksDB keeps state off-heap, and changelog checkpoints upload only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The number of state partitions is fixed when a query first starts, so leave room for the cluster to scale out.
MIN_CLUSTER_PARTITIONS = 200


class Sink(Protocol):
    """An output table that tracks which micro-batches have been committed."""

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been fully committed."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch that has not been committed yet."""

    def read(self) -> DataFrame:
        """Return the table's current contents."""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its input stream, its sink and the folder containing its checkpoint.

    Spark commits a batch to the checkpoint after writing it, and retries it with the same id if it fails in between.
    The sink tracks committed batch ids, so it must be retained or deleted together with the checkpoint.
    ``per_batch`` transforms each batch before it is written, and ``summarise`` derives the result from the sink.
    """

    stream: DataFrame
    table: Sink
    folder: str
    output_mode: str = "append"
    per_batch: Callable[[DataFrame], DataFrame] = _identity
    summarise: Callable[[DataFrame], DataFrame] = _identity

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with the trigger interval ``every``, or with ``availableNow`` if omitted."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._write
        )
        with _state_defaults(self.stream.sparkSession):
            return start_writer(writer, self.folder, every)

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the result."""
        self.start().awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the result over all batches written so far."""
        return self.summarise(self.table.read())

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            rows.write.format("noop").mode("append").save()
        else:
            with Scratch():
                self.table.write(self.per_batch(rows), batch_id)


def start_writer(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query checkpointed under ``folder``, using the trigger interval ``every`` or else ``availableNow``."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", f"{folder}/progress").start()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query copies the session config when it starts."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else MIN_CLUSTER_PARTITIONS,
    )
    defaults = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
