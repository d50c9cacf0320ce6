"""Kafka and file-based implementations of the request topic. Both produce ``schema.LOAN_REQUESTS`` rows."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    encode,
    spark_partition_id,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from lendmill.operators.ordering import row_index_in_partition
from lendmill.schema import LOAN_REQUESTS, conform_to_schema, empty_table
from lendmill.sources.folders import Folder

# Micro-batch size limits. A larger backlog is spread over several batches; no data is skipped.
MAX_BYTES_PER_BATCH = 64 * 2**30
MAX_MESSAGES_PER_BATCH = 100_000_000


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a folder."""
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    pattern = re.sub(r"(\w)/*\Z", r"[\1]", path)
    # The default maxFileAge would silently skip a restored file that is over a week older than the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(pattern)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to request messages. Invalid UTF-8 values become null payloads."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("timestamp").alias("sent_at"),
        try_validate_utf8(col("value").cast("string")).alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to the connector.

    Offsets are stored in the streaming checkpoint, so they advance only after a batch's results are written.
    ``group`` is the consumer group id reported to the broker. Without a checkpoint, reading begins at
    ``start``: "latest", "earliest", or the first message sent at or after a given timestamp.
    """

    servers: str
    name: str = "loan_requests"
    group: str | None = None
    start: str | datetime = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, payloads: DataFrame) -> None:
        """Send one UTF-8 message per ``payload``."""
        records = payloads.select(encode("payload", "UTF-8").alias("value"))
        records.write.save(format="kafka", **self.write_options())

    def read_options(self) -> dict[str, str | int]:
        """Return the options for Spark's Kafka source."""
        if isinstance(self.start, datetime):
            start_millis = round(self.start.timestamp() * 1000)
            start = {
                "startingTimestamp": start_millis,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start = {"startingOffsets": self.start}
        group = {"kafka.group.id": self.group} if self.group else {}
        return self._options(
            subscribe=self.name,
            maxOffsetsPerTrigger=MAX_MESSAGES_PER_BATCH,
            **start,
            **group,
        )

    def write_options(self) -> dict[str, str | int]:
        """Return the options for Spark's Kafka sink."""
        return self._options(topic=self.name)

    def _options(self, **defaults: str | int) -> dict[str, str | int]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as an archive or a substitute for Kafka. Supports one publisher at a time."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return existing and newly arriving messages as a streaming DataFrame."""
        return stream_parquet(spark, self.path, LOAN_REQUESTS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far."""
        if not Folder(spark, self.path).exists():
            return empty_table(spark, LOAN_REQUESTS)
        return spark.read.schema(LOAN_REQUESTS).parquet(self.path)

    def publish(self, payloads: DataFrame) -> None:
        """Append one message per ``payload``. Each task writes to its own topic partition."""
        first_offset = (
            self.read(payloads.sparkSession).agg(F.max("msg_offset") + 1).first()[0]
            or 0
        )
        metadata_cols = {
            "msg_offset": row_index_in_partition() + first_offset,
            "msg_partition": spark_partition_id(),
            "sent_at": current_timestamp(),
        }
        conform_to_schema(
            payloads.withColumns(metadata_cols), LOAN_REQUESTS
        ).write.parquet(self.path, mode="append")
